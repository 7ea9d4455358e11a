-- Mean valid rating per movie with the title of its last catalogue line.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (
  SELECT movie_id, TRY_CAST(trim(rating, ' ') AS INTEGER) AS r FROM lines
  WHERE movie_id IS NOT NULL AND regexp_full_match(trim(rating, ' '), '-?[0-9]+')
),
scores AS (SELECT movie_id, avg(r) AS avg_rating FROM valid WHERE r IS NOT NULL GROUP BY movie_id),
titles AS (
  SELECT movie_id, title FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT s.movie_id, t.title, s.avg_rating FROM scores s JOIN titles t USING (movie_id)
WHERE t.title IS NOT NULL
