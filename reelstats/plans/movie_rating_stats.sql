-- Per movie: valid lines, distinct raters, mean, min, max, latest title.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (SELECT user_id, movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r FROM lines WHERE movie_id IS NOT NULL),
stats AS (
  SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(r) AS avg_rating,
         min(r) AS min_rating, max(r) AS max_rating
  FROM valid WHERE r IS NOT NULL GROUP BY movie_id
),
titles AS (
  SELECT movie_id, title FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT s.movie_id, t.title, s.n_ratings, s.n_raters, s.avg_rating, s.min_rating, s.max_rating
FROM stats s LEFT JOIN titles t USING (movie_id)
