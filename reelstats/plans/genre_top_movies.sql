-- Five best movies per genre of each movie's last catalogue line, over all
-- raters, ties by movie id as text.
WITH lines AS (SELECT DISTINCT movie_id, rating, src_file, line_no FROM ratings),
valid AS (SELECT movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r FROM lines WHERE movie_id IS NOT NULL),
scores AS (SELECT movie_id, avg(r) AS avg_rating FROM valid WHERE r IS NOT NULL GROUP BY movie_id),
latest AS (
  SELECT movie_id, title, genres FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, line_no DESC) = 1
),
g AS (
  SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM latest
  WHERE genres IS NOT NULL AND genres <> '(no genres listed)'
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS pos,
       movie_id, title, avg_rating
FROM g JOIN scores USING (movie_id) WHERE genre <> ''
QUALIFY pos <= 5
