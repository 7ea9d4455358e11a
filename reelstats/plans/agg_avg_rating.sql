-- Mean valid rating and valid line count per movie.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (
  SELECT movie_id, TRY_CAST(trim(rating, ' ') AS INTEGER) AS r FROM lines
  WHERE movie_id IS NOT NULL AND regexp_full_match(trim(rating, ' '), '-?[0-9]+')
)
SELECT movie_id, avg(r) AS avg_rating, count(r) AS n_ratings FROM valid WHERE r IS NOT NULL GROUP BY movie_id
