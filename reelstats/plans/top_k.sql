-- The five best movies over all raters, ties by movie id as text.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (
  SELECT movie_id, TRY_CAST(trim(rating, ' ') AS INTEGER) AS r FROM lines
  WHERE movie_id IS NOT NULL AND regexp_full_match(trim(rating, ' '), '-?[0-9]+')
),
scores AS (SELECT movie_id, avg(r) AS avg_rating FROM valid WHERE r IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS pos, movie_id, avg_rating
FROM scores ORDER BY avg_rating DESC, movie_id LIMIT 5
