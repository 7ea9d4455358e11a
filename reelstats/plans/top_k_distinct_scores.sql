-- The five highest distinct mean ratings, each with the greatest movie id holding it.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (
  SELECT movie_id, TRY_CAST(trim(rating, ' ') AS INTEGER) AS r FROM lines
  WHERE movie_id IS NOT NULL AND regexp_full_match(trim(rating, ' '), '-?[0-9]+')
),
scores AS (SELECT movie_id, avg(r) AS avg_rating FROM valid WHERE r IS NOT NULL GROUP BY movie_id)
SELECT avg_rating, max(movie_id) AS movie_id FROM scores GROUP BY avg_rating
ORDER BY avg_rating DESC LIMIT 5
