-- Each user's last valid rating line in file order.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (
  SELECT user_id, movie_id, TRY_CAST(trim(rating, ' ') AS INTEGER) AS rating, src_file, line_no FROM lines
  WHERE movie_id IS NOT NULL AND regexp_full_match(trim(rating, ' '), '-?[0-9]+')
)
SELECT user_id, movie_id, rating, src_file, line_no FROM valid WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, line_no DESC) = 1
