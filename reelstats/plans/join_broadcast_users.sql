-- Every distinct rating line with gender and age of the rater's last profile row.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
last_users AS (
  SELECT user_id, gender, age FROM users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT l.src_file, l.line_no, l.user_id, l.movie_id, l.rating, u.gender, u.age
FROM lines l JOIN last_users u USING (user_id)
