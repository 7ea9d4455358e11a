-- movie_fans with the users row at the smallest (src_file, line_no) ignored.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
fans AS (SELECT user_id FROM lines WHERE movie_id = '10' AND CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END >= 4),
first_line AS (SELECT src_file, line_no FROM users ORDER BY src_file, line_no LIMIT 1),
kept AS (SELECT * FROM users ANTI JOIN first_line USING (src_file, line_no)),
last_users AS (
  SELECT user_id, gender, age FROM kept
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT f.user_id, u.gender, u.age FROM fans f JOIN last_users u USING (user_id) ORDER BY f.user_id
