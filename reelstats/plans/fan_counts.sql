-- Per movie: fan ratings (valid rating >= 4), distinct fans, and by current gender.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
fans AS (SELECT user_id, movie_id FROM lines WHERE movie_id IS NOT NULL AND CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END >= 4),
last_users AS (
  SELECT user_id, gender FROM users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT f.movie_id, count(*) AS n_fan_ratings, count(DISTINCT f.user_id) AS n_fans,
       count(DISTINCT CASE WHEN u.gender = 'F' THEN f.user_id END) AS n_female_fans,
       count(DISTINCT CASE WHEN u.gender = 'M' THEN f.user_id END) AS n_male_fans
FROM fans f LEFT JOIN last_users u USING (user_id) GROUP BY f.movie_id
