-- Per movie rated by both: female and male mean ratings (current gender) and the gap.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (SELECT user_id, movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r FROM lines WHERE movie_id IS NOT NULL),
last_users AS (
  SELECT user_id, gender FROM users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, line_no DESC) = 1
),
g AS (
  SELECT v.movie_id,
         avg(CASE WHEN u.gender = 'F' THEN v.r END) AS avg_female,
         avg(CASE WHEN u.gender = 'M' THEN v.r END) AS avg_male,
         count(CASE WHEN u.gender = 'F' THEN 1 END) AS n_female,
         count(CASE WHEN u.gender = 'M' THEN 1 END) AS n_male
  FROM valid v JOIN last_users u USING (user_id) WHERE v.r IS NOT NULL GROUP BY v.movie_id
)
SELECT movie_id, avg_female, avg_male, avg_female - avg_male AS gap, n_female, n_male
FROM g WHERE n_female > 0 AND n_male > 0
