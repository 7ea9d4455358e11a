-- Five best movies per age bucket of the raters' last profile rows.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (
  SELECT user_id, movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r FROM lines WHERE movie_id IS NOT NULL
),
current AS (
  SELECT user_id, age FROM users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, line_no DESC) = 1
),
scores AS (
  SELECT c.age, v.movie_id, avg(v.r) AS avg_rating
  FROM valid v JOIN current c USING (user_id) WHERE v.r IS NOT NULL AND c.age IS NOT NULL
  GROUP BY c.age, v.movie_id
),
best AS (
  SELECT age, CAST(row_number() OVER (PARTITION BY age ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS pos,
         movie_id, avg_rating
  FROM scores QUALIFY pos <= 5
),
titles AS (
  SELECT movie_id, title FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT b.age, b.pos, b.movie_id, t.title, b.avg_rating FROM best b LEFT JOIN titles t USING (movie_id)
