-- Rating lines whose user has no profile row or whose movie is missing or uncatalogued.
WITH lines AS (SELECT DISTINCT user_id, movie_id, src_file, line_no FROM ratings),
flagged AS (
  SELECT src_file, line_no, user_id, movie_id,
         user_id NOT IN (SELECT user_id FROM users) AS no_user,
         movie_id IS NULL OR movie_id NOT IN (SELECT movie_id FROM movies) AS no_movie
  FROM lines
)
SELECT * FROM flagged WHERE no_user OR no_movie
