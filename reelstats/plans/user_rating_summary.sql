-- Per user: valid lines, distinct movies, mean rating, first and last ts.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, ts, src_file, line_no FROM ratings),
valid AS (SELECT user_id, movie_id, ts, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r FROM lines WHERE movie_id IS NOT NULL)
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(r) AS avg_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM valid WHERE r IS NOT NULL GROUP BY user_id
