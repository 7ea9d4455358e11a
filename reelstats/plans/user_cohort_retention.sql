-- Users by UTC month of first valid rating, and how many rate in each later month.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, ts, src_file, line_no FROM ratings),
valid AS (SELECT user_id, ts FROM lines WHERE movie_id IS NOT NULL AND CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END IS NOT NULL AND ts IS NOT NULL),
active AS (
  SELECT DISTINCT user_id,
         CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month
  FROM valid
),
firsts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS n_users
FROM active a JOIN firsts f USING (user_id) GROUP BY ALL
