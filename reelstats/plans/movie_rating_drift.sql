-- Per movie: mean valid rating after (latest ts - 90 days) against before; both must exist.
WITH lines AS (SELECT DISTINCT movie_id, rating, ts, src_file, line_no FROM ratings),
valid AS (SELECT movie_id, ts, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r FROM lines WHERE movie_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT * FROM valid WHERE r IS NOT NULL),
cut AS (SELECT max(ts) - 90 * 86400 AS c FROM v),
m AS (
  SELECT movie_id,
         count(*) FILTER (WHERE ts > c) AS n_recent, avg(r) FILTER (WHERE ts > c) AS avg_recent,
         count(*) FILTER (WHERE ts <= c) AS n_earlier, avg(r) FILTER (WHERE ts <= c) AS avg_earlier
  FROM v, cut GROUP BY movie_id
)
SELECT movie_id, n_recent, avg_recent, n_earlier, avg_earlier, avg_recent - avg_earlier AS drift
FROM m WHERE n_recent > 0 AND n_earlier > 0
