-- Rating history rows per first applying status, extra copies as repeated_line.
WITH c AS (SELECT user_id, movie_id, rating, ts, src_file, line_no, count(*) AS n FROM ratings GROUP BY ALL),
v AS (SELECT *, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS val FROM c),
s AS (
  SELECT v.*, CASE
    WHEN movie_id IS NULL OR movie_id = '' THEN 'null_movie'
    WHEN val IS NULL THEN 'invalid_rating'
    WHEN val < 1 OR val > 5 THEN 'out_of_range'
    WHEN EXISTS (SELECT 1 FROM v w WHERE w.user_id = v.user_id AND w.movie_id = v.movie_id
                 AND w.val IS NOT NULL
                 AND (w.src_file > v.src_file OR (w.src_file = v.src_file AND w.line_no > v.line_no)))
      THEN 'rerated'
    ELSE 'ok' END AS status
  FROM v
),
r AS (SELECT status, 1 AS w FROM s UNION ALL SELECT 'repeated_line', n - 1 FROM s WHERE n > 1)
SELECT status, sum(w) AS n_rows FROM r GROUP BY status
