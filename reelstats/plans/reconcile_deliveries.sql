-- Every announced or delivered file with its newest announced line count, the
-- distinct lines that arrived, and what that makes of the delivery.
WITH m AS (
  SELECT src_file, expected_lines FROM feed_manifests
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY sent_at DESC) = 1
),
d AS (
  SELECT src_file, count(DISTINCT line_no) AS n, min(arrived_at) AS first_arrival
  FROM feed_lines GROUP BY src_file
)
SELECT src_file, expected_lines, coalesce(n, 0) AS n_lines, first_arrival,
  CASE WHEN coalesce(n, 0) = expected_lines THEN 'complete'
       WHEN n IS NULL THEN 'missing'
       WHEN expected_lines IS NULL THEN 'uncounted'
       WHEN n < expected_lines THEN 'truncated'
       ELSE 'overlong' END AS status
FROM m FULL JOIN d USING (src_file)
