-- Profile rows and distinct users per first applying status.
WITH c AS (
  SELECT user_id, gender, age, occupation, zip, updated_at, src_file, line_no, count(*) AS n
  FROM users GROUP BY ALL
),
s AS (
  SELECT c.*, CASE
    WHEN gender IS NULL OR gender NOT IN ('F', 'M') THEN 'bad_gender'
    WHEN age IS NULL OR age NOT IN ('1', '18', '25', '35', '45', '50', '56') THEN 'bad_age'
    WHEN EXISTS (SELECT 1 FROM c d WHERE d.user_id = c.user_id
                 AND (d.src_file > c.src_file OR (d.src_file = c.src_file AND d.line_no > c.line_no)))
      THEN 'superseded'
    ELSE 'ok' END AS status
  FROM c
),
r AS (SELECT status, user_id, 1 AS w FROM s UNION ALL SELECT 'repeated_line', user_id, n - 1 FROM s WHERE n > 1)
SELECT status, sum(w) AS n_rows, count(DISTINCT user_id) AS n_users FROM r GROUP BY status
