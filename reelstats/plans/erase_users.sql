-- Rows about user 7, per table and file that has any.
WITH rows AS (
  SELECT 'ratings' AS table_name, src_file, user_id = '7' AS gone FROM ratings
  UNION ALL SELECT 'users', src_file, user_id = '7' FROM users
  UNION ALL SELECT 'feed_lines', src_file,
    coalesce(feed IN ('ratings', 'users') AND string_split(regexp_replace(line, '^\x{FEFF}', ''), ':')[1] = '7', false) FROM feed_lines
)
SELECT table_name, src_file, count(*) FILTER (gone) AS n_erased, count(*) FILTER (NOT gone) AS n_kept
FROM rows GROUP BY ALL HAVING count(*) FILTER (gone) > 0
