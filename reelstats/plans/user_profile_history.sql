-- Changes of each user's profile with the time they held.
WITH first_lines AS (
  SELECT arrived_at, src_file, line_no, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), '::') AS fs
  FROM feed_lines WHERE feed = 'users'
  QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY arrived_at) = 1
),
versions AS (
  SELECT user_id, updated_at AS valid_from, 0 AS delivered, src_file, line_no, gender, age, occupation, zip
  FROM users WHERE updated_at IS NOT NULL
  UNION ALL
  SELECT fs[1], arrived_at, 1, src_file, line_no, fs[2], fs[3], fs[4], fs[5]
  FROM first_lines WHERE len(fs) >= 3 AND regexp_full_match(fs[1], '[0-9]+')
),
single AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY user_id, valid_from ORDER BY delivered DESC, src_file DESC, line_no DESC) = 1
),
changes AS (
  SELECT * FROM single
  WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR gender IS DISTINCT FROM lag(gender) OVER w OR age IS DISTINCT FROM lag(age) OVER w
    OR occupation IS DISTINCT FROM lag(occupation) OVER w OR zip IS DISTINCT FROM lag(zip) OVER w
)
SELECT user_id, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, gender, age, occupation, zip
FROM changes
