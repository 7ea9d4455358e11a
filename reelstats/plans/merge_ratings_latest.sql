-- One rating per (user, movie) from valid history lines and accepted feed lines:
-- greatest ts (null oldest), then feed over history, then src_file, then line_no.
WITH f AS (SELECT *, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS clean FROM feed_lines),
g AS (
  SELECT *, string_split(clean, '::') AS fs,
         min(arrived_at) OVER (PARTITION BY src_file, line_no) AS first_arrival
  FROM f
),
classified AS (
  SELECT *, CASE
    WHEN arrived_at > first_arrival THEN 'redelivered'
    WHEN trim(clean, ' ') = '' THEN 'blank'
    WHEN feed = 'users' AND fs[1] = 'UserID' THEN 'header'
    WHEN len(fs) < CASE feed WHEN 'ratings' THEN 3 WHEN 'users' THEN 3 WHEN 'movies' THEN 2 END THEN 'short'
    WHEN NOT regexp_full_match(fs[1], '[0-9]+')
         OR (feed = 'ratings' AND NOT regexp_full_match(fs[2], '[0-9]+')) THEN 'bad_id'
    WHEN feed = 'ratings' AND (NOT regexp_full_match(trim(fs[3], ' '), '-?[0-9]+')
         OR TRY_CAST(trim(fs[3], ' ') AS INTEGER) IS NULL) THEN 'bad_rating'
    WHEN feed = 'movies' AND fs[2] = '' THEN 'empty_title'
  END AS reason
  FROM g
),
feed_rows AS (
  SELECT fs[1] AS user_id, fs[2] AS movie_id, TRY_CAST(trim(fs[3], ' ') AS INTEGER) AS rating,
         CASE WHEN regexp_full_match(fs[4], '[0-9]+') THEN TRY_CAST(fs[4] AS BIGINT) END AS ts,
         src_file, line_no, 1 AS from_feed
  FROM classified WHERE feed = 'ratings' AND reason IS NULL
),
hist AS (
  SELECT user_id, movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS rating, ts, src_file, line_no, 0 AS from_feed
  FROM (SELECT DISTINCT user_id, movie_id, rating, ts, src_file, line_no FROM ratings)
  WHERE movie_id IS NOT NULL
),
cand AS (SELECT * FROM hist WHERE rating IS NOT NULL UNION ALL SELECT * FROM feed_rows)
SELECT user_id, movie_id, rating, ts, src_file, line_no FROM cand
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY ts DESC NULLS LAST, from_feed DESC, src_file DESC, line_no DESC) = 1
