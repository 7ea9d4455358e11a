-- Each movie's last catalogue row, replaced by its last counted feed line in
-- arrival order (arrived_at, src_file, line_no).
WITH base AS (
  SELECT movie_id, title, genres FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, line_no DESC) = 1
),
f AS (SELECT *, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), '::') AS fs FROM feed_lines WHERE feed = 'movies'),
upd AS (
  SELECT fs[1] AS movie_id, fs[2] AS title, fs[3] AS genres
  FROM f WHERE regexp_full_match(fs[1], '[0-9]+') AND fs[2] IS NOT NULL AND fs[2] <> ''
  QUALIFY row_number() OVER (PARTITION BY fs[1] ORDER BY arrived_at DESC, src_file DESC, line_no DESC) = 1
)
SELECT * FROM upd
UNION ALL
SELECT * FROM base WHERE movie_id NOT IN (SELECT movie_id FROM upd)
