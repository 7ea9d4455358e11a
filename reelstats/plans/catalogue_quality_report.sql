-- Catalogue ids with several distinct lines or a missing / space-padded last title.
WITH d AS (SELECT DISTINCT movie_id, title, src_file, line_no FROM movies),
v AS (SELECT movie_id, count(*) AS n_versions FROM d GROUP BY movie_id),
l AS (
  SELECT movie_id, title AS last_title FROM d
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, line_no DESC) = 1
),
x AS (
  SELECT movie_id, n_versions, last_title,
         CASE WHEN last_title IS NULL OR last_title = '' THEN 'missing'
              WHEN last_title <> trim(last_title, ' ') THEN 'spaces' END AS title_problem
  FROM v JOIN l USING (movie_id)
)
SELECT * FROM x WHERE n_versions > 1 OR title_problem IS NOT NULL
