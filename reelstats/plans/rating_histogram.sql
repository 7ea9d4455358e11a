-- Per movie and valid rating value: lines and share of the movie's valid lines.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (SELECT movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r FROM lines WHERE movie_id IS NOT NULL),
c AS (SELECT movie_id, r AS rating, count(*) AS n_rows FROM valid WHERE r IS NOT NULL GROUP BY ALL)
SELECT movie_id, rating, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY movie_id) AS share FROM c
