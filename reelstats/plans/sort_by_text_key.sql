-- Distinct rating lines per movie id, in binary text order, with positions.
WITH lines AS (SELECT DISTINCT src_file, line_no, movie_id FROM ratings),
counts AS (SELECT movie_id, count(*) AS n_rows FROM lines WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT row_number() OVER (ORDER BY movie_id) AS pos, movie_id, n_rows FROM counts ORDER BY pos
