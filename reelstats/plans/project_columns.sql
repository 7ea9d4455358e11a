-- Valid rating lines, counted once, narrowed to (movie_id, rating).
WITH lines AS (SELECT DISTINCT movie_id, rating, src_file, line_no FROM ratings),
valid AS (SELECT movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS rating FROM lines WHERE movie_id IS NOT NULL)
SELECT movie_id, rating FROM valid WHERE rating IS NOT NULL
