-- Valid rating lines (counted once) of users with a profile row of gender 'F',
-- as (movie_id, rating).
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (SELECT user_id, movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS rating FROM lines WHERE movie_id IS NOT NULL)
SELECT movie_id, rating FROM valid
WHERE rating IS NOT NULL AND user_id IN (SELECT user_id FROM users WHERE gender = 'F')
