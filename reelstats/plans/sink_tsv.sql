-- Mean valid rating per movie, as saved and read back.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (SELECT movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r FROM lines WHERE movie_id IS NOT NULL)
SELECT movie_id, avg(r) AS avg_rating FROM valid WHERE r IS NOT NULL GROUP BY movie_id
