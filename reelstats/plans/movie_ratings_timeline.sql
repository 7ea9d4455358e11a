-- Per movie and UTC calendar month of ts: valid lines and their mean rating.
WITH lines AS (SELECT DISTINCT movie_id, rating, ts, src_file, line_no FROM ratings),
valid AS (SELECT movie_id, ts, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r FROM lines WHERE movie_id IS NOT NULL AND ts IS NOT NULL)
SELECT movie_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS n_ratings, avg(r) AS avg_rating
FROM valid WHERE r IS NOT NULL GROUP BY ALL
