-- Five best movies by (sum + 10 * overall mean) / (count + 10) over valid lines,
-- ties by movie id as text; titled from each movie's last line, untitled dropped.
WITH lines AS (SELECT DISTINCT movie_id, rating, src_file, line_no FROM ratings),
valid AS (SELECT movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r FROM lines WHERE movie_id IS NOT NULL),
per_movie AS (SELECT movie_id, count(*) AS n_ratings, sum(r) AS total FROM valid WHERE r IS NOT NULL GROUP BY movie_id),
overall AS (SELECT sum(total) / sum(n_ratings) AS mu FROM per_movie),
scored AS (
  SELECT movie_id, n_ratings, total / n_ratings AS mean_rating,
         (total + 10.0 * mu) / (n_ratings + 10.0) AS smoothed_rating
  FROM per_movie, overall
),
best AS (
  SELECT CAST(row_number() OVER (ORDER BY smoothed_rating DESC, movie_id) AS INTEGER) AS pos, *
  FROM scored ORDER BY smoothed_rating DESC, movie_id LIMIT 5
),
titles AS (
  SELECT movie_id, title FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT b.pos, b.movie_id, t.title, b.n_ratings, b.mean_rating, b.smoothed_rating
FROM best b JOIN titles t USING (movie_id) WHERE t.title IS NOT NULL ORDER BY b.pos
