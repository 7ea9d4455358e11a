-- Five best movies by mean valid rating among users with any profile row of
-- gender 'F', ties by movie id as text; titles from each movie's last line,
-- winners without a title dropped; ordered by score, then movie id.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (
  SELECT user_id, movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r FROM lines WHERE movie_id IS NOT NULL
),
scores AS (
  SELECT movie_id, avg(r) AS avg_rating FROM valid
  WHERE r IS NOT NULL AND user_id IN (SELECT user_id FROM users WHERE gender = 'F')
  GROUP BY movie_id
),
best AS (SELECT * FROM scores ORDER BY avg_rating DESC, movie_id LIMIT 5),
titles AS (
  SELECT movie_id, title FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT t.title, b.avg_rating FROM best b JOIN titles t USING (movie_id)
WHERE t.title IS NOT NULL ORDER BY b.avg_rating DESC, b.movie_id
