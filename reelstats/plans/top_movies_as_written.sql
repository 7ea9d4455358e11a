-- One rating per female user (their last valid line), one movie per distinct
-- average (greatest id), five highest averages, in movie-id text order.
WITH lines AS (SELECT DISTINCT user_id, movie_id, rating, src_file, line_no FROM ratings),
valid AS (
  SELECT user_id, movie_id, CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+') THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS r, src_file, line_no FROM lines WHERE movie_id IS NOT NULL
),
one_each AS (
  SELECT * FROM valid
  WHERE r IS NOT NULL AND user_id IN (SELECT user_id FROM users WHERE gender = 'F')
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, line_no DESC) = 1
),
scores AS (SELECT movie_id, avg(r) AS avg_rating FROM one_each GROUP BY movie_id),
best AS (
  SELECT avg_rating, max(movie_id) AS movie_id FROM scores GROUP BY avg_rating
  ORDER BY avg_rating DESC LIMIT 5
),
titles AS (
  SELECT movie_id, title FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT t.title, b.avg_rating FROM best b JOIN titles t USING (movie_id)
WHERE t.title IS NOT NULL ORDER BY b.movie_id
