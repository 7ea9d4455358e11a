-- Ratings per age group at the time of rating and genre.
WITH r AS (
  SELECT DISTINCT src_file, line_no, user_id, movie_id, ts, try_cast(trim(rating, ' ') AS INTEGER) AS rating FROM ratings
  WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND regexp_full_match(trim(rating, ' '), '-?[0-9]+')
),
aged AS (
  SELECT r.*, u.age FROM r JOIN users u ON u.user_id = r.user_id AND epoch_us(u.updated_at) <= r.ts::HUGEINT * 1000000
  WHERE r.rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.src_file, r.line_no ORDER BY u.updated_at DESC, u.src_file DESC, u.line_no DESC) = 1
),
g AS (
  SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre
  FROM (SELECT * FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, line_no DESC) = 1)
)
SELECT age, genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(rating) AS avg_rating
FROM aged JOIN g USING (movie_id) WHERE age IS NOT NULL AND genre NOT IN ('', '(no genres listed)') GROUP BY age, genre
