-- For every movie, the ten others with the largest share of common fans.
WITH fans AS (
  SELECT DISTINCT user_id, movie_id FROM ratings
  WHERE movie_id IS NOT NULL AND regexp_full_match(trim(rating, ' '), '-?[0-9]+') AND try_cast(trim(rating, ' ') AS INTEGER) >= 4
),
n AS (SELECT movie_id, count(*) AS fans FROM fans GROUP BY ALL),
common AS (
  SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common
  FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY ALL HAVING count(*) >= 5
),
ranked AS (
  SELECT c.*, n_common / (n.fans + o.fans - n_common) AS similarity,
    row_number() OVER (PARTITION BY c.movie_id ORDER BY n_common / (n.fans + o.fans - n_common) DESC, n_common DESC, other_movie_id) AS pos
  FROM common c JOIN n ON n.movie_id = c.movie_id JOIN n o ON o.movie_id = c.other_movie_id
),
titles AS (
  SELECT movie_id, title FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_file DESC, line_no DESC) = 1
)
SELECT ranked.movie_id, pos::INTEGER AS pos, other_movie_id, title AS other_title, n_common, similarity
FROM ranked LEFT JOIN titles ON titles.movie_id = other_movie_id WHERE pos <= 10
