-- Rating rows with a valid integer rating of at least 4.
SELECT * FROM (
  SELECT user_id, movie_id,
         CASE WHEN regexp_full_match(trim(rating, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(rating, ' ') AS INTEGER) END AS rating,
         src_file, line_no
  FROM ratings) WHERE rating >= 4
