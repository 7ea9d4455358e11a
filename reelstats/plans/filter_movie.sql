-- Rating rows of movie '10', compared as text.
SELECT user_id, movie_id, rating, src_file, line_no FROM ratings WHERE movie_id = '10'
