-- Distinct rating lines by users with a profile row of gender 'F'.
SELECT DISTINCT src_file, line_no, movie_id, rating FROM ratings
WHERE user_id IN (SELECT user_id FROM users WHERE gender = 'F')
