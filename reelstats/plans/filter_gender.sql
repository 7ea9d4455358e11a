-- Profile rows whose gender is exactly 'F'.
SELECT user_id, gender, age, src_file, line_no FROM users WHERE gender = 'F'
