-- Each user's last profile row in file order.
SELECT user_id, gender, age, occupation, zip, updated_at, src_file, line_no FROM users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, line_no DESC) = 1
