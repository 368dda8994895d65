SELECT user_id,
       arg_max(gender, (file_name, line_no)) AS gender,
       arg_max(age, (file_name, line_no)) AS age,
       arg_max(occupation, (file_name, line_no)) AS occupation,
       arg_max(zip_code, (file_name, line_no)) AS zip_code,
       arg_max(country, (file_name, line_no)) AS country
FROM users_src WHERE user_id IS NOT NULL GROUP BY user_id
