SELECT user_id, gender, age, occupation, zip_code, country FROM users_src
