SELECT user_id, gender, age, occupation FROM profiles
