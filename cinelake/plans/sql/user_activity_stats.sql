SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating)::DOUBLE AS mean_rating,
       (sum(liked) / count(*))::DOUBLE AS liked_share, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM liked GROUP BY user_id
