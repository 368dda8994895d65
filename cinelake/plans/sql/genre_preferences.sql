SELECT user_id, genre, CAST(sum(liked) AS BIGINT) AS count FROM history_genres GROUP BY user_id, genre
