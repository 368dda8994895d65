SELECT h.genre, p.gender, p.age, count(*) AS ratings, (sum(h.liked) / count(*))::DOUBLE AS like_rate
FROM history_genres h JOIN profiles p ON h.user_id = p.user_id
WHERE p.gender IS NOT NULL AND p.age IS NOT NULL
GROUP BY h.genre, p.gender, p.age
