SELECT u.user_id, m.movie_id
FROM (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL) u,
     (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL) m
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.user_id = u.user_id AND f.movie_id = m.movie_id)
