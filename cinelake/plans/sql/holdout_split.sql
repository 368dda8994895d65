SELECT f.user_id, f.movie_id, u.gender, u.age, u.occupation, g.genres_list,
       CASE WHEN f.rating >= 4 THEN 1 ELSE 0 END AS label,
       (('0x' || substr(md5('42:' || f.user_id::VARCHAR || ':' || f.movie_id::VARCHAR), 1, 8))::BIGINT % 100) < 20 AS is_test
FROM fact f JOIN users u ON f.user_id = u.user_id JOIN movie_genres g ON f.movie_id = g.movie_id
