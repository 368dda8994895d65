, catalog_genres AS (SELECT DISTINCT movie_id, unnest(genres_list) AS genre FROM movie_genres),
moments AS (SELECT DISTINCT user_id, movie_id, "timestamp" FROM liked),
shared AS (
    SELECT a.user_id, a.movie_id, a."timestamp", count(*) AS genre_ratings, avg(b.rating) AS genre_mean
    FROM moments a
    JOIN liked b ON b.user_id = a.user_id AND b."timestamp" < a."timestamp" AND b.rating IS NOT NULL
    JOIN catalog_genres ga ON ga.movie_id = a.movie_id
    JOIN catalog_genres gb ON gb.movie_id = b.movie_id AND gb.genre = ga.genre
    GROUP BY ALL
)
SELECT l.user_id, l.movie_id, l."timestamp", l.liked AS label,
       count(l.rating) OVER by_user AS user_ratings, avg(l.rating) OVER by_user AS user_mean,
       count(l.rating) OVER by_movie AS movie_ratings, avg(l.rating) OVER by_movie AS movie_mean,
       coalesce(s.genre_ratings, 0) AS genre_ratings, s.genre_mean
FROM liked l LEFT JOIN shared s ON s.user_id = l.user_id AND s.movie_id = l.movie_id AND s."timestamp" = l."timestamp"
WINDOW by_user AS (PARTITION BY l.user_id ORDER BY l."timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
       by_movie AS (PARTITION BY l.movie_id ORDER BY l."timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
