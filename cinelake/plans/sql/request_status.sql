, catalog AS (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL),
rated AS (
    SELECT user_id, count(*) AS rated FROM (SELECT DISTINCT f.user_id, f.movie_id FROM fact f JOIN catalog c ON f.movie_id = c.movie_id)
    GROUP BY user_id
)
SELECT q.request_id, q.user_id, CAST(coalesce(q.top_n, 10) AS INTEGER) AS top_n,
       CASE WHEN q.user_id IS NULL OR q.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'unknown_user'
            WHEN coalesce(r.rated, 0) >= (SELECT count(*) FROM catalog) THEN 'no_candidates'
            ELSE 'ok' END AS status
FROM rec_requests q LEFT JOIN rated r ON q.user_id = r.user_id
