, following AS (
    SELECT q.request_id, r.movie_id, r."timestamp"
    FROM rec_requests q JOIN ratings r ON q.user_id = r.user_id
    WHERE r."timestamp"::HUGEINT * 1000000 BETWEEN epoch_us(q.requested_at) AND epoch_us(q.requested_at) + 86400000000
)
SELECT request_id, user_id, requested_at, count(DISTINCT movie_id) AS movies, min("timestamp") AS first_rating
FROM rec_requests LEFT JOIN following USING (request_id) GROUP BY ALL
