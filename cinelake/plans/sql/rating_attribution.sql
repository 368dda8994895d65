, lists AS (
    SELECT user_id, built_at, epoch_us(built_at)::HUGEINT AS since, arg_max({'ids': movie_ids}, list_id) AS newest
    FROM stored_lists GROUP BY ALL
),
timed AS (SELECT *, "timestamp"::HUGEINT * 1000000 AS micros FROM fact)
SELECT f.user_id, f.movie_id, f.rating, f."timestamp", l.built_at,
       NULLIF(list_position(l.newest.ids, f.movie_id), 0)::INTEGER AS rank
FROM timed f ASOF LEFT JOIN lists l ON f.user_id = l.user_id AND f.micros > l.since
