, recommended AS (
    SELECT DISTINCT built_at, user_id, movie_id
    FROM (SELECT built_at, user_id, unnest(movie_ids) AS movie_id FROM stored_lists) WHERE movie_id IS NOT NULL
),
outcomes AS (
    SELECT r.built_at, r.user_id, r.movie_id,
           bool_or(l.late <= 0) AS already_rated,
           bool_or(l.late > 0 AND l.late <= 2592000000000) AS rated,
           bool_or(l.late > 0 AND l.late <= 2592000000000 AND l.liked = 1) AS liked
    FROM recommended r LEFT JOIN (
        SELECT b.built_at, f.user_id, f.movie_id, f.liked,
               f."timestamp"::HUGEINT * 1000000 - epoch_us(b.built_at) AS late
        FROM liked f CROSS JOIN (SELECT DISTINCT built_at FROM recommended) b
    ) l USING (built_at, user_id, movie_id)
    GROUP BY ALL
)
SELECT built_at, count(DISTINCT user_id) AS users, count(*) AS recommended,
       count(*) FILTER (already_rated) AS already_rated, count(*) FILTER (rated) AS rated, count(*) FILTER (liked) AS liked
FROM outcomes GROUP BY built_at
