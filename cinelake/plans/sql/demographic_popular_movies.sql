, stats AS (
    SELECT p.gender, p.age, f.movie_id, count(f.rating) AS count, avg(f.rating)::DOUBLE AS avg_rating
    FROM fact f JOIN profiles p ON f.user_id = p.user_id
    WHERE p.gender IS NOT NULL AND p.age IS NOT NULL
    GROUP BY p.gender, p.age, f.movie_id
)
SELECT gender, age, rank, movie_id, count, avg_rating FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY gender, age
            ORDER BY count DESC, avg_rating DESC NULLS LAST, movie_id ASC) AS INTEGER) AS rank FROM stats
) WHERE rank <= 10
