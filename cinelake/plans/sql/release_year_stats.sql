, years AS (
    SELECT movie_id, TRY_CAST(NULLIF(regexp_extract(title, '\((\d{4})\)\s*$', 1), '') AS INTEGER) AS release_year
    FROM movies
),
catalog AS (SELECT release_year, count(DISTINCT movie_id) AS movies FROM years GROUP BY release_year),
rated AS (
    SELECT y.release_year, count(*) AS ratings, avg(f.rating)::DOUBLE AS mean_rating
    FROM fact f JOIN years y ON f.movie_id = y.movie_id GROUP BY y.release_year
)
SELECT c.release_year, c.movies, coalesce(r.ratings, 0) AS ratings, r.mean_rating
FROM catalog c LEFT JOIN rated r ON c.release_year IS NOT DISTINCT FROM r.release_year
