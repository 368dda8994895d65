SELECT user_id, rank, movie_id, title, genres, rating, "timestamp" FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC NULLS LAST,
            movie_id ASC NULLS LAST, rating ASC NULLS LAST, title ASC NULLS LAST, genres ASC NULLS LAST) AS INTEGER) AS rank
    FROM history
) WHERE rank <= 20
