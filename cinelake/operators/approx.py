"""Distinct counts and quantiles that stay cheap at any scale.

Distinct counts use a HyperLogLog++ sketch, quantiles a histogram of the rating
values.  Both are combined in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.analytics import catalog_genres

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_distinct_raters(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per rated movie."""
    return fact.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("raters"))


def rating_quantiles_by_genre(fact: DataFrame, movies: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentile rating per genre token.

    Ratings are counted per movie and value, then per genre and value; the quantiles are read from the running
    count over the few values of a genre.
    """
    per_movie = fact.where(F.col("rating").isNotNull()).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    values = per_movie.join(catalog_genres(movies), "movie_id").groupBy("genre", "rating").agg(F.sum("n").alias("n"))
    genre = Window.partitionBy("genre")
    reached = values.withColumn("share", F.sum("n").over(genre.orderBy("rating")) / F.sum("n").over(genre))
    return reached.groupBy("genre").agg(
        *[F.min(F.when(F.col("share") >= q, F.col("rating"))).alias(name) for name, q in QUANTILES.items()]
    )
