"""The gold star schema: movie, user and time dimensions and the rating fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import calendar_parts

FACT_COLUMNS = ["user_id", "movie_id", "rating", "timestamp"]


def dim_movies(movies: DataFrame) -> DataFrame:
    """Every silver movie row, three columns, no deduplication."""
    return movies.select("movie_id", "title", "genres")


def dim_users(users: DataFrame) -> DataFrame:
    """Every silver user row, five columns, no deduplication."""
    return users.select("user_id", "gender", "age", "occupation", "zip_code")


def dim_time(ratings: DataFrame) -> DataFrame:
    """One row per distinct rating timestamp (NULL included) with UTC parts.

    ``time_id`` equals the epoch-second timestamp.  Orphan ratings count too,
    since the dimension is built from silver ratings, not from the fact.
    """
    parts = calendar_parts(F.col("timestamp"))
    return (
        ratings.select("timestamp")
        .distinct()
        .select(
            F.col("timestamp").alias("time_id"),
            "timestamp",
            parts["year"].alias("year"),
            parts["month"].alias("month"),
            parts["day"].alias("day"),
            parts["day_of_week"].alias("day_of_week"),
        )
    )


def fact_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings whose movie and user exist in the dimensions and whose time is known.

    Inner equi-joins keep one row per matching dimension row, so a duplicated
    dimension id multiplies its ratings and repeated ratings stay repeated.
    The join to the time dimension is replaced by ``timestamp IS NOT NULL``:
    the time dimension holds exactly the distinct timestamps of these ratings
    and contributes no column.  Spark chooses the join strategy from the size
    of the dimension keys (broadcast when small, sort-merge with adaptive skew
    splitting for the hot movie otherwise).
    """
    movie_keys = movies.select("movie_id").where(F.col("movie_id").isNotNull())
    user_keys = users.select("user_id").where(F.col("user_id").isNotNull())
    return (
        ratings.where(F.col("timestamp").isNotNull())
        .join(movie_keys, "movie_id")
        .join(user_keys, "user_id")
        .select(*FACT_COLUMNS)
    )


def with_calendar_month(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add UTC ``year`` and ``month`` of an epoch-second column."""
    parts = calendar_parts(F.col(ts_col))
    return df.withColumn("year", parts["year"]).withColumn("month", parts["month"])
