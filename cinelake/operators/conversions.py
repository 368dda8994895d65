"""Which recommendation requests were followed by a rating of their user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_SECONDS = 86400
REQUEST_SCHEMA = "request_id long, user_id int, requested_at timestamp"
FOLLOWED_SCHEMA = "request_id long, movie_id int, first_rating long"
RATED_SCHEMA = "user_id int, movie_id int, timestamp long, day long"


def _day(seconds: Column) -> Column:
    return F.floor(seconds / DAY_SECONDS).cast("long")


def rated_times(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, timestamp`` with their ``day``; ratings without user or time follow nothing.

    Repeats stay, as they change no result and finding them would need all ratings in memory.
    """
    known = ratings.where("user_id IS NOT NULL AND timestamp IS NOT NULL").select("user_id", "movie_id", "timestamp")
    return known.withColumn("day", _day(F.col("timestamp").cast("decimal(20,0)")))


def request_days(requests: DataFrame) -> DataFrame:
    """Each request on both days that a rating within 24 hours can fall on."""
    day = _day(F.unix_micros("requested_at") / 1_000_000)
    return requests.where("user_id IS NOT NULL").withColumn("day", F.explode(F.array(day, day + 1)))


def following_ratings(requests: DataFrame, rated: DataFrame) -> DataFrame:
    """``request_id, movie_id, first_rating`` of all ratings at most 24 hours after a request of the same user.

    User and day are the join keys, so a very active user is spread over days.  A task holds its requests, which are
    few, and the ratings pass by unsorted.
    """
    late = F.col("timestamp").cast("decimal(20,0)") * 1_000_000 - F.unix_micros("requested_at")
    pairs = request_days(requests).hint("shuffle_hash").join(rated, ["user_id", "day"]).where(late.between(0, DAY_SECONDS * 1_000_000))
    return pairs.groupBy("request_id", "movie_id").agg(F.min("timestamp").alias("first_rating"))


def request_conversions(requests: DataFrame, followed: DataFrame) -> DataFrame:
    """Per request, the distinct movies rated within a day and the time of the first rating."""
    found = followed.groupBy("request_id").agg(
        F.count_distinct("movie_id").alias("movies"), F.min("first_rating").alias("first_rating")
    )
    return requests.join(found, "request_id", "left").select(
        "request_id", "user_id", "requested_at", F.coalesce("movies", F.lit(0)).cast("long").alias("movies"), "first_rating"
    )
