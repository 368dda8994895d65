"""Per-user and per-segment analytics, computed for all users at once.

Per-user rankings use ``row_number`` over ``partitionBy("user_id")`` with a
rank filter, which Spark plans as a per-partition group limit before the
shuffle, so a very active user never sends all of their rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import calendar_parts, genre_list
from cinelake.operators.analytics import catalog_genres, with_liked
from cinelake.operators.star import with_calendar_month


def user_profiles(users_with_source: DataFrame) -> DataFrame:
    """One (gender, age, occupation) per user id, from its first line.

    The first line is the least ``(file_name, line_no)``; ``min_by`` is a
    partial aggregate, so repeated ids are combined map-side.
    """
    first = F.min_by(
        F.struct("gender", "age", "occupation"),
        F.struct("file_name", "line_no"),
    )
    return (
        users_with_source.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(first.alias("p"))
        .select("user_id", "p.gender", "p.age", "p.occupation")
    )


def user_history(fact: DataFrame, movies: DataFrame) -> DataFrame:
    """Every fact rating with ``liked``, left-joined to title and genres."""
    return with_liked(fact).join(movies.select("movie_id", "title", "genres"), "movie_id", "left").select(
        "user_id", "movie_id", "rating", "timestamp", "liked", "title", "genres"
    )


def newest_ratings(ratings: DataFrame, n: int, *ties: str) -> DataFrame:
    """Each user's ``n`` newest rows with their ``rank``; ties by movie, rating and ``ties``."""
    order = [F.col("timestamp").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ("movie_id", "rating", *ties)]]
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(*order))
    return ratings.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)


def recent_ratings(fact: DataFrame, movies: DataFrame, n: int = 20) -> DataFrame:
    """Each user's ``n`` most recent ratings with title and genres, newest first.

    Only ``n`` ratings a user meet the catalog.  They are ranked again afterwards, as a movie with several
    catalog rows takes several places.
    """
    titled = newest_ratings(fact, n).drop("rank").join(movies.select("movie_id", "title", "genres"), "movie_id", "left")
    return newest_ratings(titled, n, "title", "genres").select(
        "user_id", "rank", "movie_id", "title", "genres", "rating", "timestamp"
    )


def user_pages(requested: DataFrame, history: DataFrame, profiles: DataFrame, n: int = 20) -> DataFrame:
    """One row per requested user: profile, ``n`` newest ratings and genre preferences.

    ``requested`` holds distinct ids.  Lists are empty for users without ratings; a user's lists hold at
    most ``n`` ratings and one entry per genre.
    """
    theirs = history.join(requested, "user_id", "left_semi")
    entry = F.struct("rank", F.struct("movie_id", "title", "genres", "rating", "timestamp").alias("page"))
    recent = newest_ratings(theirs, n, "title", "genres").groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["page"]).alias("recent")
    )
    counts = (
        theirs.select("user_id", "liked", F.explode(genre_list(F.col("genres"))).alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.sum("liked").alias("count"))
    )
    by_count = F.array_sort(F.collect_list(F.struct((-F.col("count")).alias("least"), "genre")))
    preferences = counts.groupBy("user_id").agg(
        F.transform(by_count, lambda e: F.struct(e["genre"].alias("genre"), (-e["least"]).alias("count"))).alias("preferences")
    )
    pages = (
        requested.join(profiles.withColumn("found", F.lit(True)), "user_id", "left")
        .join(recent, "user_id", "left")
        .join(preferences, "user_id", "left")
    )
    return pages.select(
        "user_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        "gender",
        "age",
        "occupation",
        *[F.coalesce(c, F.array().cast(pages.schema[c].dataType)).alias(c) for c in ("recent", "preferences")],
    )


def genre_preferences(liked: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user and genre token, how many of the user's ratings were liked."""
    return (
        liked.select("user_id", "movie_id", "liked")
        .join(catalog_genres(movies), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("liked").cast("long").alias("count"))
    )


def user_activity_stats(liked: DataFrame) -> DataFrame:
    """Per user: volume, distinct movies, mean rating, like share, active period."""
    return liked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("mean_rating"),
        (F.sum("liked") / F.count(F.lit(1))).cast("double").alias("liked_share"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def monthly_rating_trend(fact: DataFrame) -> DataFrame:
    """Per UTC calendar month of event time: ratings, mean rating, active users."""
    return (
        with_calendar_month(fact)
        .where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.avg("rating").alias("mean_rating"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def liked_by_genre(liked: DataFrame, movies: DataFrame, *by: str) -> DataFrame:
    """Sums of the ratings per genre token occurrence and ``by``.

    Ratings are summed per movie first, so the catalog and its genres meet a row per movie and
    group, not each rating.
    """
    per_movie = liked.groupBy("movie_id", *by).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
        F.sum("liked").alias("liked"),
    )
    sums = ["ratings", "rated", "rating_sum", "liked"]
    return per_movie.join(catalog_genres(movies), "movie_id").groupBy("genre", *by).agg(*[F.sum(c).alias(c) for c in sums])


def genre_rating_stats(liked: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre token occurrence: ratings, rated, mean rating and like share."""
    return liked_by_genre(liked, movies).select(
        "genre",
        "ratings",
        "rated",
        F.try_divide(F.col("rating_sum").cast("double"), F.col("rated").cast("double")).alias("mean_rating"),
        (F.col("liked") / F.col("ratings")).alias("liked_share"),
    )


def genre_demographic_heatmap(liked: DataFrame, movies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Like rate per (genre, gender, age) over token occurrences."""
    segments = profiles.select("user_id", "gender", "age").where(F.col("gender").isNotNull() & F.col("age").isNotNull())
    counts = liked_by_genre(liked.join(segments, "user_id"), movies, "gender", "age")
    return counts.select("genre", "gender", "age", "ratings", (F.col("liked") / F.col("ratings")).alias("like_rate"))


def demographic_popular_movies(fact: DataFrame, profiles: DataFrame, n: int = 10) -> DataFrame:
    """Most rated movies per (gender, age) group, a fallback for new users."""
    stats = (
        fact.select("user_id", "movie_id", "rating")
        .join(profiles.select("user_id", "gender", "age"), "user_id")
        .where(F.col("gender").isNotNull() & F.col("age").isNotNull())
        .groupBy("gender", "age", "movie_id")
        .agg(F.count("rating").alias("count"), F.avg("rating").alias("avg_rating"))
    )
    order = Window.partitionBy("gender", "age").orderBy(
        F.col("count").desc(), F.col("avg_rating").desc_nulls_last(), F.col("movie_id").asc_nulls_last()
    )
    return (
        stats.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("gender", "age", F.col("rank").cast("int"), "movie_id", "count", "avg_rating")
    )


def weekday_rating_profile(fact: DataFrame) -> DataFrame:
    """Per UTC day of week (1 = Sunday): ratings, mean rating, active users."""
    day = calendar_parts(F.col("timestamp"))["day_of_week"]
    return (
        fact.select("user_id", "rating", day.alias("day_of_week"))
        .where(F.col("day_of_week").isNotNull())
        .groupBy("day_of_week")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.avg("rating").alias("mean_rating"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def genre_monthly_trend(liked: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre token and UTC calendar month: ratings and like share."""
    dated = with_calendar_month(liked).where(F.col("year").isNotNull())
    counts = liked_by_genre(dated, movies, "year", "month")
    return counts.select("genre", "year", "month", "ratings", (F.col("liked") / F.col("ratings")).alias("liked_share"))


def user_retention_cohorts(fact: DataFrame) -> DataFrame:
    """Of the users who began rating in a month, how many rate in each later month.

    A user's months are few and distinct, so everything after the first aggregation works on a row
    per user and active month.
    """
    months = (
        with_calendar_month(fact)
        .where(F.col("year").isNotNull())
        .select("user_id", (F.col("year") * 12 + F.col("month") - 1).alias("active"))
        .distinct()
    )
    cohort = months.withColumn("cohort", F.min("active").over(Window.partitionBy("user_id")))
    counts = cohort.groupBy("cohort", (F.col("active") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("users")
    )
    # Every user of a cohort is active in its first month.
    begun = counts.where("months_since = 0").select("cohort", F.col("users").alias("cohort_users"))
    return counts.join(begun, "cohort").select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"),
        "users",
        "cohort_users",
        (F.col("users") / F.col("cohort_users")).alias("retention"),
    )
