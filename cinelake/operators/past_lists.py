"""Stored recommendation lists: what became of them, and how they compare with newer ones.

A stored list is ``(list_id, built_at, user_id, movie_ids)``.  Lists may be NULL or empty and may
repeat a movie or hold NULL ids; a user may have several lists of one build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTCOME_SECONDS = 30 * 86400
#: Column for the part of the current lists that holds a user, and the lists in a part.
PART = "user_part"
LISTS_PER_PART = 250_000


def recommendation_outcomes(stored_lists: DataFrame, liked: DataFrame, seconds: int = OUTCOME_SECONDS) -> DataFrame:
    """Per build: users, recommended movies, and those rated before, rated soon after, and liked.

    A user's ratings of a movie are gathered once per pair, so a pair with many ratings meets
    its few builds in one row.
    """
    recommended = (
        stored_lists.select("built_at", "user_id", F.explode("movie_ids").alias("movie_id"))
        .where(F.col("movie_id").isNotNull())
        .distinct()
    )
    rated = liked.select("user_id", "movie_id", "timestamp", "liked").join(
        recommended.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_semi"
    )
    built = F.unix_micros("built_at")
    # Decimals hold every time in microseconds, however wrong the time of an event is.
    late = F.col("timestamp").cast("decimal(20,0)") * 1_000_000 - built
    soon = (late > 0) & (late <= seconds * 1_000_000)
    outcomes = recommended.join(rated, ["user_id", "movie_id"], "left").groupBy("built_at", "user_id", "movie_id").agg(
        F.coalesce(F.max((late <= 0).cast("int")), F.lit(0)).alias("already_rated"),
        F.coalesce(F.max(soon.cast("int")), F.lit(0)).alias("rated"),
        F.coalesce(F.max((soon & (F.col("liked") == 1)).cast("int")), F.lit(0)).alias("liked"),
    )
    sums = [F.sum(c).cast("long").alias(c) for c in ("recommended", "already_rated", "rated", "liked")]
    per_user = outcomes.groupBy("built_at", "user_id").agg(
        F.count(F.lit(1)).alias("recommended"), *[F.sum(c).alias(c) for c in ("already_rated", "rated", "liked")]
    )
    return per_user.groupBy("built_at").agg(F.count(F.lit(1)).alias("users"), *sums)


def latest_build(stored_lists: DataFrame) -> DataFrame:
    """All lists of the newest build."""
    newest = stored_lists.agg(F.max("built_at").alias("built_at"))
    return stored_lists.join(newest, "built_at", "left_semi")


def recommendation_freshness(current: DataFrame, stored_lists: DataFrame) -> DataFrame:
    """Per user, how many movies of the current list the newest stored build already held.

    ``current`` has a row per ``user_id, rank, movie_id``.
    """
    old = (
        latest_build(stored_lists)
        .select("user_id", F.explode("movie_ids").alias("movie_id"))
        .distinct()
        .withColumn("old", F.lit(True))
    )
    marked = current.select("user_id", "rank", "movie_id").join(old, ["user_id", "movie_id"], "left")
    ranked = F.array_sort(F.collect_list(F.struct("rank", "movie_id")))
    return marked.groupBy("user_id").agg(
        F.transform(ranked, lambda entry: entry["movie_id"]).alias("movie_ids"),
        F.count(F.lit(1)).cast("int").alias("listed"),
        F.count("old").cast("int").alias("repeated"),
    )


def starting_lists(stored_lists: DataFrame) -> DataFrame:
    """One list per user of the newest build: the last one stored, without NULL ids and repeats of a movie."""
    ids = F.array_compact(F.array_distinct(F.coalesce("movie_ids", F.array().cast("array<int>"))))
    return (
        latest_build(stored_lists)
        .groupBy("user_id", "built_at")
        .agg(F.max_by("movie_ids", "list_id").alias("movie_ids"))
        .select("user_id", "built_at", ids.alias("movie_ids"))
    )


def in_parts(lists: DataFrame) -> DataFrame:
    """The starting lists as a table to keep current: nothing ``removed`` yet, and the :data:`PART` of each user."""
    parts = max(1, -(-lists.count() // LISTS_PER_PART))
    part = F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int")
    return lists.select("user_id", "movie_ids", F.lit(0).alias("removed"), part.alias(PART))


def without_rated(lists: DataFrame, rated: DataFrame) -> DataFrame:
    """The lists of :func:`in_parts` without the movies that ``rated`` pairs their user with; ``removed`` counts them.

    ``rated`` holds pairs that stand in the lists, so a user has no more of them than listed movies.  Pairs that
    left before change nothing.
    """
    gone = rated.groupBy("user_id").agg(F.collect_set("movie_id").alias("gone"))
    kept = F.array_except("movie_ids", F.coalesce("gone", F.array().cast("array<int>")))
    removed = F.col("removed") + F.size("movie_ids") - F.size(kept)
    return lists.join(gone, "user_id", "left").select("user_id", kept.alias("movie_ids"), removed.alias("removed"), PART)


def rating_attribution(fact: DataFrame, stored_lists: DataFrame) -> DataFrame:
    """Each rating with the build time of the list its user had at the time, and the movie's rank in it.

    A user's lists become intervals, each up to the next build, and a rating falls into at most one.  The
    join is on the user, so adaptive skew handling spreads a very active one.
    """
    seconds = F.col("timestamp").cast("decimal(20,0)") * 1_000_000
    in_force = stored_lists.groupBy("user_id", "built_at").agg(F.max_by(F.struct("movie_ids"), "list_id").alias("newest"))
    until = F.lead(F.unix_micros("built_at")).over(Window.partitionBy("user_id").orderBy("built_at"))
    lists = in_force.select(
        F.col("user_id").alias("of_user"), "built_at", F.unix_micros("built_at").alias("since"), until.alias("until"), "newest.movie_ids"
    )
    falls = (F.col("since") < seconds) & (F.col("until").isNull() | (seconds <= F.col("until")))
    joined = fact.join(lists, (F.col("user_id") == F.col("of_user")) & falls, "left")
    rank = F.nullif(F.array_position("movie_ids", F.col("movie_id")), F.lit(0)).cast("int")
    return joined.select("user_id", "movie_id", "rating", "timestamp", "built_at", rank.alias("rank"))
