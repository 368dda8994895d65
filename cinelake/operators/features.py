"""Model inputs: labelled training rows, genre indicators and a seeded split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import md5_bucket
from cinelake.operators.analytics import LIKE_THRESHOLD

SPLIT_SEED = 42
TEST_PERCENT = 20


def training_rows(
    fact: DataFrame,
    users: DataFrame,
    movie_genres: DataFrame,
    threshold: int = LIKE_THRESHOLD,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One labelled row per fact row and matching user and movie rows.

    Inner joins, so a repeated dimension id multiplies rows exactly as in the
    fact.  ``label`` is 1 when the rating reaches the like threshold.
    ``keep`` names further columns of the fact.
    """
    return (
        fact.select("user_id", "movie_id", "rating", *keep)
        .join(users.select("user_id", "gender", "age", "occupation"), "user_id")
        .join(movie_genres.select("movie_id", "genres_list"), "movie_id")
        .select(
            "user_id",
            "movie_id",
            "gender",
            "age",
            "occupation",
            "genres_list",
            F.when(F.col("rating") >= F.lit(threshold), 1).otherwise(0).alias("label"),
            *keep,
        )
    )


def genre_set(genres_list: Column) -> Column:
    """Order-free key of a genre list: its distinct tokens, sorted."""
    return F.array_sort(F.array_distinct(genres_list))


def genre_indicators(movie_genres: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One 0/1 indicator per (movie row, vocabulary genre).

    The vocabulary (``genre``, ``position``) is joined as a single row, which each movie row then expands.
    """
    entries = vocabulary.agg(F.collect_list(F.struct("genre", "position")).alias("entries"))
    flagged = F.transform(
        "entries",
        lambda e: F.struct(
            e["genre"].alias("genre"),
            e["position"].alias("position"),
            F.array_contains(F.col("genres_list"), e["genre"]).cast("int").alias("indicator"),
        ),
    )
    return movie_genres.crossJoin(entries).select("movie_id", F.inline(flagged))


def holdout_split(
    rows: DataFrame,
    keys: tuple[str, ...] = ("user_id", "movie_id"),
    seed: int = SPLIT_SEED,
    test_percent: int = TEST_PERCENT,
) -> DataFrame:
    """Add ``is_test``: MD5 bucket of ``seed:key1:key2`` below ``test_percent``.

    Rows of one key always fall on the same side, independent of
    partitioning and row order.
    """
    bucket = md5_bucket(seed, *[F.col(k) for k in keys])
    return rows.withColumn("is_test", bucket < F.lit(test_percent))
