"""What was known about a user and a movie just before each rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 86400
#: Users and movies with more ratings than this have their time split into blocks.
MOST_ROWS = 1_000_000
#: Ratings that are sorted by one task, before each is repeated for its genres.
TASK_ROWS = 250_000


def _in_blocks(ratings: DataFrame, key: str, large: DataFrame, block_seconds: int) -> DataFrame:
    """Add ``<key>_block``: the part of time of a rating of a ``large`` key, 0 for all other keys."""
    block = F.when(F.col("large"), F.expr(f"timestamp div {block_seconds}")).otherwise(0)
    marked = ratings.join(F.broadcast(large.withColumn("large", F.lit(True))), key, "left")
    return marked.withColumn(f"{key}_block", block).drop("large")


def _before_blocks(ratings: DataFrame, key: str, *by: str) -> DataFrame:
    """Number ``n0`` and sum ``sum0`` of a key's ratings before each of its blocks."""
    block = f"{key}_block"
    blocks = ratings.groupBy(key, block, *by).agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    earlier = Window.partitionBy(key, *by).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(key, block, *by, F.sum("n").over(earlier).alias("n0"), F.sum("total").over(earlier).alias("sum0"))


def _before(name: str, keys: list[str], n0: Column, sum0: Column) -> dict[str, Column]:
    """Number and sum of the ratings of ``keys`` at smaller timestamps, those before the block included."""
    earlier = Window.partitionBy(*keys).orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    return {
        f"{name}_ratings": F.coalesce(n0, F.lit(0)) + F.coalesce(F.count("rating").over(earlier), F.lit(0)),
        f"{name}_sum": F.coalesce(sum0, F.lit(0)) + F.coalesce(F.sum("rating").over(earlier), F.lit(0)),
    }


def rating_history_features(
    liked: DataFrame, movie_genres: DataFrame, block_seconds: int = BLOCK_SECONDS, most_rows: int = MOST_ROWS
) -> DataFrame:
    """One row per liked-flag row with the number and mean of earlier ratings: the user's, the movie's and the user's in its genres.

    Ratings count if their timestamp is smaller, so copies of a row and later ratings never do.  A user's earlier
    rating counts once per genre that both movies have.  Each rating is shuffled twice, to its movie and to its
    user.  Movies and users with a large part of all ratings are spread by time.
    """
    rows = liked.select("user_id", "movie_id", "rating", "timestamp", F.col("liked").alias("label"))
    rows = rows.dropna(subset=["user_id", "movie_id", "timestamp"])
    large = {key: rows.groupBy(key).count().where(F.col("count") > most_rows).select(key) for key in ("user_id", "movie_id")}
    for key, keys in large.items():
        rows = _in_blocks(rows, key, keys, block_seconds)
    tasks = -(-liked.count() // TASK_ROWS) or 1
    genres = movie_genres.select("movie_id", F.explode("genres_list").alias("genre")).distinct()
    genre_lists = genres.groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))

    movie_keys = ["movie_id", "movie_id_block"]
    of_large = rows.join(F.broadcast(large["movie_id"]), "movie_id", "left_semi")
    movies = genre_lists.join(_before_blocks(of_large, "movie_id"), "movie_id", "full").fillna(0, ["movie_id_block"])
    by_movie = rows.repartition(tasks, *movie_keys).join(movies, movie_keys, "left")
    by_movie = by_movie.withColumns(_before("movie", movie_keys, F.col("n0"), F.col("sum0"))).drop("n0", "sum0")

    user_keys = ["user_id", "user_id_block"]
    of_large = rows.join(F.broadcast(large["user_id"]), "user_id", "left_semi")
    in_genres = _before_blocks(of_large.join(genres, "movie_id"), "user_id", "genre").groupBy(*user_keys).agg(
        F.map_from_entries(F.collect_list(F.struct("genre", F.struct("n0", "sum0")))).alias("in_genres")
    )
    users = _before_blocks(of_large, "user_id").join(in_genres, user_keys, "left")
    by_user = by_movie.repartition(tasks, *user_keys).join(users, user_keys, "left")
    by_user = by_user.withColumns(_before("user", user_keys, F.col("n0"), F.col("sum0"))).drop("n0", "sum0")

    # The row number tells copies of a rating apart when its genres are added up.
    each = by_user.withColumn("row", F.monotonically_increasing_id()).withColumn("genre", F.explode_outer("genres"))
    start = F.try_element_at("in_genres", F.col("genre"))
    each = each.withColumns(_before("genre", [*user_keys, "genre"], start["n0"], start["sum0"]))
    kept = ["movie_id", "timestamp", "label", "user_ratings", "user_sum", "movie_ratings", "movie_sum"]
    known = each.groupBy(*user_keys, "row").agg(
        *[F.first(c).alias(c) for c in kept],
        *[F.coalesce(F.sum(F.when(F.col("genre").isNotNull(), F.col(c))), F.lit(0)).alias(c) for c in ("genre_ratings", "genre_sum")],
    )
    features = []
    for name in ("user", "movie", "genre"):
        mean = F.try_divide(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_ratings").cast("double"))
        features += [F.col(f"{name}_ratings"), mean.alias(f"{name}_mean")]
    return known.select("user_id", "movie_id", "timestamp", "label", *features)
