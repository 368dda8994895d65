"""Movie ratings corrected for generous and harsh users, with few ratings pulled to the mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import require_checkpoint_dir

#: Weight of the squared offsets against the squared errors.
PENALTY = 10.0
#: The search ends once the weighted length of the residual has shrunk to this part of the first one.
TOLERANCE = 1e-11
MAX_STEPS = 500


def adjusted_movie_ratings(latest: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """Per movie, the mean of all ratings plus the movie's offset in the ridge regression on users and movies.

    ``latest`` is a stored table, as each step reads it, with one row per user and movie; rows without a rating don't count.  The best user offsets follow from
    the movie offsets, so only the latter are searched for, by conjugate gradients.  Each step sends a number per movie
    to its raters and back as sums per user and movie, which are combined before each shuffle.  Two sums per step
    reach the driver.  Each step's state is checkpointed, so a lost executor costs one step at most.
    """
    require_checkpoint_dir(latest.sparkSession)
    rated = latest.where("rating IS NOT NULL").select("user_id", "movie_id", "rating")
    mean = rated.agg(F.sum("rating") / F.count("rating")).first()[0]
    if mean is None:
        mean = 0.0
    users = rated.groupBy("user_id").agg(
        F.count("*").alias("user_n"), (F.sum("rating") - F.count("*") * F.lit(mean)).alias("user_error")
    )
    links = rated.select("user_id", "movie_id")
    user_offset = users.select("user_id", (F.col("user_error") / (F.col("user_n") + penalty)).alias("share"))
    explained = links.join(user_offset, "user_id").groupBy("movie_id").agg(F.sum("share").alias("explained"))
    movies = rated.groupBy("movie_id").agg(F.count("*").alias("ratings"), F.sum("rating").alias("rating_sum"))
    residual = F.col("rating_sum") - F.col("ratings") * F.lit(mean) - F.col("explained")
    weight = F.col("ratings") + F.lit(penalty)
    state = movies.join(explained, "movie_id").select(
        "movie_id", "ratings", "rating_sum", F.lit(0.0).alias("offset"), residual.alias("residual"), (residual / weight).alias("direction")
    )

    def with_image(state: DataFrame) -> DataFrame:
        """Add ``image``: the equations' left side for ``direction``."""
        per_user = links.join(state.select("movie_id", "direction"), "movie_id").groupBy("user_id").agg(
            (F.sum("direction") / (F.count("*") + F.lit(penalty))).alias("share")
        )
        per_movie = links.join(per_user, "user_id").groupBy("movie_id").agg(F.sum("share").alias("shared"))
        return state.join(per_movie, "movie_id").withColumn("image", weight * F.col("direction") - F.col("shared")).drop("shared")

    first = None
    for _ in range(MAX_STEPS):
        state = with_image(state).checkpoint()
        length, curvature, cross, square = state.agg(
            F.sum(F.col("residual") * F.col("residual") / weight),
            F.sum(F.col("direction") * F.col("image")),
            F.sum(F.col("residual") * F.col("image") / weight),
            F.sum(F.col("image") * F.col("image") / weight),
        ).first()
        first = length if first is None else first
        if not length or length <= first * tolerance**2:
            break
        step = length / curvature
        remaining = max(length - 2 * step * cross + step * step * square, 0.0)
        residual = F.col("residual") - F.lit(step) * F.col("image")
        state = state.select(
            "movie_id", "ratings", "rating_sum",
            (F.col("offset") + F.lit(step) * F.col("direction")).alias("offset"),
            residual.alias("residual"),
            (residual / weight + F.lit(remaining / length) * F.col("direction")).alias("direction"),
        )
    else:
        raise RuntimeError(f"the offsets were not found in {MAX_STEPS} steps")
    return state.select(
        "movie_id",
        "ratings",
        (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"),
        (F.lit(mean) + F.col("offset")).alias("adjusted_rating"),
    )
