"""Rank movies by a walk along likes, so that the company a movie keeps counts and not only its number of likers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.session import require_checkpoint_dir

#: How often the walk starts over at any movie.
RESTART = 0.15
#: The scores, which sum to 1, are found once they move by no more than this in total.
TOLERANCE = 1e-10


def taste_rank(liked: DataFrame, restart: float = RESTART, tolerance: float = TOLERANCE) -> DataFrame:
    """Per liked movie its ``likers``, the share ``score`` of a long walk spent there, and ``lift``.

    From a movie the walk goes to any of its likers and on to any movie that this user likes; a part
    ``restart`` of all steps begins anew at any movie.  A like of a user with few likes leads to the
    movie more surely.  ``lift`` is the score over the movie's share of all likes: above 1, tastes lead to the movie more often
    than its number of likers tells.  Repeated likes of a pair count once; rows without user or movie don't.

    Each step shuffles the likes once, to their users, and sums the hot movies before they meet.  The scores of
    each step are checkpointed, and one number per step reaches the driver.
    """
    require_checkpoint_dir(liked.sparkSession)
    known = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    likes = liked.where((F.col("liked") == 1) & known).select("user_id", "movie_id").distinct().checkpoint()
    likers = likes.groupBy("movie_id").agg(F.count("*").alias("likers"))
    movies, total = likers.agg(F.count("*"), F.sum("likers")).first()
    scores = likers.withColumns({"score": F.lit(1 / max(movies, 1)), "moved": F.lit(0.0)}).checkpoint()
    # What a step moves shrinks by the factor 1 - restart at least.
    for _ in range(math.ceil(math.log(tolerance / 2) / math.log(1 - restart))):
        given = likes.join(scores.select("movie_id", (F.col("score") / F.col("likers")).alias("given")), "movie_id")
        passed = F.avg("given").over(Window.partitionBy("user_id"))
        reached = given.select("movie_id", passed.alias("passed")).groupBy("movie_id").agg(F.sum("passed").alias("reached"))
        score = F.lit(restart / max(movies, 1)) + F.lit(1 - restart) * F.col("reached")
        scores = scores.join(reached, "movie_id").select(
            "movie_id", "likers", score.alias("score"), F.abs(score - F.col("score")).alias("moved")
        ).checkpoint()
        if (scores.agg(F.sum("moved")).first()[0] or 0) <= tolerance:
            break
    return scores.select("movie_id", "likers", "score", (F.col("score") * F.lit(total) / F.col("likers")).alias("lift"))
