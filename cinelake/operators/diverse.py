"""Recommendation lists that weigh each movie's score against the genres already listed."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.features import genre_set
from cinelake.operators.recommend import (
    DEFAULT_TOP_N, PROFILE, encodable, first_unrated, for_each_profile, padded, profile_genre_scores
)

#: What a movie loses if its genres are those of a movie already listed.
OVERLAP_WEIGHT = 0.3
#: Stands above all movie ids.
NO_MOVIE = 2**31
LISTS = pa.schema({"user_id": pa.int32(), "rank": pa.int32(), "movie_id": pa.int32(), "score": pa.float64(), "overlap": pa.float64()})


def overlaps(genres: pa.ListArray) -> Callable[[int], np.ndarray]:
    """A function that gives the overlap of one genre set with each: shared genres over all genres, or 1 if both are empty."""
    codes = genres.flatten().dictionary_encode()
    sizes = genres.value_lengths().to_numpy()
    has = np.zeros((len(codes.dictionary), len(genres)), np.int32)
    has[codes.indices.to_numpy(), np.repeat(np.arange(len(genres)), sizes)] = 1
    members = np.split(codes.indices.to_numpy(), np.cumsum(sizes)[:-1])

    @cache
    def with_all(one: int) -> np.ndarray:
        shared = has[members[one]].sum(axis=0)
        either = sizes + sizes[one] - shared
        return np.where(either > 0, shared / np.maximum(either, 1), 1.0)

    return with_all


def listed(scores: np.ndarray, movies: np.ndarray, overlap_with: Callable[[int], np.ndarray], n: int, weight: float) -> list[tuple]:
    """Greedy list of one user: up to ``n`` of (movie id, score, overlap).

    ``movies`` has the lowest ids left of each genre set, and is used up.  A set offers its lowest id, and the
    greatest overlap with a listed movie is kept per set and only compared with the newest one.
    """
    picks, greatest = [], np.zeros(len(scores))
    values = np.where(movies[:, 0] < NO_MOVIE, scores, -np.inf)
    while len(picks) < n and (top := values.max(initial=-np.inf)) > -np.inf:
        tied = np.flatnonzero(values == top)
        best = tied[movies[tied, 0].argmin()]
        picks.append((movies[best, 0], scores[best], greatest[best]))
        movies[best] = [*movies[best, 1:], NO_MOVIE]
        greatest = np.maximum(greatest, overlap_with(int(best)))
        values = np.where(movies[:, 0] < NO_MOVIE, scores - weight * greatest, -np.inf)
    return picks


def diverse_recommendations(
    model: PipelineModel,
    profiles: DataFrame,
    first_lines: DataFrame,
    exclude_pairs: DataFrame,
    n: int = DEFAULT_TOP_N,
    weight: float = OVERLAP_WEIGHT,
) -> DataFrame:
    """Top ``n`` per user, each next movie having the greatest score less ``weight`` times its overlap with a listed one.

    Movies of one genre set differ in their id alone, so a user chooses among genre sets, each with its lowest unrated
    ids.  These are the same for all users but for sets in which the user rated some of the lowest.  Users of one
    profile meet their scores in one task, or in several if they are many; a task holds the genre sets of the
    catalog, never its movies.
    """
    profiles, known = encodable(model, profiles, first_lines)
    grid = profile_genre_scores(model, profiles, known)
    key = F.to_json(F.struct(*PROFILE))  # NULLs are left out, so equal profiles have equal keys

    by_id = Window.partitionBy("genres").orderBy("movie_id")
    movies = (
        first_lines.select("movie_id", genre_set(F.col("genres_list")).alias("genres"))
        .withColumns({"pos": F.row_number().over(by_id), "set_id": F.first("movie_id").over(by_id)})
    )
    lowest = movies.where(F.col("pos") <= n).groupBy("set_id").agg(
        F.first("genres").alias("genres"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids")
    )
    scored_as = known.select(F.col("movie_id").alias("set_id"), genre_set(F.col("genres_list")).alias("genre_key"))
    offers = lowest.join(scored_as, "set_id").join(grid.select(key.alias("profile"), "genre_key", "score"), "genre_key")
    offers = offers.select("profile", "set_id", "score", "genres", "movie_ids")

    rated = exclude_pairs.select("user_id", "movie_id").distinct()
    own = first_unrated(movies, rated, n).groupBy("user_id").agg(F.collect_list(F.struct("set_id", "movie_ids")).alias("own"))

    def ids(lists: pa.ListArray) -> np.ndarray:
        return padded(lists, lists.flatten(), n, NO_MOVIE)

    def choose(users: pa.Table, offers: pa.Table) -> pa.Table:
        if not len(users) or not len(offers):
            return LISTS.empty_table()
        offers = offers.sort_by("set_id").combine_chunks()
        set_ids, scores = offers["set_id"].to_numpy(), offers["score"].to_numpy()
        lowest, overlap_with = ids(offers["movie_ids"].chunk(0)), overlaps(offers["genres"].chunk(0))
        lists = users["own"].combine_chunks()
        changed = lists.flatten()
        places, left = np.searchsorted(set_ids, changed.field("set_id").to_numpy()), ids(changed.field("movie_ids"))
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
        rows = []
        for user, first, end in zip(users["user_id"].to_pylist(), [0, *ends[:-1]], ends, strict=True):
            of_user = lowest.copy()
            of_user[places[first:end]] = left[first:end]
            rows += [(user, rank, *pick) for rank, pick in enumerate(listed(scores, of_user, overlap_with, n, weight), 1)]
        return pa.table([list(column) for column in zip(*rows, strict=True)], LISTS) if rows else LISTS.empty_table()

    columns = "user_id int, rank int, movie_id int, score double, overlap double"
    users = profiles.select("user_id", key.alias("profile"))
    return for_each_profile(users, own, offers, choose, columns)
