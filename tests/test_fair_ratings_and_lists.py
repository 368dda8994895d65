"""Adjusted ratings, diverse lists and rating history features against plain computations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinelake.operators import adjusted, diverse, history_features, recommend
from cinelake.plans import lakejobs, ml
from cinelake.plans.inputs import Inputs
from tests.conftest import assert_same_rows, scale_folder

LATEST = "user_id int, movie_id int, rating int"


def solved(rows, penalty=10.0):
    """Adjusted ratings from the dense normal equations."""
    rows = [r for r in rows if r[2] is not None]
    users = {u: k for k, u in enumerate(sorted({r[0] for r in rows}))}
    movies = {m: k + len(users) for k, m in enumerate(sorted({r[1] for r in rows}))}
    mean = sum(r[2] for r in rows) / len(rows)
    left, right = np.eye(len(users) + len(movies)) * penalty, np.zeros(len(users) + len(movies))
    for user, movie, rating in rows:
        places = [users[user], movies[movie]]
        left[np.ix_(places, places)] += 1
        right[places] += rating - mean
    offsets = np.linalg.solve(left, right)
    return {m: mean + offsets[k] for m, k in movies.items()}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_adjusted_ratings_solve_the_regression(spark, folder_name):
    folder = scale_folder(folder_name)
    rows = [tuple(r) for r in lakejobs.latest_rating_per_pair(spark, folder).select("user_id", "movie_id", "rating").collect()]
    found = lakejobs.adjusted_movie_ratings(spark, folder).collect()
    expected = solved(rows)
    given = defaultdict(list)
    for _, movie, rating in rows:
        if rating is not None:
            given[movie].append(rating)
    assert {r.movie_id for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        assert r.adjusted_rating == pytest.approx(expected[r.movie_id], abs=1e-9)
        assert (r.ratings, r.mean_rating) == (len(given[r.movie_id]), pytest.approx(np.mean(given[r.movie_id])))


def test_adjusted_ratings_of_equal_and_of_no_ratings(spark):
    equal = spark.createDataFrame([(u, m, 4) for u in range(5) for m in range(u + 1)] + [(9, 9, None)], LATEST)
    assert {r.movie_id: r.adjusted_rating for r in adjusted.adjusted_movie_ratings(equal).collect()} == dict.fromkeys(range(5), 4.0)
    assert adjusted.adjusted_movie_ratings(spark.createDataFrame([(1, 1, None)], LATEST)).collect() == []


def greedy_list(scores, genres, n=10):
    """``scores`` and ``genres`` by candidate id; the list as (movie, score, overlap)."""

    def shared(a, b):
        return len(a & b) / len(a | b) if a | b else 1.0

    left, picks = dict.fromkeys(scores, 0.0), []
    while left and len(picks) < n:
        best = min(left, key=lambda m: (-(scores[m] - 0.3 * left[m]), m))
        picks.append((best, scores[best], left.pop(best)))
        left = {m: max(o, shared(genres[m], genres[best])) for m, o in left.items()}
    return picks


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_diverse_lists_equal_a_greedy_choice_among_all_candidates(spark, folder_name):
    folder = scale_folder(folder_name)
    genres = {
        r.movie_id: frozenset(r.genres_list)
        for r in recommend.first_catalog_lines(Inputs(spark, folder).movies(keep_source=True)).collect()
    }
    scores = defaultdict(dict)
    for r in ml.score_candidates(spark, folder).collect():
        scores[r.user_id][r.movie_id] = r.score
    expected = [(u, k, *pick) for u, s in scores.items() for k, pick in enumerate(greedy_list(s, genres), 1)]
    found = ml.diverse_recommendations(spark, folder)
    assert found.columns == ["user_id", "rank", "movie_id", "score", "overlap"]
    assert_same_rows(found.collect(), expected)
    first = ml.recommend_all_users(spark, folder).where("rank = 1").select("user_id", "movie_id")
    assert_same_rows(found.where("rank = 1").select("user_id", "movie_id").collect(), first.collect())


def test_greedy_list_from_arrays_of_genre_sets():
    draw = random.Random(5)
    kinds = [frozenset(draw.sample("abcdef", draw.randint(0, 3))) for _ in range(30)]
    kinds = sorted(set(kinds), key=sorted)
    of_kind = [draw.choice([0.2, 0.5, 0.6, 0.8]) for _ in kinds]
    movies = {m: draw.randrange(len(kinds)) for m in range(100)}
    lowest = np.array([([m for m, k in movies.items() if k == kind] + [diverse.NO_MOVIE] * 12)[:12] for kind in range(len(kinds))])
    found = diverse.listed(np.array(of_kind), lowest, diverse.overlaps(pa.array([sorted(k) for k in kinds])), 12, 0.3)
    assert found == greedy_list({m: of_kind[k] for m, k in movies.items()}, {m: kinds[k] for m, k in movies.items()}, 12)


def test_first_unrated_movies_of_a_genre_set(spark):
    draw = random.Random(4)
    movies = [(m, m % 3, m // 3 + 1) for m in range(60)]
    rated = {u: {m for m in range(60) if draw.random() < u / 8} for u in range(9)}
    found = diverse.first_unrated(
        spark.createDataFrame(movies, "movie_id int, set_id int, pos int"),
        spark.createDataFrame([(u, m) for u, ms in rated.items() for m in ms], "user_id int, movie_id int"),
        4,
    )
    lists = {(r.user_id, r.set_id): r.movie_ids for r in found.collect()}
    for user, seen in rated.items():
        for s in range(3):
            lowest = [m for m in range(s, 60, 3)][:4]
            assert lists.get((user, s), lowest) == [m for m in range(s, 60, 3) if m not in seen][:4]


def test_history_features_ignore_later_ratings_and_the_size_of_blocks(spark):
    liked, genres = Inputs(spark, scale_folder("sf0.001")).liked(), Inputs(spark, scale_folder("sf0.001")).movie_genres()
    cut = liked.approxQuantile("timestamp", [0.5], 0.0)[0]
    whole = history_features.rating_history_features(liked, genres).where(F.col("timestamp") <= cut).collect()
    past = liked.where(F.col("timestamp") <= cut)
    assert_same_rows(history_features.rating_history_features(past, genres, block_seconds=10**7).collect(), whole)


def test_history_features_shuffle_a_rating_twice_and_split_large_keys(spark):
    liked, genres = Inputs(spark, scale_folder("sf0.001")).liked(), Inputs(spark, scale_folder("sf0.001")).movie_genres()
    whole = history_features.rating_history_features(liked, genres)
    plan = whole._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2
    split = history_features.rating_history_features(liked, genres, block_seconds=10**6, most_rows=20)
    assert_same_rows(split.collect(), whole.collect())
