"""The ranking along likes against a dense computation."""

from __future__ import annotations

import numpy as np
import pytest

from cinelake.operators import taste
from cinelake.plans import dashboard
from cinelake.plans.inputs import Inputs
from tests.conftest import scale_folder

LIKED = "user_id int, movie_id int, liked int"


def solved(pairs, restart=taste.RESTART):
    """Likers and score by movie, from the linear equations of the walk."""
    users, movies = (sorted({p[k] for p in pairs}) for k in (0, 1))
    likes = np.zeros((len(users), len(movies)))
    for user, movie in pairs:
        likes[users.index(user), movies.index(movie)] = 1
    walk = (likes / likes.sum(axis=1, keepdims=True)).T @ (likes / likes.sum(axis=0))
    score = np.linalg.solve(np.eye(len(movies)) - (1 - restart) * walk, np.full(len(movies), restart / len(movies)))
    return {m: (likes[:, k].sum(), score[k]) for k, m in enumerate(movies)}


def check(found, pairs):
    expected = solved(pairs)
    assert len(found) == len(expected)
    for r in found:
        likers, score = expected[r.movie_id]
        assert (r.likers, r.score) == (likers, pytest.approx(score, abs=1e-9))
        assert r.lift == pytest.approx(score * len(pairs) / likers, rel=1e-5)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_scores_solve_the_equations_of_the_walk(spark, folder_name):
    folder = scale_folder(folder_name)
    liked = Inputs(spark, folder).liked().where("liked = 1 AND user_id IS NOT NULL AND movie_id IS NOT NULL")
    pairs = {tuple(r) for r in liked.select("user_id", "movie_id").collect()}
    check(dashboard.taste_rank(spark, folder).collect(), pairs)


def test_company_counts_beside_the_number_of_likers(spark):
    # Movies 1 and 2 have two likers each; those of 2 like much else.
    pairs = {(1, 1), (2, 1), (3, 2), (4, 2)} | {(u, m) for u in (3, 4) for m in range(10, 15)}
    rows = [(*p, 1) for p in pairs] * 2 + [(1, 2, 0), (None, 1, 1), (1, None, 1), (5, 5, None)]
    found = taste.taste_rank(spark.createDataFrame(rows, LIKED)).collect()
    check(found, pairs)
    scores = {r.movie_id: r.score for r in found}
    assert scores[1] == pytest.approx(1 / 7) and sum(scores.values()) == pytest.approx(1)


def test_nothing_liked(spark):
    assert taste.taste_rank(spark.createDataFrame([(1, 1, 0)], LIKED)).collect() == []
