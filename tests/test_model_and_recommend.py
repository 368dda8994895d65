"""Like-model invariants and the bounded recommender against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinelake.operators import features, model, recommend
from cinelake.plans import ml
from cinelake.plans.inputs import Inputs
from tests.conftest import assert_same_rows, scale_folder

# Few trees keep the fit quick; the invariants below hold for any ensemble size.
TEST_TREES = 8


@pytest.fixture(scope="module")
def small(spark):
    i = Inputs(spark, scale_folder("sf0.001"))
    split = features.holdout_split(features.training_rows(i.fact(), i.users(), i.movie_genres())).persist()
    fitted = model.fit_like_model(split.where(~F.col("is_test")), ml.vocabulary(i), trees=TEST_TREES)
    return i, split, fitted


def test_probabilities_are_bounded_and_depend_on_features_only(small):
    i, split, fitted = small
    scored = model.like_probability(fitted, split, "p")
    bounds = scored.agg(F.min("p"), F.max("p")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    key = [F.col("gender"), F.col("age"), F.col("occupation"), features.genre_set(F.col("genres_list"))]
    spread = scored.groupBy(*key).agg((F.max("p") - F.min("p")).alias("d")).agg(F.max("d")).first()[0]
    assert spread == 0.0


def test_saved_model_predicts_the_same(small, tmp_path):
    i, split, fitted = small
    path = str(tmp_path / "like")
    model.save_model(fitted, path)
    again = PipelineModel.load(path)
    a = model.predict_liked(fitted, split).select("user_id", "movie_id", "prediction").collect()
    b = model.predict_liked(again, split).select("user_id", "movie_id", "prediction").collect()
    assert_same_rows(a, b)


def test_unseen_gender_gets_an_all_zero_block(small, spark):
    i, split, fitted = small
    row = spark.createDataFrame([("Q", 25, 3, ["Drama"], 1)], "gender string, age int, occupation int, genres_list array<string>, label int")
    stages = PipelineModel(stages=fitted.stages[:-1]).transform(row)
    onehot = stages.select("gender_onehot").first()[0]
    assert onehot.numNonzeros() == 0


def test_class_report_never_divides_by_zero(spark):
    preds = spark.createDataFrame([(1, 0), (1, 0), (0, 0)], "label int, prediction int")
    rows = {r.label: r for r in model.class_report(preds).collect()}
    assert rows["1"].precision == 0.0 and rows["1"].recall == 0.0 and rows["1"].f1 == 0.0
    assert rows["0"].precision == pytest.approx(1 / 3) and rows["0"].recall == 1.0
    assert rows["accuracy"].f1 == pytest.approx(1 / 3) and rows["accuracy"].precision is None
    assert rows["weighted avg"].support == 3


def brute_force_top_n(fitted, i, n):
    """Score every (user, unrated movie) pair and rank per user."""
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    candidates = recommend.unrated_candidates(i.users(), i.movies(), i.fact())
    feats = recommend.candidate_features(candidates, i.profiles(), first)
    scored = model.like_probability(fitted, feats, "score")
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("movie_id").asc())
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("user_id", F.col("rank").cast("int"), "movie_id", "score")
    )


@pytest.mark.parametrize("n", [3, 10])
def test_bounded_recommendations_equal_brute_force(small, n):
    i, split, fitted = small
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    bounded = recommend.recommend_all_users(fitted, i.profiles(), first, i.fact().select("user_id", "movie_id"), n)
    got = bounded.select("user_id", "rank", "movie_id", "score").collect()
    assert_same_rows(got, brute_force_top_n(fitted, i, n).collect())
    rated = {(r.user_id, r.movie_id) for r in i.fact().select("user_id", "movie_id").collect()}
    assert not any((r.user_id, r.movie_id) in rated for r in got)


def test_scored_candidates_equal_direct_scoring(small):
    i, split, fitted = small
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    feats = recommend.candidate_features(recommend.unrated_candidates(i.users(), i.movies(), i.fact()), i.profiles(), first)
    via_grid = recommend.score_candidates(fitted, feats, i.profiles(), first)
    direct = model.like_probability(fitted, feats, "score").select("user_id", "movie_id", "score")
    assert_same_rows(via_grid.collect(), direct.collect())


def test_ranking_metrics_on_a_hand_made_list(spark):
    lists = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (2, 1, 12)], "user_id int, rank int, movie_id int")
    relevant = spark.createDataFrame([(1, 11), (1, 13), (3, 14)], "user_id int, movie_id int")
    row = recommend.ranking_metrics(lists, relevant, 10).first()
    # user 1: one hit at rank 2 of two relevant; user 3 has no list and scores 0
    assert row.users == 2
    assert row.precision_at_10 == pytest.approx((1 / 10) / 2)
    assert row.recall_at_10 == pytest.approx((1 / 2) / 2)
    import math

    ndcg1 = (1 / math.log2(3)) / (1 + 1 / math.log2(3))
    assert row.ndcg_at_10 == pytest.approx(ndcg1 / 2)


def test_bounded_recommendations_equal_brute_force_on_odd_rows(spark):
    i = Inputs(spark, scale_folder("odd"))
    split = features.holdout_split(features.training_rows(i.fact(), i.users(), i.movie_genres()))
    fitted = model.fit_like_model(split.where(~F.col("is_test")), ml.vocabulary(i), trees=TEST_TREES)
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    bounded = recommend.recommend_all_users(fitted, i.profiles(), first, i.fact().select("user_id", "movie_id"), 10)
    got = bounded.select("user_id", "rank", "movie_id", "score").collect()
    assert_same_rows(got, brute_force_top_n(fitted, i, 10).collect())


def test_boosted_ranking_equals_brute_force(small, spark):
    i, split, fitted = small
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    # a made-up per-movie bonus in [-0.1, 0.1]
    bonus = first.select("movie_id", ((F.col("movie_id") % 7 - 3) / F.lit(30.0)).alias("bonus"))
    grid = recommend.profile_genre_scores(fitted, i.profiles(), first)
    exclude = i.fact().select("user_id", "movie_id")
    keyed = recommend.recommend_with_movie_bonus(grid, first, bonus, i.profiles(), exclude, 10)
    got = keyed.select("user_id", F.col("rank").cast("int"), "movie_id", "rank_score").collect()
    candidates = recommend.unrated_candidates(i.users(), i.movies(), i.fact())
    feats = recommend.candidate_features(candidates, i.profiles(), first)
    scored = model.like_probability(fitted, feats, "score").join(bonus, "movie_id")
    scored = scored.withColumn("rank_score", F.col("score") + F.col("bonus"))
    order = Window.partitionBy("user_id").orderBy(F.col("rank_score").desc(), F.col("movie_id").asc())
    expected = (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= 10)
        .select("user_id", F.col("rank").cast("int"), "movie_id", "rank_score")
    )
    assert_same_rows(got, expected.collect())


def test_bonus_orders_the_movies_of_a_key_and_many_users_are_split(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USERS_AT_ONCE", 1)
    profile = '{"gender":"F","age":25,"occupation":4}'
    scores = spark.createDataFrame(
        [(profile, "x", 0.5, 0.5), (profile, "y", 0.25, 0.25)], "profile_key string, item_key string, score double, rank_score double"
    )
    movies = [(1, "x", 0.0), (2, "x", 0.5), (3, "y", 0.5), (4, "y", 0.0)]
    users = spark.createDataFrame([(u, "F", 25, 4) for u in (1, 2, 3)], "user_id int, gender string, age int, occupation int")
    rated = spark.createDataFrame([(1, 2), (3, 1), (3, 2), (3, 3)], "user_id int, movie_id int")
    top = recommend.recommend_by_item_classes(scores, spark.createDataFrame(movies, "movie_id int, item_key string, bonus double"), users, rated, 2)
    found = {(r.user_id, r.rank): (r.movie_id, r.rank_score) for r in top.collect()}
    assert found == {(1, 1): (3, 0.75), (1, 2): (1, 0.5), (2, 1): (2, 1.0), (2, 2): (3, 0.75), (3, 1): (4, 0.25)}


def test_values_unknown_to_the_model_are_scored_once(small, spark):
    i, split, fitted = small
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    # made-up dirty profiles: every gender and occupation is another unknown value
    dirty = spark.range(50).selectExpr("CAST(id AS INT) user_id", "CONCAT('?', id) gender", "25 age", "CAST(1000 + id AS INT) occupation")
    profiles, movies = recommend.encodable(fitted, dirty, first)
    assert profiles.select("gender", "age", "occupation").distinct().count() == 1
    raw = recommend.profile_genre_scores(fitted, dirty, first).select("genre_key", "score").distinct()
    known = recommend.profile_genre_scores(fitted, profiles, movies).select("genre_key", "score")
    assert_same_rows(raw.collect(), known.collect())


def test_ages_between_two_splits_become_one_and_keep_their_score(small, spark):
    i, split, fitted = small
    first = recommend.first_catalog_lines(i.movies(keep_source=True))
    # made-up ages, most of them impossible
    ages = spark.range(-60, 300).selectExpr("CAST(id AS INT) user_id", "'F' gender", "CAST(id AS INT) age", "4 occupation")
    ages = ages.unionByName(spark.sql("SELECT 999 user_id, 'F' gender, CAST(NULL AS INT) age, 4 occupation"))
    folded, _ = recommend.encodable(fitted, ages, first)
    splits = model.age_splits(fitted)
    assert splits and folded.select("age").distinct().count() == len(splits) + 2  # the class above all splits, and NULL
    genres = first.select("genres_list").limit(20)
    both = [model.like_probability(fitted, p.crossJoin(genres), "score").select("user_id", "genres_list", "score") for p in (ages, folded)]
    assert_same_rows(both[0].collect(), both[1].collect())


def test_score_report_counts_pairs(spark):
    scored = [(1, 1.0, 0.9, 2.0), (1, 0.0, 0.9, 1.0), (1, 1.0, 0.2, 1.0), (1, 0.0, 0.1, 3.0), (2, 1.0, 0.5, 1.0)]
    frame = spark.createDataFrame(scored, "month int, label double, probability double, weight double")
    first, second = model.score_report(frame, "month").orderBy("month").collect()
    # pairs: 2 x (half of 1 + 3) + 1 x 3 of 3 x 4
    assert (first.rows, first.liked_share, first.accuracy) == (7, 3 / 7, 5 / 7)
    assert first.auc == pytest.approx(10 / 12)
    assert (second.rows, second.accuracy, second.auc) == (1, 0.0, None)


def test_boosting_tasks_follow_the_cores_once_all_are_busy():
    assert [model.boosting_partitions(rows, 12) for rows in (0, 50_001, 10**6, 10**8)] == [1, 2, 12, 12]


def test_a_profile_opens_only_the_genre_sets_that_its_lists_can_reach(spark):
    profile = '{"gender":"F","age":25,"occupation":4}'
    scores = spark.range(1000).selectExpr(f"'{profile}' profile_key", "CAST(id AS STRING) item_key", "id / 1000 score", "id / 1000 rank_score")
    items = spark.range(5000).selectExpr("CAST(id AS INT) movie_id", "CAST(id % 1000 AS STRING) item_key")
    depths = spark.createDataFrame([(profile, 12)], "profile string, depth int")
    opened = recommend.best_offers(scores, items, depths)
    assert {r.movie_id % 1000 for r in opened.collect()} == {999, 998, 997}
    bonus = items.withColumn("bonus", F.when(F.col("movie_id") < 1000, 0.01).otherwise(0.0))
    opened = recommend.best_offers(scores, bonus, depths).orderBy(F.desc("rank_score"), "movie_id").collect()
    assert len(opened) < 40 and [r.movie_id for r in opened[:3]] == [999, 998, 997]


def test_first_places_that_a_user_has_not_rated():
    ranked = np.array([7, 3, 9, 1, 5])
    rated = pa.array([[3, 7, 100], None, [9], [1, 3, 5, 7, 9]], pa.list_(pa.int32()))
    assert recommend.unrated_places(ranked, rated, 2).tolist() == [[2, 3], [0, 1], [0, 1], [5, 6]]


def test_equal_features_are_scored_once(small, spark, monkeypatch):
    i, split, fitted = small
    rows = split.select("user_id", "movie_id", *model.FEATURE_COLUMNS)
    rows = rows.unionByName(rows.withColumn("age", F.lit(None).cast("int")).withColumn("gender", F.lit(None).cast("string")))
    expected = model.like_probability(fitted, rows)
    scored, whole = [], model.like_probability
    monkeypatch.setattr(model, "like_probability", lambda m, r, name: scored.append(r) or whole(m, r, name))
    assert_same_rows(model.like_probability_once(fitted, rows).collect(), expected.collect())
    assert scored[0].count() < rows.count() / 2


def test_requests_are_answered_without_broadcasting_the_lists(spark):
    status = [(1, 7, 2, "ok"), (2, 7, 1, "ok"), (3, 8, 9, "ok"), (4, 9, 1, "no_candidates"), (5, None, 1, "unknown_user")]
    lists = [(7, 1, 30, "A", 0.9), (7, 2, 31, "B", 0.8), (7, 3, 32, "C", 0.7), (8, 1, 32, "C", 0.6), (9, 1, 30, "A", 0.5)]
    answers = recommend.serve_requests(
        spark.createDataFrame(status, "request_id long, user_id int, top_n int, status string"),
        spark.createDataFrame(lists, "user_id int, rank int, movie_id int, title string, score double"),
    )
    assert_same_rows(answers.collect(), [
        (1, 7, "ok", 1, 30, "A", 0.9),
        (1, 7, "ok", 2, 31, "B", 0.8),
        (2, 7, "ok", 1, 30, "A", 0.9),
        (3, 8, "ok", 1, 32, "C", 0.6),
        (4, 9, "no_candidates", None, None, None, None),
        (5, None, "unknown_user", None, None, None, None),
    ])
    assert "Broadcast" not in answers._jdf.queryExecution().executedPlan().toString()
