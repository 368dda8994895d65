"""Quality laws of the trained models, with the jobs' own settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.operators import features
from cinelake.plans import ml
from tests.conftest import assert_same_rows, scale_folder


def test_like_model_beats_the_majority_class_and_reloads(spark):
    folder = scale_folder("sf0.01")
    test_rows = ml.train_like_model(spark, folder)
    stats = test_rows.agg(
        F.avg(F.col("label").cast("double")).alias("pos"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
        F.min("probability").alias("pmin"),
        F.max("probability").alias("pmax"),
        F.count(F.when((F.col("probability") > 0.5) != (F.col("prediction") == 1), 1)).alias("inconsistent"),
    ).first()
    assert stats.acc > max(stats.pos, 1 - stats.pos)
    assert 0.0 <= stats.pmin <= stats.pmax <= 1.0
    assert stats.inconsistent == 0
    # the reloaded model predicts the same on the test rows (a pair can have
    # several feature rows when a user id repeats, so compare multisets)
    again = features.holdout_split(ml.predict_liked(spark, folder)).where(F.col("is_test"))
    cols = ["user_id", "movie_id", "label", "prediction"]
    assert_same_rows(again.select(*cols).collect(), test_rows.select(*cols).collect())
    report = {r.label: r for r in ml.holdout_class_report(spark, folder).collect()}
    assert abs(report["accuracy"].f1 - stats.acc) < 1e-12


def test_tag_sentiment_beats_the_majority_label(spark):
    folder = scale_folder("sf0.01")
    out = ml.tag_sentiment_model(spark, folder)
    from cinelake.plans.inputs import Inputs

    lake = Inputs(spark, folder).lake
    held = lake.read("gold", "tag_sentiment_predictions").where(F.col("is_test") & F.col("label").isNotNull())
    counts = held.groupBy("label").count().collect()
    majority = max(r["count"] for r in counts) / sum(r["count"] for r in counts)
    accuracy = held.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert accuracy > majority
    tokens = ml.tags.normalize_tags(Inputs(spark, folder).tags()).select("file_name", "line_no", "tokens")
    per_tokens = out.join(tokens, ["file_name", "line_no"]).groupBy("tokens").agg(F.count_distinct("predicted").alias("k"))
    assert per_tokens.agg(F.max("k")).first()[0] == 1
