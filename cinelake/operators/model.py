"""The like-model: will a user rate a movie 4 or more?

Features are one-hot gender and occupation (categories from the training
rows, unseen values all zero), age as a number, and a binary indicator per
genre of a vocabulary fixed at fit time.  The classifier is a boosted tree
ensemble.  Everything is one MLlib ``PipelineModel`` so encoders, vocabulary
and trees are saved and loaded together.

Training rows are first reduced to distinct (features, label) combinations
with a ``weight`` column: the weighted loss equals the loss over the
repeated rows, and the fit then scales with the number of distinct
combinations instead of the number of ratings.
"""

from __future__ import annotations

import math
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import (
    CountVectorizerModel,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.features import genre_set
from cinelake.session import use_session_checkpoint_dir

TREES = 200
DEPTH = 3
STEP_SIZE = 0.1
MODEL_SEED = 42
# Stand-in for a missing age, outside every age bucket so trees can split it off.
MISSING_AGE = -1.0
ROWS_PER_PARTITION = 50_000
FEATURE_COLUMNS = ["gender", "age", "occupation", "genres_list"]


def like_model_pipeline(vocabulary: list[str], trees: int = TREES, depth: int = DEPTH,
                        step_size: float = STEP_SIZE, seed: int = MODEL_SEED) -> Pipeline:
    prepare = SQLTransformer(
        statement=(
            "SELECT *, CAST(occupation AS STRING) AS occupation_text, "
            f"COALESCE(CAST(age AS DOUBLE), {MISSING_AGE}) AS age_value FROM __THIS__"
        )
    )
    index = StringIndexer(
        inputCols=["gender", "occupation_text"],
        outputCols=["gender_index", "occupation_index"],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    # The indexer puts unseen and NULL values in one extra, last category;
    # dropLast removes exactly that slot, so an unseen value is all zeros.
    encode = OneHotEncoder(
        inputCols=["gender_index", "occupation_index"],
        outputCols=["gender_onehot", "occupation_onehot"],
        dropLast=True,
    )
    genres = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="genres_list", outputCol="genre_flags", binary=True
    )
    assemble = VectorAssembler(
        inputCols=["gender_onehot", "occupation_onehot", "age_value", "genre_flags"],
        outputCol="features",
    )
    boost = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=trees,
        maxDepth=depth,
        stepSize=step_size,
        seed=seed,
    )
    return Pipeline(stages=[prepare, index, encode, genres, assemble, boost])


def weighted_training_rows(train: DataFrame, *by: str) -> DataFrame:
    """Distinct (gender, age, occupation, genre set, label) with their counts, also per ``by``."""
    return (
        train.select(*by, "gender", "age", "occupation", genre_set(F.col("genres_list")).alias("genres_list"), "label")
        .groupBy(*by, "gender", "age", "occupation", "genres_list", "label")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .withColumn("label", F.col("label").cast("double"))
    )


def boosting_partitions(rows: int, parallelism: int) -> int:
    return max(1, min(-(-rows // ROWS_PER_PARTITION), parallelism))


def fit_like_model(train: DataFrame, vocabulary: list[str], trees: int = TREES, depth: int = DEPTH,
                   step_size: float = STEP_SIZE, seed: int = MODEL_SEED) -> PipelineModel:
    """Fit encoders and the boosted trees on labelled training rows.

    Boosting runs a few distributed passes per tree over the weighted rows.  These
    are merged into partitions of about ROWS_PER_PARTITION rows, but no more than run at
    once, as every task of every pass reports to Spark's driver.
    """
    use_session_checkpoint_dir(train.sparkSession)
    weighted = weighted_training_rows(train).persist()
    try:
        partitions = boosting_partitions(weighted.count(), train.sparkSession.sparkContext.defaultParallelism)
        return like_model_pipeline(vocabulary, trees, depth, step_size, seed).fit(weighted.coalesce(partitions))
    finally:
        weighted.unpersist()


def age_splits(model: PipelineModel) -> list[int]:
    """Whole ages at which the trees split: one branch takes this age and all below, the other those above."""
    genders, occupations = next(s for s in model.stages if isinstance(s, StringIndexerModel)).labelsArray
    place = len(genders) + len(occupations)
    splits = re.findall(rf"If \(feature {place} <= ([^)]+)\)", model.stages[-1].toDebugString)
    return sorted({math.floor(float(s)) for s in splits})


def like_probability(model: PipelineModel, rows: DataFrame, name: str = "probability") -> DataFrame:
    """Add the model's probability of class 1 as a double column.

    Only the input columns and the probability are kept.
    """
    keep = rows.columns
    scored = model.transform(rows)
    return scored.select(*[F.col(c) for c in keep], vector_to_array(F.col("probability"))[1].alias(name))


def like_probability_once(model: PipelineModel, rows: DataFrame, name: str = "probability") -> DataFrame:
    """Like :func:`like_probability`, for rows that share features: each distinct combination meets the trees once."""
    combination = F.struct("gender", "age", "occupation", genre_set(F.col("genres_list")).alias("genres_list"))
    keyed = rows.withColumn("combination", combination)
    distinct = keyed.select("combination").distinct().select("combination", "combination.*")
    # Scoring is heavy for its few bytes, so all cores take part.
    distinct = distinct.repartition(rows.sparkSession.sparkContext.defaultParallelism, "combination")
    scored = like_probability(model, distinct, name).select("combination", name)
    return keyed.join(scored, "combination").select(*rows.columns, name)


def predict_liked(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` = 1 when the probability of class 1 exceeds 0.5."""
    scored = like_probability_once(model, rows, "p_like")
    return scored.withColumn("prediction", (F.col("p_like") > F.lit(0.5)).cast("int")).drop("p_like")


def class_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy and averages.

    The confusion counts come from one aggregation; every ratio uses
    ``try_divide`` so a zero denominator gives 0, never an error.
    """
    c = predictions.agg(
        *[
            F.count(F.when((F.col("label") == a) & (F.col("prediction") == b), F.lit(1))).alias(f"c{a}{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    def f1(p, r):
        return ratio(F.lit(2.0) * p * r, p + r)

    support0 = F.col("c00") + F.col("c01")
    support1 = F.col("c10") + F.col("c11")
    total = support0 + support1
    p0, r0 = ratio(F.col("c00"), F.col("c00") + F.col("c10")), ratio(F.col("c00"), support0)
    p1, r1 = ratio(F.col("c11"), F.col("c11") + F.col("c01")), ratio(F.col("c11"), support1)
    f0, f1_ = f1(p0, r0), f1(p1, r1)
    accuracy = ratio(F.col("c00") + F.col("c11"), total)

    def wavg(a, b):
        return ratio(a * support0 + b * support1, total)

    def row(label, precision, recall, f, support):
        return F.struct(
            F.lit(label).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, support0),
        row("1", p1, r1, f1_, support1),
        row("accuracy", null, null, accuracy, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1_) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1_), total),
    )
    return c.select(F.inline(rows))


def score_report(scored: DataFrame, *by: str) -> DataFrame:
    """Per group: rows, share with label 1, accuracy, and the area under the ROC curve.

    ``scored`` has ``label``, ``probability`` and the ``weight`` (number of rows) of each row.  The area is the share
    of pairs of a row with label 1 and one with label 0 where the first scores higher, ties counting half; it
    comes from running counts over the distinct scores.
    """
    liked, other = [F.sum(F.when(F.col("label") == label, F.col("weight")).otherwise(0.0)) for label in (1, 0)]
    scores = scored.groupBy(*by, "probability").agg(liked.alias("liked"), other.alias("other"))
    below = F.sum("other").over(Window.partitionBy(*by).orderBy("probability")) - F.col("other") / 2
    right = F.when(F.col("probability") > 0.5, F.col("liked")).otherwise(F.col("other"))
    total = F.sum(F.col("liked") + F.col("other"))
    return scores.withColumn("below", below).groupBy(*by).agg(
        total.cast("long").alias("rows"),
        (F.sum("liked") / total).alias("liked_share"),
        (F.sum(right) / total).alias("accuracy"),
        F.try_divide(F.sum(F.col("liked") * F.col("below")), F.sum("liked") * F.sum("other")).alias("auc"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
