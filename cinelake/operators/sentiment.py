"""Three-class tag sentiment from tag text alone.

Counts of hashed words (a bounded number of columns that drops no word, and only
those that occur), IDF weights and a multinomial logistic regression, saved as one ``PipelineModel``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Class labels in index order.
SENTIMENT_CLASSES = ["negative", "neutral", "positive"]
HASH_SIZE = 1 << 18
# A light L2 penalty on unstandardised TF-IDF weights: a stronger one (or
# standardising sparse counts) shrinks single-word tags towards the majority class.
REG_PARAM = 0.001
MAX_ITER = 200


def label_index(sentiment):
    expr = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(SENTIMENT_CLASSES))):
        expr = F.when(sentiment == F.lit(name), F.lit(float(i))).otherwise(expr)
    return expr


def sentiment_pipeline() -> Pipeline:
    hashed = f"transform(tokens, word -> CAST(pmod(xxhash64(word), {HASH_SIZE}) AS STRING))"
    words = SQLTransformer(statement=f"SELECT *, {hashed} AS words FROM __THIS__")
    counts = CountVectorizer(inputCol="words", outputCol="token_counts", vocabSize=HASH_SIZE)
    idf = IDF(inputCol="token_counts", outputCol="features")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family="multinomial",
        regParam=REG_PARAM,
        standardization=False,
        maxIter=MAX_ITER,
    )
    return Pipeline(stages=[words, counts, idf, lr])


def fit_sentiment(labelled: DataFrame) -> PipelineModel:
    """Fit on rows with ``tokens`` and ``sentiment``."""
    train = labelled.select("tokens", label_index(F.col("sentiment")).alias("label")).where(F.col("label").isNotNull())
    return sentiment_pipeline().fit(train)


def predict_sentiment(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted`` (class name) and ``probability`` (of that class)."""
    keep = rows.columns
    scored = model.transform(rows)
    classes = F.array(*[F.lit(c) for c in SENTIMENT_CLASSES])
    probs = vector_to_array(F.col("probability"))
    return scored.select(
        *[F.col(c) for c in keep],
        F.get(classes, F.col("prediction").cast("int")).alias("predicted"),
        F.array_max(probs).alias("probability"),
    )
