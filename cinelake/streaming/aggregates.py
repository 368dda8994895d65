"""Incremental aggregates over a stream, kept as per-batch partial tables.

Each micro-batch writes its pre-aggregated partial rows to a folder named by
its batch id (overwritten if the batch is replayed, so exactly once).  The
current result folds all partials with the same aggregation.  Late rows are
simply partials of an old window, so no watermark ever drops them.

``MisraGries`` keeps a bounded heavy-hitter summary instead: at most ``k``
counters, merged batch by batch with the mergeable-summaries rule.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
HOUR_SECONDS = 3600


def batch_folder(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_partial(df: DataFrame, table_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(table_path, batch_id))


def read_partials(spark: SparkSession, table_path: str, schema: str, keep_batch: bool = False) -> DataFrame:
    """All committed partials (an empty frame before the first batch), maybe with their batch ids."""
    whole = f"{schema}, {BATCH_COLUMN} long"
    try:
        rows = spark.read.schema(whole).parquet(table_path)
    except AnalysisException:
        # No batch has committed yet: the folder is missing or empty.
        rows = spark.createDataFrame([], whole)
    return rows if keep_batch else rows.drop(BATCH_COLUMN)


# -- hourly rating counts --------------------------------------------------------

HOURLY_PARTIAL_SCHEMA = "window_start bigint, user_id int, ratings bigint, rated bigint, rating_sum bigint"


def hourly_partials(ratings: DataFrame) -> DataFrame:
    """Per (hour window, user) partial counts of one micro-batch."""
    window_start = (F.floor(F.col("timestamp").cast("decimal(20,0)") / F.lit(HOUR_SECONDS)) * F.lit(HOUR_SECONDS)).cast("long")
    return (
        ratings.where(F.col("timestamp").isNotNull())
        .select(window_start.alias("window_start"), "user_id", "rating")
        .groupBy("window_start", "user_id")
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count("rating").alias("rated"),
            F.sum("rating").cast("long").alias("rating_sum"),
        )
    )


def hourly_counts(partials: DataFrame) -> DataFrame:
    """Fold partials: rows, rated rows, mean rating and distinct users per hour."""
    return partials.groupBy("window_start").agg(
        F.sum("ratings").cast("long").alias("ratings"),
        F.sum("rated").cast("long").alias("rated"),
        F.try_divide(F.sum("rating_sum").cast("double"), F.sum("rated").cast("double")).alias("mean_rating"),
        F.count_distinct("user_id").alias("users"),
    )


# -- heavy hitters ------------------------------------------------------------------

SUMMARY_SCHEMA = "movie_id int, count bigint"
TOTAL_SCHEMA = "total bigint"


class MisraGries:
    """A heavy-hitter summary of at most ``k`` counters per committed batch.

    Estimates undercount by at most ``total / (k + 1)``.  A batch merges its
    exact per-movie counts into the previous summary and, if more than ``k``
    movies remain, subtracts the (k+1)-th largest count from every counter
    and keeps the positive ones.
    """

    def __init__(self, spark: SparkSession, path: str, k: int):
        self.spark = spark
        self.path = path.rstrip("/")
        self.k = k

    def _latest(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        table = f"{self.path}/{name}"
        try:
            df = self.spark.read.parquet(table)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        if before is not None:
            df = df.where(F.col(BATCH_COLUMN) < before)
        last = df.agg(F.max(BATCH_COLUMN)).first()[0]
        if last is None:
            return self.spark.createDataFrame([], schema)
        return df.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)

    def add_batch(self, batch_counts: DataFrame, batch_total: DataFrame, batch_id: int) -> None:
        """Merge one batch's exact ``(movie_id, count)`` rows; idempotent per id."""
        previous = self._latest("summary", SUMMARY_SCHEMA, before=batch_id)
        merged = previous.unionByName(batch_counts).groupBy("movie_id").agg(F.sum("count").cast("long").alias("count"))
        merged = merged.persist()
        cut = merged.orderBy(F.col("count").desc()).offset(self.k).limit(1).collect()
        if cut:
            merged_out = merged.select("movie_id", (F.col("count") - F.lit(cut[0]["count"])).alias("count")).where(
                F.col("count") > 0
            )
        else:
            merged_out = merged
        write_partial(merged_out, f"{self.path}/summary", batch_id)
        merged.unpersist()
        prev_total = self._latest("total", TOTAL_SCHEMA, before=batch_id)
        total = prev_total.unionByName(batch_total).agg(F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"))
        write_partial(total, f"{self.path}/total", batch_id)

    def heavy_hitters(self, share: float) -> DataFrame:
        """Movies whose estimated share may reach ``share``, with centred counts."""
        total = self._latest("total", TOTAL_SCHEMA).first()
        n = total["total"] if total else 0
        slack = n / (self.k + 1)
        summary = self._latest("summary", SUMMARY_SCHEMA)
        # Every movie with share or more has an estimate of at least share * n - slack.
        threshold = share * n - slack
        return summary.where(F.col("count") >= F.lit(threshold)).select(
            "movie_id", F.round(F.col("count") + F.lit(slack / 2.0)).cast("long").alias("count")
        )
