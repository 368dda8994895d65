"""Reports over broker messages: late arrivals and producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import decode_utf8, utc_date_of_timestamp
from cinelake.sources.messages import rating_fields

DEFAULT_LAG_SECONDS = 3600


def late_arrival_report(messages: DataFrame, lag_seconds: int = DEFAULT_LAG_SECONDS) -> DataFrame:
    """Per UTC broker day: messages, timed messages, late ones and the largest lag.

    Lag is broker time minus event time in seconds, fractions kept.  A
    millisecond event time is far in the future, so it counts as early.
    """
    event_time = rating_fields(decode_utf8("value"))[3]
    broker_seconds = F.unix_micros("timestamp").cast("double") / F.lit(1_000_000.0)
    rows = messages.select(
        utc_date_of_timestamp(F.col("timestamp")).alias("broker_date"),
        (broker_seconds - event_time.cast("double")).alias("lag"),
    )
    return rows.groupBy("broker_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("lag").alias("timed"),
        F.count(F.when(F.col("lag") > F.lit(float(lag_seconds)), F.lit(1))).alias("late"),
        F.max("lag").alias("max_lag_seconds"),
    )


def retry_duplicate_report(messages: DataFrame) -> DataFrame:
    """Values held by two or more distinct broker messages (producer retries).

    Messages are first reduced to distinct ``(topic, partition, offset)``;
    values are compared as exact bytes.
    """
    distinct_messages = (
        messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .select("topic", "partition", "offset", "value", "timestamp")
        .dropDuplicates(["topic", "partition", "offset"])
    )
    grouped = distinct_messages.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        decode_utf8("value").alias("value"), "copies", "first_seen", "last_seen"
    )
