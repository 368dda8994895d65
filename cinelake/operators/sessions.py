"""Sittings of users: runs of ratings without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 1800
SLOT_SCHEMA = "user_id int, slot decimal(20,0), first long, last long, ratings long, movies array<int>"


def _wide(seconds: Column) -> Column:
    """Seconds as a decimal: event times may be so wrong that their differences don't fit 64 bits."""
    return seconds.cast("decimal(20,0)")


def session_slots(ratings: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Ratings summed per user and slot of ``gap`` seconds.

    Two ratings of a slot are less than the gap apart, so they belong to one session
    whatever else arrives.
    """
    slot = F.floor(_wide(F.col("timestamp")) / gap).cast("decimal(20,0)")
    return (
        ratings.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy("user_id", slot.alias("slot"))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count("*").alias("ratings"),
            F.collect_set("movie_id").alias("movies"),
        )
    )


def sessions_of_slots(slots: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Sessions of slots that may have arrived in any number of parts: a pause above the gap ends one."""
    whole = slots.groupBy("user_id", "slot").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("ratings").alias("ratings"),
        F.array_distinct(F.flatten(F.collect_list("movies"))).alias("movies"),
    )
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = _wide(F.col("first")) - _wide(F.lag("last").over(by_time))
    begins = F.when(pause <= gap, 0).otherwise(1)
    numbered = whole.withColumn("begins", begins).withColumn("session", F.sum("begins").over(by_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("ratings").alias("ratings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("movies")))).cast("long").alias("movies"),
    ).drop("session")
