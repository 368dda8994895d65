"""Repeat or drop documents so that each source supplies a target number of words.

Entropy balancing gives every document a rate as close to 1 as the targets allow,
in the sense of least relative entropy over words.  The solution is exponential,
``rate = exp(tilt of the source)``, and Newton's method finds the tilts on the convex
dual.  The rates then become whole numbers of copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a size class, each small enough to rank in one task.
SLOTS = 64
#: Size classes for each factor of e; sizes in a class lie within 2 % of each other.
CLASSES = 50


def repeating_weights(order: Column, weights: list[float]) -> Column:
    """The weight for a place counted from 1, starting over after the last weight."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.pmod(order - 1, F.lit(len(weights))) + 1).cast("int"))


def capped_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add ``target``: words shared out by ``weight``, none above ``most_repeats`` times its source.

    ``sources`` has a row per source with ``source_size`` and ``weight``; the targets add up
    to ``share`` times all sizes.  What a cap cuts off is shared again by weight.  So
    the sources with the smallest ratio of cap to weight are capped, and a common level holds
    for the rest.
    """
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    from_here = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    total = share * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(from_here)
    return (
        sources.withColumn("cap", most_repeats * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
        .withColumn("common", F.max("level").over(everything))
        .withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("common") * F.col("weight")))
        .drop("cap", "level", "capped", "common")
    )


def balanced_rates(sources: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Add ``rate`` to rows with ``source``, ``source_size`` and ``target``.

    The dual of the balancing problem adds ``size * exp(tilt) - target * tilt`` over the
    sources, so its Hessian is diagonal and every source takes its Newton step by itself.  A
    step is at most 1, so that no exponential overshoots.  A source without words or target has rate 0.
    """
    supplied = F.col("source_size") * F.exp("tilt")
    wanted = (F.col("source_size") > 0) & (F.col("target") > 0)
    step = F.when(wanted, F.least(F.lit(1.0), (F.col("target") - supplied) / supplied)).otherwise(0.0)
    tilted = stored(sources.withColumn("tilt", F.lit(0.0)), "source-tilts")
    while (tilted.agg(F.max(F.abs(step))).first()[0] or 0) > tolerance:
        tilted = stored(tilted.withColumn("tilt", F.col("tilt") + step), "source-tilts")
    return tilted.withColumn("rate", F.when(wanted, F.exp("tilt")).otherwise(0.0)).drop("tilt")


def share_out(classes: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each size class of one source get a copy more than others.

    From the largest documents to the smallest, each class makes up for what those before it
    took too much or too little.
    """
    classes = classes.sort_values("size_class", ascending=False)
    quotas, owed = [], 0.0
    for documents, words, part in zip(classes["documents"], classes["words"], classes["part"]):
        owed += part * words
        mean = words / documents
        quota = int(np.clip(np.rint(owed / mean if mean else part * documents), 0, documents))
        owed -= quota * mean
        quotas.append(quota)
    return classes[["source", "size_class"]].assign(quota=quotas)


def mix_sources(
    docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5, most_repeats: float = 2, keep: tuple[str, ...] = ()
) -> DataFrame:
    """How often a mix takes each document, and the words that makes.

    Sizes count the words between ASCII white space.  Sources in code point order, null
    last, have the ``weights`` in turn; :func:`capped_targets` says what they are to supply.
    Returns ``doc_id, source, size, source_size, target, copies, taken``, a row per input row.
    Rows without text have size 0.  The choice rests on hashes of ``doc_id`` and text, so reruns agree, and
    rows without an id or with the same one are chosen each by itself.  ``keep`` names further columns to return.
    """
    sizes = docs.select(
        "doc_id", *keep, "source", F.xxhash64("doc_id", "text").alias("order"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    size_class = F.when(F.col("size") > 0, F.floor(F.log("size") * CLASSES)).otherwise(-1)
    held = stored(
        sizes.withColumns({"size_class": size_class, "slot": F.pmod("order", F.lit(SLOTS))}), "sizes"
    )
    slots = stored(
        held.groupBy("source", "size_class", "slot").agg(F.count("*").alias("documents"), F.sum("size").alias("words")),
        "size-slots",
    )
    sources = slots.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weighted = sources.withColumn("weight", repeating_weights(place, [float(w) for w in weights]))
    rates = stored(balanced_rates(capped_targets(weighted, share, most_repeats)).drop("weight"), "source-rates")
    rates = rates.withColumnRenamed("source", "of_source")
    same_source = F.col("source").eqNullSafe(F.col("of_source"))

    classes = slots.groupBy("source", "size_class").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    quotas = (
        classes.join(rates, same_source)
        .select("source", "size_class", "documents", "words", (F.col("rate") - F.floor("rate")).alias("part"))
        .groupBy("source")
        .applyInPandas(share_out, "source string, size_class long, quota long")
        .select(F.col("source").alias("of_source"), F.col("size_class").alias("of_class"), "quota")
    )
    earlier = Window.partitionBy("source", "size_class").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_quotas = (
        slots.withColumn("earlier", F.coalesce(F.sum("documents").over(earlier), F.lit(0)))
        .join(quotas, same_source & (F.col("size_class") == F.col("of_class")))
        .select("of_source", "of_class", F.col("slot").alias("of_slot"), (F.col("quota") - F.col("earlier")).alias("left"))
    )
    ranked = held.withColumn(
        "rank", F.row_number().over(Window.partitionBy("source", "size_class", "slot").orderBy("order", "doc_id", "size"))
    )
    return (
        ranked.join(slot_quotas, same_source & (F.col("size_class") == F.col("of_class")) & (F.col("slot") == F.col("of_slot")))
        .drop("of_source")
        .join(rates, same_source)
        .withColumn("copies", (F.floor("rate") + (F.col("rank") <= F.col("left")).cast("int")).cast("int"))
        .select("doc_id", *keep, "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed(docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5, most_repeats: float = 2) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it, maybe never.

    Rows are told apart by a key made here, so ids may repeat or be null.
    """
    keyed = stored(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("key")), "keyed-documents")
    copies = mix_sources(keyed.select("row.doc_id", "row.source", "row.text", "key"), weights, share, most_repeats, keep=("key",))
    rows = keyed.join(copies.where("copies > 0").select("key", "copies"), "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
