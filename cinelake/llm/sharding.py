"""Deal rows to shards so that every shard has the mixture of the whole table.

Proportional stratified interleaving: the rows of a source get a seeded random order,
and each row's rank becomes a fraction of its source.  Sorted by that fraction, the rows of all
sources interleave in proportion to their number, and equal cuts of this sequence
give the shards.  Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a source and of the whole sequence, each ranked by itself.
PARTS = 4096


def assign_shards(docs: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 42) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0) to all rows.

    Shards differ by one row at most, and hold each source in proportion, to within a few rows.  Rows
    without a source count as a source of their own.  The order depends on ``seed`` and
    ``key`` alone, so reruns agree; rows that share a key may swap places.  Existing columns
    ``shard`` and ``slot`` are replaced, all others stay.
    """
    names = docs.columns
    # Neutral names, so that columns of the input never clash with those below.
    rows = docs.toDF(*[f"given_{k}" for k in range(len(names))])
    given = {name: F.col(f"given_{k}") for k, name in enumerate(names)}
    order = F.xxhash64(F.lit(seed), given[key])
    rows = rows.withColumns({
        "of": F.coalesce(F.concat(F.lit("="), given[source].cast("string")), F.lit("")),
        "random": order,
        "part": F.pmod(order, F.lit(PARTS)),
    })

    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("of", "part").agg(F.count("*").alias("rows")).select(
        "of", "part",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy("of")).alias("source_rows"),
    )
    # A source starts anywhere within its first step, so that small sources don't all meet in the middle.
    start = F.pmod(F.xxhash64(F.lit(seed), "of"), F.lit(2**20)) / 2**20
    rank = F.row_number().over(Window.partitionBy("of", "part").orderBy("random", given[key]))
    ranked = (
        rows.withColumn("rank", rank)
        .join(parts, ["of", "part"])
        .withColumn("fraction", (F.col("before") + F.col("rank") - 1 + start) / F.col("source_rows"))
        .withColumn("section", F.floor(F.col("fraction") * PARTS))
        .drop("part", "rank", "before", "source_rows")
    )

    so_far = Window.orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = ranked.groupBy("section").agg(F.count("*").alias("rows")).select(
        "section",
        F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy(F.lit(0))).alias("total"),
    )
    within = F.row_number().over(Window.partitionBy("section").orderBy("fraction", "random", "of", given[key]))
    placed = (
        ranked.withColumn("within", within)
        .join(F.broadcast(sections), "section")  # at most PARTS + 1 rows
        .withColumn("place", F.col("before") + F.col("within") - 1)
        .withColumn("shard", F.expr(f"place * {shards} div total"))
        .withColumn("slot", F.expr(f"place - (shard * total + {shards - 1}) div {shards}"))
    )
    kept = [column.alias(name) for name, column in given.items() if name not in ("shard", "slot")]
    return placed.select(*kept, F.col("shard").cast("int").alias("shard"), "slot")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the rows of :func:`assign_shards` as a folder of Parquet files per shard, in the order of slots."""
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)
