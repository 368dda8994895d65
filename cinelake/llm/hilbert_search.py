"""Approximate nearest neighbours by cosine, along several shifted Hilbert curves.

Each ordering projects the vectors to a few dimensions, shifts them at random and sorts
them along a Hilbert curve, so that near vectors mostly come near each other in some
ordering.  A query is compared with the vectors within a window of keys around it in
every ordering, and the exact cosine ranks what the windows hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.arrow import whole_groups
from cinelake.llm.storage import stored
from cinelake.llm.vectors import Best, blocks_of, matrix, packed, ranked, unpacked, widened

DIMENSIONS = 8
BITS = 4
BLOCK_ROWS = 512
FOUND_COLUMNS = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (a row of coordinates below ``2**bits``) on the Hilbert curve.

    Follows Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    axes = list(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k, axis in enumerate(axes):
            up = (axis >> level & 1).astype(bool)
            swap = np.where(up, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(up, low, swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    keys = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ turn) >> level & 1
    return keys


def ordering_keys(unit: np.ndarray, ordering: int) -> np.ndarray:
    """Keys of unit vectors in one ordering; zeros added to a vector don't change its key."""
    random = np.random.default_rng([ordering, 0])
    shift, directions = random.random(DIMENSIONS), random.standard_normal((unit.shape[1], DIMENSIONS))
    even = 1 / (1 + np.exp(-1.7 * (unit @ directions)))
    return hilbert_keys(((even + shift) / 2 * (1 << BITS)).astype(np.int64), BITS)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def orderings_of(vectors: DataFrame, orderings: int) -> DataFrame:
    """All vectors in blocks along each ordering: ``ordering, place, ids, vectors``.

    Spark's range partitions sort the keys.  ``place`` counts the blocks of an ordering from 0.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = unit_rows(matrix(batch["vector"]))
            for k in range(orderings):
                columns = [pa.array(np.full(len(batch), k, np.int32)), pa.array(ordering_keys(unit, k)), batch["vec_id"], batch["vector"]]
                yield pa.RecordBatch.from_arrays(columns, names=["ordering", "key", "vec_id", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["ordering"]):
            for ids, rows in blocks_of(iter(group.to_batches()), BLOCK_ROWS):
                values = [group["ordering"][0].as_py(), *packed(ids, rows)]
                kinds = [pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)], names=["ordering", "ids", "vectors"])

    order = ["ordering", "key", "vec_id"]
    sorted_keys = (
        vectors.mapInArrow(keyed, "ordering int, key long, vec_id long, vector array<double>")
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )
    blocks = stored(sorted_keys.mapInArrow(pack, "ordering int, ids binary, vectors binary").withColumn("at", F.monotonically_increasing_id()), "orderings")
    places = blocks.select("ordering", "at").withColumn("place", F.row_number().over(Window.partitionBy("ordering").orderBy("at")) - 1)
    return stored(blocks.join(places.drop("ordering"), "at").drop("at"), "ordered-blocks")


def nearest_in(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query ids, ids and cosines of the best ``k`` rows for each query.

    Cosines are compared to 12 places, so that copies tie, and summed row by row in the end,
    so that they don't depend on the block.
    """
    queries, rows = widened([queries, rows])
    near = np.round(unit_rows(queries) @ unit_rows(rows).T, 12)
    near[query_ids[:, None] == ids] = -np.inf
    best = Best(len(queries), k)
    best.offer(np.arange(len(queries)), near, ids)
    row, found, _ = best.found()
    order = np.argsort(ids, kind="stable")
    a, b = queries[row], rows[order[np.searchsorted(ids[order], found)]]
    cosine = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    return query_ids[row], found, cosine


def window_for(blocks: DataFrame, vectors: DataFrame, k: int, target_recall: float, probes: int) -> int:
    """How many blocks to either side hold ``target_recall`` of the true neighbours of some probes.

    Up to ``probes`` vectors, those with the smallest hashes of their ids, are compared with all others.
    """
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(probes).toArrow()
    if not len(chosen):
        return 0
    probe_ids, probe_rows = chosen["vec_id"].to_numpy(), matrix(chosen["vector"].combine_chunks())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = nearest_in(probe_ids, probe_rows, *unpacked(row["ids"], row["vectors"]), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    true = ranked(blocks.where("ordering = 0").select("ids", "vectors").mapInArrow(search, FOUND_COLUMNS), k).toPandas()
    wanted = np.union1d(true["query_id"], true["vec_id"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = np.intersect1d(np.frombuffer(row["ids"], "<i8"), wanted)
                columns = [np.full(len(found), row["ordering"], np.int32), np.full(len(found), row["place"], np.int32), found]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["ordering", "place", "vec_id"])

    places = blocks.select("ordering", "place", "ids").mapInArrow(locate, "ordering int, place int, vec_id long").toPandas()
    places = places.drop_duplicates(["vec_id", "ordering"])
    both = true.merge(places, on="vec_id").merge(places.rename(columns={"vec_id": "query_id"}), on=["query_id", "ordering"])
    apart = (both["place_x"] - both["place_y"]).abs().groupby([both["query_id"], both["vec_id"]]).min()
    return int(np.quantile(apart, target_recall, method="higher")) if len(apart) else 0


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Callable[[np.ndarray], np.ndarray],
    k: int = 5,
    orderings: int = 8,
    target_recall: float = 0.95,
    probes: int = 200,
) -> DataFrame:
    """The nearest ``k`` vectors found for each row of ``vectors`` (vec_id, vector) that is a query.

    ``is_query`` tells for an array of ids which are queries.  Nearness is the cosine; zero
    vectors take no part, shorter ones count as filled up with zeros, a query does not find its
    own id, and ties go to the smaller id.  Returns ``query_id, rank, vec_id, score``.

    The window is measured, not guessed: it is as wide as ``probes`` vectors need to find
    ``target_recall`` of their true neighbours.  It is narrow where the vectors have structure
    and covers much of the table where they have none.
    """
    vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    blocks = orderings_of(vectors, orderings)
    reach = window_for(blocks, vectors, k, target_recall, probes)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, rows = unpacked(row["ids"], row["vectors"])
                if len(chosen := np.flatnonzero(is_query(ids))):
                    values = [row["ordering"], row["place"], *packed(ids[chosen], rows[chosen])]
                    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names=["ordering", "place", "ids", "vectors"])

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, rows = unpacked(block["ids"][0], block["vectors"][0])
        asked = [unpacked(*pair) for pair in zip(queries["ids"], queries["vectors"])]
        found = nearest_in(np.concatenate([i for i, _ in asked]), np.concatenate(widened([r for _, r in asked])), ids, rows, k)
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], found)))

    window = F.explode(F.sequence(F.greatest(F.col("place") - reach, F.lit(0)), F.col("place") + reach))
    asked = blocks.mapInArrow(ask, "ordering int, place int, ids binary, vectors binary").withColumn("place", window)
    sides = [side.groupBy("ordering", "place") for side in (blocks, asked)]
    found = sides[0].cogroup(sides[1]).applyInPandas(search, FOUND_COLUMNS)
    return ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)
