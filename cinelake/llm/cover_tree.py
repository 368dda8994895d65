"""Exact top-k search by inner product, with cover trees over queries and data.

Both sides are cut into blocks, and each block becomes a cover tree: a node has a centre
and a radius that covers all below it.  The centres and radii of two nodes limit every inner
product between them, so a pair of nodes is passed over when that limit is below the worst
k-th score of its queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cinelake.llm.hard_negatives import HIGHEST, LOWEST, inner_products
from cinelake.llm.storage import new_folder, stored
from cinelake.llm.vectors import blocks_of, matrix, packed, ranked, unpacked, widened

BLOCK_ROWS = 4096
LEAF_ROWS = 512
REGIONS = 64
#: Vector components of the queries that all tasks get at once (8 bytes each).
WAVE_VALUES = 2**22
BLOCK_COLUMNS = "ids binary, vectors binary, width int"
FOUND_COLUMNS = "query_id long, vec_id long, score long"


class CoverTree:
    """A node over some rows; its children cover theirs within about half the radius."""

    def __init__(self, points: np.ndarray, rows: np.ndarray) -> None:
        self.rows = rows
        self.centre = points[rows].mean(axis=0)
        away = np.linalg.norm(points[rows] - self.centre, axis=1)
        self.radius = float(away.max(initial=0))
        self.children: list[CoverTree] = []
        if len(rows) <= LEAF_ROWS or not self.radius:
            return
        # Each further centre is the row farthest from those chosen before.
        nearest, own = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
        chosen, farthest = 0, int(away.argmax())
        while chosen < 8 and (chosen < 2 or nearest[farthest] > self.radius / 2):
            distance = np.linalg.norm(points[rows] - points[rows[farthest]], axis=1)
            own, nearest = np.where(distance < nearest, chosen, own), np.minimum(nearest, distance)
            chosen, farthest = chosen + 1, int(nearest.argmax())
        self.children = [CoverTree(points, rows[own == k]) for k in range(chosen) if (own == k).any()]


def most_between(a: CoverTree, b: CoverTree) -> float:
    """No inner product between rows of two nodes is above this."""
    reach = np.linalg.norm(a.centre) * b.radius + np.linalg.norm(b.centre) * a.radius + a.radius * b.radius
    limit = float(a.centre @ b.centre + reach)
    return limit + 1e-9 * abs(limit) + 1e-6


class QueryGroup:
    """A block of queries with its tree, and the best ``k`` rows found for each so far."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int) -> None:
        self.ids, self.points = ids, points
        self.tree = CoverTree(points, np.arange(len(points)))
        self.scores, self.found = np.full((len(ids), k), LOWEST), np.full((len(ids), k), HIGHEST)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Consider scores of the given query rows with the rows ``ids``; ties go to smaller ids."""
        hit = scores.max(axis=1) >= self.scores[rows, -1]
        rows, scores = rows[hit], np.concatenate([self.scores[rows[hit]], scores[hit]], axis=1)
        ids = np.concatenate([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((~ids, scores), axis=1)[:, ::-1][:, : self.scores.shape[1]]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def search(self, tree: CoverTree, ids: np.ndarray, points: np.ndarray) -> None:
        """Search a block of data, the most promising pairs of nodes first."""
        waiting = [(self.tree, tree)]
        while waiting:
            a, b = waiting.pop()
            if most_between(a, b) < self.scores[a.rows, -1].min():
                continue
            if b.children and (len(b.rows) >= len(a.rows) or not a.children):
                waiting += sorted(((a, child) for child in b.children), key=lambda pair: most_between(*pair))
            elif a.children:
                waiting += [(child, b) for child in a.children]
            else:
                scores = np.maximum(inner_products(self.points[a.rows], points[b.rows]), LOWEST + 1)
                scores[self.ids[a.rows, None] == ids[b.rows]] = LOWEST
                self.offer(a.rows, scores, ids[b.rows])

    def result(self) -> pa.RecordBatch:
        rows, places = np.nonzero(self.scores > LOWEST)
        return pa.RecordBatch.from_pydict(
            {"query_id": self.ids[rows], "vec_id": self.found[rows, places], "score": self.scores[rows, places]}
        )


def by_region(vectors: DataFrame) -> DataFrame:
    """Sort rows by the nearest of up to ``REGIONS`` of them, so that blocks stay compact.

    The range partitions also cut regions that hold many rows.
    """
    # Tasks send ids only, not vectors, to the one that chooses among all.
    chosen_ids = [row[0] for row in vectors.select("vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(REGIONS).collect()]
    chosen = vectors.where(F.col("vec_id").isin(chosen_ids)).select("vector").toArrow()
    pivots = matrix(chosen["vector"].combine_chunks()) if len(chosen) else np.zeros((1, 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, centres = widened([matrix(batch["vector"]), pivots])
            nearest = (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            yield batch.append_column("region", pa.array(nearest.astype(np.int32)))

    placed = vectors.mapInArrow(place, "vec_id long, vector array<double>, region int")
    return placed.repartitionByRange("region", "vec_id").sortWithinPartitions("region", "vec_id").drop("region")


def packed_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of up to ``BLOCK_ROWS`` rows that lie close together."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in blocks_of(batches, BLOCK_ROWS):
            columns = [pa.array([value], pa.binary()) for value in packed(ids, rows)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([rows.shape[1]], pa.int32())], names=["ids", "vectors", "width"])

    return by_region(vectors).mapInArrow(pack, BLOCK_COLUMNS)


def waves(blocks: Iterator[Row], most_values: int) -> Iterator[list[tuple[bytes, bytes]]]:
    """Blocks of queries in lists of up to ``most_values`` components, or of one block."""
    held, values = [], 0
    for row in blocks:
        size = len(row["vectors"]) // 8
        if held and values + size > most_values:
            yield held
            held, values = [], 0
        held.append((bytes(row["ids"]), bytes(row["vectors"])))
        values += size
    if held:
        yield held


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector`` (whole numbers, as doubles); a shorter vector counts as
    filled up with zeros.  A query does not find rows with its own id, and ties go to the smaller
    id.  Returns ``query_id, rank, vec_id, score``; a table without other rows gives none.  Scores are
    exact; those beyond 64 bits become the nearest 64-bit number.

    The queries go to all tasks in waves of bounded size, so blocks of data are never shuffled.  A task keeps the
    best rows of each query over all its blocks, and sends on only these.
    """
    spark = vectors.sparkSession
    data, asked = stored(packed_blocks(vectors), "vector-blocks"), stored(packed_blocks(queries), "query-blocks")
    width = data.unionByName(asked).agg(F.max("width")).first()[0] or 0
    folder = new_folder(spark, "highest-products")
    spark.createDataFrame([], FOUND_COLUMNS).write.parquet(folder)  # there may be no query

    def block(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
        found, points = unpacked(ids, values)
        return found, np.pad(points, ((0, 0), (0, width - points.shape[1])))

    for wave in waves(asked.toLocalIterator(), WAVE_VALUES):
        shared = spark.sparkContext.broadcast(wave)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            groups = [QueryGroup(*block(*sides), k) for sides in shared.value]
            for batch in batches:
                for sides in zip(batch["ids"], batch["vectors"]):
                    ids, points = block(*(side.as_buffer() for side in sides))
                    tree = CoverTree(points, np.arange(len(points)))
                    for group in groups:
                        group.search(tree, ids, points)
            yield from (group.result() for group in groups)

        data.select("ids", "vectors").mapInArrow(search, FOUND_COLUMNS).write.mode("append").parquet(folder)
        shared.unpersist()
    return ranked(spark.read.schema(FOUND_COLUMNS).parquet(folder), k)
