"""Blocks of vectors: many rows packed into one, so that tasks work on matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows whose ``embedding`` has only finite components.

    Results name rows by ``vec_id``.  So a row without one is left out, and of rows that share one, that
    with the smallest vector stays.
    """
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(value).alias("vector"))


def matrix(column: pa.ListArray) -> np.ndarray:
    """The rows of a list column, filled up with zeros to the longest."""
    sizes = np.diff(column.offsets.to_numpy())
    table = np.zeros((len(column), int(sizes.max(initial=0))))
    row = np.repeat(np.arange(len(column)), sizes)
    table[row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]] = column.flatten().to_numpy()
    return table


def widened(tables: list[np.ndarray]) -> list[np.ndarray]:
    """The matrices, with zeros added to the narrower ones."""
    width = max(t.shape[1] for t in tables)
    return [np.pad(t, ((0, 0), (0, width - t.shape[1]))) for t in tables]


def packed(ids: np.ndarray, table: np.ndarray) -> tuple[bytes, bytes]:
    return ids.astype("<i8").tobytes(), table.astype("<f8").tobytes()


def unpacked(ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(values, "<f8").reshape(len(found), -1)


class Best:
    """The ``k`` highest scores of each query so far, ties to smaller ids."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Consider a score for each of the given rows and ids; ``-inf`` never counts."""
        if not scores.size:
            return
        hit = scores.max(axis=1) >= self.scores[rows, -1]
        rows, scores = rows[hit], scores[hit]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query rows, ids and scores of all that was kept."""
        rows, places = np.nonzero(self.scores > -np.inf)
        return rows, self.ids[rows, places], self.scores[rows, places]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of ``query_id, vec_id, score`` for each query, with their ``rank``."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def blocks_of(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrices of up to ``block_rows`` consecutive rows of ``vec_id, vector``."""
    ids, rows = np.empty(0, np.int64), np.empty((0, 0))
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            part = batch.slice(start, block_rows)
            ids = np.concatenate([ids, part["vec_id"].to_numpy()])
            rows = np.concatenate(widened([rows, matrix(part["vector"])]))
            if len(ids) >= block_rows:
                yield ids[:block_rows], rows[:block_rows]
                ids, rows = ids[block_rows:], rows[block_rows:]
    if len(ids):
        yield ids, rows
