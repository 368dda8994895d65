"""Hard negatives: rows of other labels that score just below an anchor's positives.

Tasks score all rows against the anchors, which come in waves of bounded size, and send on only
what can still matter: of each anchor's rows of the same label the best, and of each
positive's window of scores the first few.  These pair scores travel in keys
(anchor, descending score, id).  The shuffle sorts them, so that one pass over the
sorted keys opens a window at every positive and emits its negatives, without
ever holding the pairs of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import new_folder, stored
from cinelake.llm.vectors import matrix, widened

#: Vector components of the anchors that one wave sends to all tasks (8 bytes each).
WAVE_VALUES = 2**21
#: Rows and anchors that are scored at once.
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 512
LOWEST, HIGHEST = -(2**63), 2**63 - 1
PAIR_SCHEMA = "anchor_id long, anchor long, score long, vec_id long, row long"
MINED_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of whole-numbered rows; those beyond 64 bits become the nearest 64-bit number."""
    left, right = widened([left, right])
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left @ right.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(left) @ whole(right).T, LOWEST, HIGHEST).astype(np.int64)


class Leaders:
    """The first ``k`` candidates of each slot by descending score, then id, then row."""

    def __init__(self, slots: int, k: int) -> None:
        self.k = k
        self.kept = tuple(np.empty(0, np.int64) for _ in range(4))
        self.last_score, self.last_id = np.full(slots, LOWEST), np.full(slots, HIGHEST)

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        last = self.last_score[slots]
        hopeful = (scores > last) | ((scores == last) & (ids <= self.last_id[slots]))
        if not hopeful.any():
            return
        offered = (slots[hopeful], scores[hopeful], ids[hopeful], rows[hopeful])
        slots, scores, ids, rows = (np.concatenate(pair) for pair in zip(self.kept, offered))
        order = np.lexsort((rows, ids, ~scores, slots))
        slots = slots[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        first = place < self.k
        self.kept = (slots[first], scores[order][first], ids[order][first], rows[order][first])
        full = place == self.k - 1
        self.last_score[slots[full]], self.last_id[slots[full]] = scores[order][full], ids[order][full]


class Wave:
    """Anchors that tasks compare all rows with; ``windows`` has the score limits of each one's positives."""

    def __init__(self, table: pa.Table) -> None:
        table = table.combine_chunks()
        self.rows, self.ids, self.labels = (table[name].to_numpy() for name in ("row", "vec_id", "label"))
        self.vectors = matrix(table["vector"].combine_chunks()) if len(table) else np.empty((0, 0))
        self.windows: np.ndarray | None = None

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """The first anchor of each block, its scores, whether labels agree, and the ids and rows scored."""
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                rows, ids, labels = (part[name].to_numpy() for name in ("row", "vec_id", "label"))
                vectors = matrix(part["vector"])
                for first in range(0, len(self.rows), BLOCK_ANCHORS):
                    block = slice(first, first + BLOCK_ANCHORS)
                    same = self.labels[block, None] == labels
                    yield first, inner_products(self.vectors[block], vectors), same, ids, rows


def pairs(wave: Wave, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    columns = {"anchor_id": wave.ids[anchors], "anchor": wave.rows[anchors], "score": scores, "vec_id": ids, "row": rows}
    return pa.RecordBatch.from_pydict(columns)


def best_of_label(wave: Wave, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the rows of a task, each anchor's ``k`` best of the same label."""
    leaders = Leaders(len(wave.rows), k)
    for first, scores, same, ids, rows in wave.scored(batches):
        last = leaders.last_score[first : first + len(scores), None]
        anchor, row = np.nonzero(same & (scores >= last))
        other = wave.rows[first + anchor] != rows[row]
        anchor, row = anchor[other], row[other]
        leaders.offer(first + anchor, scores[anchor, row], ids[row], rows[row])
    yield pairs(wave, *leaders.kept)


def first_in_windows(wave: Wave, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the rows of a task, the first ``k`` of other labels in each window of each anchor."""
    lowest, highest = wave.windows
    count = lowest.shape[1]
    leaders = Leaders(lowest.size, k)
    for first, scores, same, ids, rows in wave.scored(batches):
        block = slice(first, first + len(scores))
        last = leaders.last_score.reshape(lowest.shape)[block]
        least = np.where(lowest[block] <= highest[block], np.maximum(lowest[block], last), HIGHEST).min(axis=1, initial=HIGHEST)
        anchor, row = np.nonzero(~same & (scores >= least[:, None]))
        found = scores[anchor, row]
        for place in range(count):
            inside = (lowest[first + anchor, place] <= found) & (found <= highest[first + anchor, place])
            leaders.offer((first + anchor[inside]) * count + place, found[inside], ids[row[inside]], rows[row[inside]])
    slots, scores, ids, rows = leaders.kept
    once = np.unique(np.stack([slots // max(count, 1), rows]), axis=1, return_index=True)[1]  # windows overlap
    yield pairs(wave, slots[once] // max(count, 1), scores[once], ids[once], rows[once])


def score_windows(wave: Wave, positives: pa.Table, k: int, low: int, high: int) -> np.ndarray:
    """Least and greatest negative score for each positive; a missing positive has an empty window."""
    windows = np.stack([np.full((len(wave.rows), k), 1), np.zeros((len(wave.rows), k), np.int64)])
    order = np.argsort(wave.rows)
    anchors = order[np.searchsorted(wave.rows[order], positives["anchor"].to_numpy())]
    for anchor, place, score in zip(anchors, positives["place"].to_pylist(), positives["score"].to_pylist()):
        windows[:, anchor, place - 1] = -(-low * score // 100), high * score // 100
    return windows


def opened_windows(keys: Iterator[tuple], k: int, low: int, high: int) -> Iterator[tuple]:
    """Negatives of each positive, from keys ``(anchor id, anchor, -score, is negative, id, row)`` in order."""
    current, windows = None, []
    for anchor_id, anchor, descending, is_negative, vec_id, _ in keys:
        if anchor != current:
            current, windows = anchor, []
        score = -descending
        if not is_negative:
            windows.append([vec_id, score, 0])
            continue
        windows = [w for w in windows if w[2] < k and low * w[1] <= 100 * score]
        for window in windows:
            if 100 * score <= high * window[1]:
                window[2] += 1
                yield anchor_id, window[0], window[2], vec_id, window[1], score


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    wave_values: int = WAVE_VALUES,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the first ``negatives`` hard ones.

    ``vectors`` has ``vec_id, label, embedding``; other columns are ignored.  Components become
    ``floor(scale * x)`` and scores are inner products, higher ones first, ties by smaller id.
    Positives are the anchor's best other rows of its label.  Negatives have another label and
    between ``low`` and ``high`` percent of the positive's score.  ``is_anchor`` tells from ids which rows are anchors.

    Rows without id or label, and vectors that are null or hold null or non-finite components take no
    part.  Every other row does so by itself, also if it shares its id or is a copy.  Shorter
    vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform(value, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
    )
    whole = stored(whole, "labelled-vectors")
    anchors = whole.where(is_anchor(F.col("vec_id")))
    values = anchors.agg(F.count("*") * F.max(F.size("vector"))).first()[0] or 0
    waves = max(1, -(-values // wave_values))
    folder = new_folder(spark, "hard-negatives")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    for number in range(waves):
        wave = Wave(anchors.where(F.pmod(F.xxhash64("row"), F.lit(waves)) == number).toArrow())
        shared = spark.sparkContext.broadcast(wave)
        best = whole.mapInArrow(lambda batches, w=shared: best_of_label(w.value, positives, batches), PAIR_SCHEMA)
        place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id", "row"))
        best = stored(best.withColumn("place", place).where(F.col("place") <= positives), "positives")

        wave.windows = score_windows(wave, best.toArrow(), positives, low, high)
        windowed = spark.sparkContext.broadcast(wave)
        near = whole.mapInArrow(lambda batches, w=windowed: first_in_windows(w.value, negatives, batches), PAIR_SCHEMA)
        scored = best.drop("place").withColumn("is_negative", F.lit(0)).unionByName(near.withColumn("is_negative", F.lit(1)))
        keys = scored.select("anchor_id", "anchor", "score", "is_negative", "vec_id", "row").rdd.map(
            lambda pair: ((pair[0], pair[1], -pair[2], *pair[3:]), None)
        )
        ordered = keys.repartitionAndSortWithinPartitions(parts, lambda key: hash(key[1]))
        mined = ordered.keys().mapPartitions(lambda keys: opened_windows(keys, negatives, low, high))
        spark.createDataFrame(mined, MINED_SCHEMA).write.mode("append").parquet(folder)
        shared.unpersist()
        windowed.unpersist()
    return spark.read.schema(MINED_SCHEMA).parquet(folder)

