"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces of its full length; the
last piece may be shorter.  Best-two-fit then fills the sequences: each takes
the longest pieces that fit, and if a gap stays, its shortest piece makes way for
two pieces that together fill the widened gap better.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.storage import stored
from cinelake.llm.tokens import encoded

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACE_COLUMNS = "sequence_id long, offset long"
#: Sequences that one task packs; each group leaves about one unfilled.
GROUP_SEQUENCES = 1024


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode each text, end it with ``end_id`` and cut it into pieces of ``capacity`` ids.

    A null text counts as empty, so every row has a piece.  ``start`` is the number of
    the document's ids before the piece; the CRC-32 covers little-endian 32-bit ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, lengths in encoded(batches, tokenizer, end_id):
            counts = -(-lengths // capacity)
            row = np.repeat(np.arange(len(lengths)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(capacity, lengths[row] - start)
            begin = (np.cumsum(lengths) - lengths)[row] + start
            data = memoryview(ids.astype("<u4"))
            sums = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, length)), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_COLUMNS)


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; lengths lie from 1 to ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    next_place = np.cumsum(left) - left
    sizes = np.arange(capacity + 1)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    remaining, number = len(lengths), 0
    while remaining:
        # longest[g]: the greatest length still there that is at most g, else 0
        longest = np.maximum.accumulate(np.where(left > 0, sizes, 0))
        chosen, gap = [], capacity
        while size := int(longest[gap]):
            # Taking a piece of this size again needs as many of them.
            take = min(int(left[size]), gap // size)
            chosen += [size] * take
            left[size] -= take
            gap -= take * size
            if not left[size]:
                longest = np.maximum.accumulate(np.where(left > 0, sizes, 0))
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            wide = gap + smallest
            first = sizes[1 : wide][left[1:wide] > 0]
            second = longest[wide - first]
            # A length of which one piece is left can't pair with itself.
            alone = (second == first) & (left[first] < 2)
            second[alone] = longest[first[alone] - 1]
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                chosen[-1:] = [int(first[best]), int(second[best])]
                left[smallest] += 1
                left[first[best]] -= 1
                left[second[best]] -= 1
        at = 0
        for size in chosen:
            piece = order[next_place[size]]
            next_place[size] += 1
            sequence[piece], offset[piece] = number, at
            at += size
        remaining, number = remaining - len(chosen), number + 1
    return sequence, offset


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Every row gets a place, repeated rows too.  Rows are dealt evenly into groups that
    fill about ``GROUP_SEQUENCES`` sequences each, and each group is packed by one task.
    """
    held = stored(pieces, "pieces")
    total = held.agg(F.sum("length")).first()[0] or 0
    groups = -(-total // (capacity * GROUP_SEQUENCES)) or 1
    dealt = held.withColumn("packing_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(group["length"].to_numpy(), capacity)
        return group.drop(columns="packing_group").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in held.schema)
    return dealt.groupBy("packing_group").applyInPandas(pack, f"{columns}, {PLACE_COLUMNS}")
