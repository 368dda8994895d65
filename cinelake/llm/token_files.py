"""Binary token files in patched frame-of-reference blocks.

A file holds the ids of consecutive documents in blocks of ``BLOCK`` ids.  Each
block stores its smallest id, and the differences to it in the number of bits
that ``PERCENTILE`` of them need.  Larger differences keep only their low bits
there; the exception list holds their positions and high bits.

Layout, little-endian: the blocks, each as packed bits, exception positions
(uint16) and exception high bits (uint32); then the index: block starts
(uint64), block minima (uint32), widths (uint8), exception counts (uint16),
document ids (int64), whether each id is present (uint8) and document lengths
(uint64); last, the numbers of ids, blocks and documents (three uint64) and the
mark ``PFORIDS1``.  The starts let a reader seek to any block.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import new_folder, stored
from cinelake.llm.tokens import encoded

BLOCK = 1024
PERCENTILE = 0.9
MARK = b"PFORIDS1"
BLOCKS_AT_ONCE = 512
INDEX = [("starts", "<u8"), ("minima", "<u4"), ("widths", "u1"), ("exceptions", "<u2")]
DOCUMENTS = [("doc_ids", "<i8"), ("has_id", "u1"), ("lengths", "<u8")]
FILE_COLUMNS = "path string, part int, file int, n_tokens long"


def pack_blocks(ids: np.ndarray) -> tuple[list[bytes], dict[str, np.ndarray]]:
    """Pack ids into blocks; the last block may be short and is padded with its minimum."""
    count = -(-len(ids) // BLOCK)
    table = np.full(count * BLOCK, ids[(count - 1) * BLOCK :].min() if count else 0, np.uint32)
    table[: len(ids)] = ids
    table = table.reshape(count, BLOCK)
    minima = table.min(axis=1)
    rest = table - minima[:, None]
    last = int(PERCENTILE * BLOCK) - 1
    widths = np.frexp(np.partition(rest, last, axis=1)[:, last].astype(float))[1]
    large = rest >> widths[:, None].astype(np.uint32) > 0
    payloads: list[bytes] = [b""] * count
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        planes = np.unpackbits(rest[rows].astype("<u4").view(np.uint8), axis=1, bitorder="little")
        planes = planes.reshape(len(rows), BLOCK, 32)[:, :, :width].reshape(len(rows), -1)
        packed = np.packbits(planes, axis=1, bitorder="little")
        for row, data in zip(rows, packed):
            places = np.flatnonzero(large[row])
            high = rest[row, places] >> np.uint32(width)
            payloads[row] = data.tobytes() + places.astype("<u2").tobytes() + high.astype("<u4").tobytes()
    return payloads, {"minima": minima, "widths": widths, "exceptions": large.sum(axis=1)}


def unpack_blocks(data: bytes, index: dict[str, np.ndarray]) -> np.ndarray:
    """The ids of consecutive whole blocks; ``index`` has their rows of the file's index."""
    raw = np.frombuffer(data, np.uint8)
    begins = (index["starts"] - index["starts"][0]).astype(np.int64)
    table = np.empty((len(begins), BLOCK), np.int64)
    for width in np.unique(index["widths"]):
        rows, size = np.flatnonzero(index["widths"] == width), int(width) * BLOCK // 8
        packed = np.zeros((len(rows), size + 16), np.uint8)
        for row, begin in zip(packed, begins[rows].tolist()):
            row[:size] = raw[begin : begin + size]
        # A value begins in one 64-bit word and may end in the next.
        words, bit = packed.view("<u8"), np.arange(BLOCK) * int(width)
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        values = words[:, word] >> shift | words[:, word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        table[rows] = (values & np.uint64((1 << int(width)) - 1)).astype(np.int64)
        for row in rows[index["exceptions"][rows] > 0]:
            at, n = int(begins[row]) + size, int(index["exceptions"][row])
            places = np.frombuffer(data, "<u2", n, at)
            table[row, places] |= np.frombuffer(data, "<u4", n, at + 2 * n).astype(np.int64) << int(width)
    return (table + index["minima"].astype(np.int64)[:, None]).ravel().astype(np.uint32)


class TokenFileWriter:
    """Writes one file, block by block."""

    def __init__(self, path: str) -> None:
        files, place = FileSystem.from_uri(path)
        self.path, self.out = path, files.open_output_stream(place)
        self.index = {name: [] for name, _ in INDEX}
        self.documents = {name: [] for name, _ in DOCUMENTS}
        self.rest = np.empty(0, np.uint32)
        self.written = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.documents["doc_ids"].append(doc_ids.fill_null(0).to_numpy(zero_copy_only=False))
        self.documents["has_id"].append(doc_ids.is_valid().to_numpy(zero_copy_only=False))
        self.documents["lengths"].append(lengths)
        self.n_tokens += len(ids)
        self.rest = np.concatenate([self.rest, ids])
        whole = len(self.rest) // BLOCK * BLOCK
        self.write_blocks(self.rest[:whole])
        self.rest = self.rest[whole:]

    def write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), BLOCKS_AT_ONCE * BLOCK):
            payloads, index = pack_blocks(ids[start : start + BLOCKS_AT_ONCE * BLOCK])
            sizes = np.array([len(p) for p in payloads])
            index["starts"] = self.written + np.cumsum(sizes) - sizes
            for name, values in index.items():
                self.index[name].append(values)
            self.written += int(sizes.sum())
            self.out.write(b"".join(payloads))

    def close(self) -> None:
        self.write_blocks(self.rest)
        counts = [self.n_tokens]
        for columns, parts in ((INDEX, self.index), (DOCUMENTS, self.documents)):
            for name, kind in columns:
                values = np.concatenate([np.empty(0, kind), *parts[name]]).astype(kind)
                self.out.write(values.tobytes())
            counts.append(len(values))
        self.out.write(np.array(counts, "<u8").tobytes() + MARK)
        self.out.close()


class TokenFile:
    """Reads a token file; only its index stays in memory."""

    def __init__(self, path: str) -> None:
        files, place = FileSystem.from_uri(path)
        self.source = files.open_input_file(place)
        size = self.source.size()
        end = self.source.read_at(32, size - 32)
        if end[24:] != MARK:
            raise ValueError(f"{path} is no token file")
        self.n_tokens, blocks, documents = np.frombuffer(end[:24], "<u8").astype(int).tolist()
        columns = [(name, np.dtype(kind), blocks) for name, kind in INDEX]
        columns += [(name, np.dtype(kind), documents) for name, kind in DOCUMENTS]
        self.index_start = at = size - 32 - sum(kind.itemsize * n for _, kind, n in columns)
        self.columns = {}
        for name, kind, n in columns:
            self.columns[name] = np.frombuffer(self.source.read_at(kind.itemsize * n, at), kind)
            at += kind.itemsize * n

    def blocks(self, first: int, last: int) -> np.ndarray:
        """The ids of blocks ``first`` to ``last - 1``."""
        starts = np.append(self.columns["starts"], np.uint64(self.index_start)).astype(np.int64)
        data = self.source.read_at(int(starts[last] - starts[first]), int(starts[first]))
        ids = unpack_blocks(data, {name: self.columns[name][first:last] for name, _ in INDEX})
        return ids[: self.n_tokens - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Each document's id and token ids, in order."""
        held, block, blocks = np.empty(0, np.uint32), 0, len(self.columns["starts"])
        names = (self.columns[name].tolist() for name, _ in DOCUMENTS)
        at = 0
        for doc_id, known, length in zip(*names):
            if at + length > len(held):
                parts, have = [held[at:]], len(held) - at
                while have < length:
                    parts.append(self.blocks(block, min(block + BLOCKS_AT_ONCE, blocks)))
                    block, have = block + BLOCKS_AT_ONCE, have + len(parts[-1])
                held, at = np.concatenate(parts), 0
            yield doc_id if known else None, held[at : at + length]
            at += length


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None, most_tokens: int = 1 << 25
) -> DataFrame:
    """Encode ``text`` and write all ids, in ascending ``doc_id`` order, as token files.

    Returns a row per file in order: path, part and file number, number of ids and
    ``start``, the number of ids in the files before it.  ``end_id`` follows each
    document.  Null texts count as empty.  Rows that share a ``doc_id`` follow each
    other by text, null ids come first, and an empty table gives no file.  A file
    takes no further texts once it holds ``most_tokens`` ids.

    ``folder`` must be a URI that all machines reach; it defaults to a new one under
    the shared folder.  ``tokenizer`` is a path that every machine has.  A task that
    runs again writes under new names, and only whole files are listed.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")
    folder = folder if ":/" in folder else f"file://{folder}"
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = FileSystem.from_uri(folder)
        files.create_dir(place, recursive=True)
        writer, number, part = None, 0, 0
        attempt = uuid.uuid4().hex

        def finished() -> pa.RecordBatch:
            writer.close()
            row = {"path": [writer.path], "part": [part], "file": [number], "n_tokens": [writer.n_tokens]}
            return pa.RecordBatch.from_pydict(row, pa.schema(kinds))

        kinds = [("path", pa.string()), ("part", pa.int32()), ("file", pa.int32()), ("n_tokens", pa.int64())]
        for rows, ids, lengths in encoded(batches, tokenizer, end_id):
            if writer is None:
                part = rows["part"][0].as_py()
                writer = TokenFileWriter(f"{folder}/{part:06d}-{number:04d}-{attempt}.ids")
            writer.add(rows["doc_id"], lengths, ids)
            if writer.n_tokens >= most_tokens:
                yield finished()
                writer, number = None, number + 1
        if writer is not None:
            yield finished()

    written = stored(ordered.mapInArrow(write, FILE_COLUMNS), "token-files")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """A row per document of the listed files: where its ids lie, how many, and their CRC-32.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(path)
                sums = [(i, zlib.crc32(np.ascontiguousarray(ids, "<u4"))) for i, ids in file.documents()]
                lengths = file.columns["lengths"].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([i for i, _ in sums], pa.int64()),
                        pa.array([path] * len(sums), pa.string()),
                        pa.array(start + np.cumsum(lengths) - lengths),
                        pa.array(lengths),
                        pa.array([crc for _, crc in sums], pa.int64()),
                    ],
                    names=["doc_id", "path", "start", "n_tokens", "ids_crc32"],
                )

    columns = "doc_id long, path string, start long, n_tokens long, ids_crc32 long"
    tasks = max(1, files.count())
    return files.select("path", "start").repartition(tasks).mapInArrow(read, columns)
