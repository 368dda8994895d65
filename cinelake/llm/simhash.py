"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints that differ in few bits agree on some of their bit blocks, so those
blocks decide which fingerprints meet in a task.  There they are sorted by Gray
rank, which puts similar ones side by side.  A tree over that order keeps in each
upper node the bits that everything below it shares; two nodes whose shared bits
already differ too often are passed over with all that lies below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.arrow import whole_groups
from cinelake.llm.components import connected_components
from cinelake.llm.storage import stored

SEED = 42
FINGERPRINT_COLUMNS = "doc_id long, simhash long"


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, joined by single spaces, repeats included.

    ``bytes.split`` cuts at ASCII white space.  Fewer words make one run; none make none.
    """
    parts = text.split()
    if not parts:
        return np.empty(0, np.uint64)
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    runs = zip(begins.tolist(), ends[min(words, len(parts)) - 1 :].tolist())
    return np.array([digest(joined[a:b], SEED) for a, b in runs], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """A bit is 1 if it is set in over half of the hashes; no hashes give 0."""
    ones = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """The SimHash of each whole text, with A-Z in lower case; null texts count as empty."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch["text"], "")).cast(pa.binary())
            found = [simhash(shingle_hashes(text.as_py(), words)) for text in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], names=["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(of, FINGERPRINT_COLUMNS)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the sequence of 64-bit Gray codes."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """A tree over fingerprints sorted by bucket and Gray rank, as arrays for each level.

    A node has the bits that all fingerprints below it share (``mask``) and their values
    (``bits``).  No node reaches over two buckets, and each bucket has one root.
    """

    FANOUT = 8
    MOST_PAIRS = 1 << 18

    def __init__(self, buckets: np.ndarray, values: np.ndarray) -> None:
        full = np.full(len(values), ~np.uint64(0))
        self.levels = [(full, values, np.arange(len(values)), np.ones(len(values), np.int64))]
        while (buckets[1:] == buckets[:-1]).any():
            first = np.concatenate([[True], buckets[1:] != buckets[:-1]])
            place = np.arange(len(buckets)) - np.maximum.accumulate(np.where(first, np.arange(len(buckets)), 0))
            starts = np.flatnonzero(place % self.FANOUT == 0)
            mask, bits = self.levels[-1][:2]
            ones = np.bitwise_and.reduceat(bits & mask, starts)
            zeros = np.bitwise_and.reduceat(~bits & mask, starts)
            self.levels.append((ones | zeros, ones, starts, np.diff(starts, append=len(buckets))))
            buckets = buckets[starts]

    def links(self, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of all pairs in a bucket that differ in at most ``most_bits`` bits."""
        roots = np.arange(len(self.levels[-1][0]))
        waiting = [(len(self.levels) - 1, roots, roots)]
        while waiting:
            level, a, b = waiting.pop()
            if level == 0:
                yield a[a != b], b[a != b]
                continue
            if len(a) > self.MOST_PAIRS // self.FANOUT**2:
                half = len(a) // 2
                waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
                continue
            _, _, starts, sizes = self.levels[level]
            pairs = sizes[a] * sizes[b]
            which = np.repeat(np.arange(len(a)), pairs)
            place = np.arange(len(which)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            left = starts[a[which]] + place // sizes[b[which]]
            right = starts[b[which]] + place % sizes[b[which]]
            mask, bits = self.levels[level - 1][:2]
            apart = np.bitwise_count((bits[left] ^ bits[right]) & mask[left] & mask[right])
            near = (apart <= most_bits) & (left <= right)
            waiting.append((level - 1, left[near], right[near]))


def spanning_links(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Links from each place to the first place of its component, for those that have another."""
    name = np.arange(size)
    for a, b in links:
        while (apart := name[a] != name[b]).any():
            a, b = a[apart], b[apart]
            low, high = np.minimum(name[a], name[b]), np.maximum(name[a], name[b])
            np.minimum.at(name, high, low)
            while (name[name] != name).any():
                name = name[name]
    linked = np.flatnonzero(name != np.arange(size))
    return linked, name[linked]


def blocks_for(count: int, most_bits: int) -> int:
    """The fewest bit blocks whose buckets hold about 1,000 of ``count`` evenly spread fingerprints."""
    blocks = most_bits + 1
    while blocks < most_bits + 4 and count > 1000 << (64 // blocks * (blocks - most_bits)):
        blocks += 1
    return blocks


def near_links(values: DataFrame, most_bits: int = 4, most_together: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``most_bits`` apart.

    The 64 bits are cut into blocks.  Two such fingerprints agree on all blocks but
    ``most_bits``, whichever these are, so each choice of blocks makes buckets that lose
    no pair.  A task returns enough links to connect what it finds near, not all pairs.
    Buckets of over ``most_together`` fingerprints are cut into parts, and a task gets two parts.
    """
    values = values.select(F.col("simhash").alias("value")).distinct()
    blocks = blocks_for(values.count(), most_bits)
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in kept) for kept in combinations(range(blocks), blocks - most_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("value").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(signed)])
    dealt = values.select("value", F.inline(keys))
    large = dealt.groupBy("choice", "key").count().where(F.col("count") > most_together)
    parts = F.coalesce(F.ceil(2 * F.col("count") / most_together), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    met = (
        dealt.join(large, ["choice", "key"], "left")
        .select("value", "choice", "key", parts.alias("parts"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("value", "choice", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    bucket = ["choice", "key", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, bucket):
            first = np.concatenate([[True], np.zeros(len(table) - 1, bool)])
            for name in bucket:
                first[1:] |= np.diff(table[name].to_numpy()) != 0
            buckets, found = np.cumsum(first), table["value"].to_numpy().view(np.uint64)
            order = np.lexsort((gray_rank(found), buckets))
            found = found[order]
            a, b = spanning_links(len(found), GrayTree(buckets[order], found).links(most_bits))
            yield pa.RecordBatch.from_arrays([pa.array(found[x].view(np.int64)) for x in (a, b)], names=["a", "b"])

    return met.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, most_bits: int = 4) -> DataFrame:
    """Each document's fingerprint and the smallest ``doc_id`` that links of near ones reach.

    Fingerprints link if at most ``most_bits`` bits differ, with no other check, so all
    texts without words belong together.  Every row gives a row, repeated rows too; a row
    without ``doc_id`` links others but names no component.
    """
    found = stored(fingerprints(docs, words), "fingerprints")
    values = stored(found.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "fingerprint-values")
    classes = connected_components(near_links(values, most_bits)).withColumnRenamed("node", "simhash")
    named = values.join(classes, "simhash", "left").select("simhash", "first_id", F.coalesce("component", "simhash").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_value = named.join(smallest, "component").select("simhash", "component_id")
    return found.join(by_value, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, words: int = 4, most_bits: int = 4) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest ``doc_id``.

    Rows are told apart by a key made here, so ids may repeat or be null; a row without an id
    stays only if no row of its group has one.
    """
    keyed = stored(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("key")), "keyed-documents")
    found = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), words, most_bits).withColumnRenamed("doc_id", "key")
    ids = keyed.select("key", F.col("row.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "fingerprint", "key"))
    firsts = found.join(ids, "key").groupBy("component_id").agg(first.alias("first")).select("first.key")
    return keyed.join(firsts, "key", "left_semi").select("row.*")
