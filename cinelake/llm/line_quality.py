"""Document quality from its lines, with a linear-chain conditional random field.

Each line is good or bad.  Its own features and those of the lines beside it speak for
either label, and learned transitions tie neighbouring labels together.  The forward-backward
pass gives each line's probability of being good; their mean, weighted by line length and
calibrated on labelled documents, is the score of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 22
GOOD_FROM = 0.7
#: Byte classes: other letters, A-Z, digits, sentence marks, symbols; white space has none.
CLASSES = 5
NEWLINE = 10


def byte_classes() -> np.ndarray:
    """The class of each byte value; bytes beyond ASCII count as letters."""
    table = np.full(256, 4, np.uint8)
    table[[*range(97, 123), *range(128, 256)]] = 0
    table[65:91], table[48:58] = 1, 2
    table[[ord(c) for c in ".,;:'\"()-?"]] = 3
    table[[9, 10, 11, 12, 13, 32]] = CLASSES
    return table


BYTE_CLASS = byte_classes()
BYTE_CODE = np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths in bytes, and each text's number of lines.

    Each text has at least one line; null counts as empty.  The features are log length,
    shares of byte classes, log mean word length, the share of distinct words and the share
    of words equal to the one before.
    """
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), "\n", "").cast(pa.binary())
    data = np.frombuffer(b"".join(ended.to_pylist()), np.uint8)
    text_ends = np.cumsum(pc.binary_length(ended).to_numpy())
    line_ends = np.flatnonzero(data == NEWLINE) + 1
    starts = np.concatenate([[0], line_ends[:-1]])
    lines_in = np.diff(np.searchsorted(line_ends, text_ends, side="right"), prepend=0)
    lengths = line_ends - starts - 1
    kinds = BYTE_CLASS[data]
    shares = [np.add.reduceat(kinds == k, starts, dtype=np.int64) / np.maximum(lengths, 1) for k in range(CLASSES)]

    inside = kinds != CLASSES
    word_starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    line = np.searchsorted(line_ends, word_starts, side="right")
    words = np.bincount(line, minlength=len(starts))
    distinct = repeated = np.zeros(len(starts))
    if len(word_starts):
        # A word's code sums numbers for its pairs of neighbouring bytes.
        pairs = np.where(inside, BYTE_CODE[data] * np.roll(BYTE_CODE[data], 1), np.uint64(0))
        codes = np.add.reduceat(pairs, word_starts) >> np.uint64(24)
        same = (codes[1:] == codes[:-1]) & (line[1:] == line[:-1])
        repeated = np.bincount(line[1:][same], minlength=len(starts))
        order = np.lexsort((codes, line))
        first = np.concatenate([[True], (np.diff(line[order]) != 0) | (codes[order][1:] != codes[order][:-1])])
        distinct = np.bincount(line[order][first], minlength=len(starts))
    some = np.maximum(words, 1)
    inked = np.add.reduceat(inside, starts, dtype=np.int64)
    features = np.stack([np.log1p(lengths), *shares, np.log1p(inked / some), distinct / some, repeated / some], axis=1)
    return features, lengths, lines_in


def with_neighbours(features: np.ndarray, lines_in: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the lines before and after it (0 beyond the text), and a 1."""
    ends = np.cumsum(lines_in)
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[ends - lines_in], after[ends - 1] = 0, 0
    return np.concatenate([features, before, after, np.ones((len(features), 1))], axis=1)


def forward_backward(scores: np.ndarray, ties: np.ndarray, lines_in: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of transitions by labels.

    ``scores`` are log odds for good; ``ties[i, j]`` is the weight of label j after label i.
    All texts advance together, line by line.
    """
    order = np.argsort(-lines_in, kind="stable")
    starts = (np.cumsum(lines_in) - lines_in)[order]
    active = np.searchsorted(-lines_in[order], -np.arange(lines_in.max(initial=0)), side="left")
    own = np.stack([1 / (1 + np.exp(scores)), 1 / (1 + np.exp(-scores))], axis=1)
    forward, backward, tie = own.copy(), np.ones_like(own), np.exp(ties)
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        step = forward[at - 1] @ tie * own[at]
        forward[at] = step / step.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        step = (own[at] * backward[at]) @ tie.T
        backward[at - 1] = step / step.sum(axis=1, keepdims=True)
    good = forward * backward
    inner = np.ones(len(scores), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * tie * (own[at] * backward[at])[:, None, :]
    return good[:, 1] / good.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass
class LineQualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    ties: np.ndarray
    #: Intercept and slope that turn a text's mean log odds into its score.
    calibration: np.ndarray

    def inputs(self, features: np.ndarray, lines_in: np.ndarray) -> np.ndarray:
        return with_neighbours((features - self.mean) / self.spread, lines_in)

    def evidence(self, features: np.ndarray, lengths: np.ndarray, lines_in: np.ndarray) -> np.ndarray:
        """Log odds of the length-weighted mean probability of a text's lines."""
        good, _ = forward_backward(np.clip(self.inputs(features, lines_in) @ self.weights, -30, 30), self.ties, lines_in)
        starts, weight = np.cumsum(lines_in) - lines_in, lengths + 1.0
        mean = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
        mean = np.clip(mean, 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))

    def scores(self, texts: pa.Array) -> np.ndarray:
        evidence = self.evidence(*line_features(texts))
        return 1 / (1 + np.exp(-(self.calibration[0] + self.calibration[1] * evidence)))


def logistic_fit(evidence: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """Intercept and slope of a one-feature logistic regression, by damped Newton steps."""
    x, found = np.stack([np.ones_like(evidence), evidence], axis=1), np.array([0.0, 0.5])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ found))
        slope = x.T @ (labels - p) - 0.1 * found
        found += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope).clip(-1, 1)
    return found


def fit_lines(features: np.ndarray, lengths: np.ndarray, lines_in: np.ndarray, labels: np.ndarray, steps: int = 200) -> LineQualityModel:
    """Fit the field by gradient ascent (Adam); every line has the label of its text."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    model = LineQualityModel(mean, spread, np.zeros(3 * features.shape[1] + 1), np.zeros((2, 2)), np.array([0.0, 1.0]))
    inputs, wanted = model.inputs(features, lines_in), np.repeat(labels, lines_in)
    longer = np.maximum(lines_in - 1, 0)
    seen = np.diag([longer[labels == 0].sum(), longer[labels == 1].sum()]).astype(float)
    first = second = np.zeros(len(model.weights) + 4)
    for step in range(1, steps + 1):
        good, expected = forward_backward(np.clip(inputs @ model.weights, -30, 30), model.ties, lines_in)
        slope = np.concatenate([inputs.T @ (wanted - good), (seen - expected).ravel()]) / len(wanted)
        slope -= 1e-3 * np.concatenate([model.weights, model.ties.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model.weights, model.ties = model.weights + move[:-4], model.ties + move[-4:].reshape(2, 2)
    model.calibration = logistic_fit(model.evidence(features, lengths, lines_in), labels)
    return model


def fit(docs: DataFrame, labels: DataFrame, training_documents: int = 4000) -> LineQualityModel:
    """Learn from at most ``training_documents`` rows of ``labels`` (doc_id, quality 0 or 1).

    They are those with the smallest hashes of ``doc_id``; null labels are left out.
    """
    hashed = F.xxhash64("doc_id")
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
        .orderBy(hashed, "doc_id").limit(training_documents)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                features, lengths, _ = line_features(row["text"])
                values = [row["doc_id"], row["quality"], pa.array([features.astype("<f8").tobytes()]), pa.array([lengths.astype("<i8").tobytes()])]
                yield pa.RecordBatch.from_arrays(values, names=["doc_id", "quality", "features", "lengths"])

    columns = "doc_id long, quality int, features binary, lengths binary"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text").mapInArrow(measure, columns).collect()
    if not rows:
        width = line_features(pa.array([""]))[0].shape[1]
        return LineQualityModel(np.zeros(width), np.ones(width), np.zeros(3 * width + 1), np.zeros((2, 2)), np.array([0.0, 1.0]))
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["features"])))
    lengths = [np.frombuffer(r["lengths"], "<i8") for r in rows]
    features = np.concatenate([np.frombuffer(r["features"], "<f8").reshape(len(n), -1) for r, n in zip(rows, lengths)])
    lines_in = np.array([len(n) for n in lengths])
    return fit_lines(features, np.concatenate(lengths), lines_in, np.array([r["quality"] for r in rows]))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def add_quality(docs: DataFrame, model: LineQualityModel, name: str = "quality_score") -> DataFrame:
    """Add each row's score from 0 to 1, in place of a column of that name; a null or empty text is scored as one empty line."""
    docs = docs.drop(name)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                yield rows.append_column(name, pa.array(model.scores(rows["text"])))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{columns}, `{name}` double")


def keep_good(docs: DataFrame, model: LineQualityModel, least: float = GOOD_FROM) -> DataFrame:
    """The rows with a score of at least ``least``, with their columns as they are."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                yield rows.filter(pa.array(model.scores(rows["text"]) >= least))

    return docs.mapInArrow(keep, docs.schema)
