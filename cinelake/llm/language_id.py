"""Language identification by the nearest of several centroids per language.

A text is a vector of its letter n-grams, weighted by TF-IDF and scaled to length 1.
Spherical k-means gives each language a few centroids, so that unlike kinds of text in one
language don't blur into one.  The nearest centroid by cosine names the language; a text
farther from it than nearly all training texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 2048
LONGEST_GRAM = 3
SLICE_BYTES = 1 << 20
#: Odd multipliers that spread the bytes of an n-gram over the dimensions.
SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """A row per text: how often its n-grams fall in each dimension.

    N-grams are runs of 1 to 3 UTF-8 bytes in the lower-cased text, in which anything
    but letters has become single spaces.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+", " ")
    spaced = pc.binary_join_element_wise("", letters, "   ", "")
    ends = np.cumsum(pc.binary_length(spaced).to_numpy())
    data = np.frombuffer("".join(spaced.to_pylist()).encode(), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)) * DIMENSIONS, np.diff(ends, prepend=0))
    counts = np.zeros(len(texts) * DIMENSIONS)
    code = np.zeros(len(data), np.uint32)
    for n in range(LONGEST_GRAM):
        code[: len(data) - n] += (data[n:] + np.uint32(1)) * SPREAD[n]
        counts += np.bincount(row + (code >> np.uint32(21)), minlength=len(counts))
    return counts.reshape(len(texts), DIMENSIONS)


def scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text, and few enough rows for their counts."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes + SLICE_BYTES // 512) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    #: The least cosine to each centroid that is not rejected.
    floors: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each row and its cosine."""
        near = scaled(np.log1p(counts) * self.idf) @ self.centroids.T
        best = near.argmax(axis=1)
        return best, near[np.arange(len(best)), best]


def k_means(vectors: np.ndarray, clusters: int, steps: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means that starts from texts far apart: centroids and each row's cluster."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(steps):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) for k in range(len(centroids))])
        centroids = np.where(np.any(sums, axis=1)[:, None], scaled(sums), centroids)
    return centroids, (vectors @ centroids.T).argmax(axis=1)


def fit(docs: DataFrame, training_documents: int = 2000, clusters: int = 4, rejected_share: float = 0.01) -> LanguageModel:
    """Learn from about ``training_documents`` rows with text and ``lang``, as many of each language.

    Rows are chosen by a hash of ``doc_id``, or of the text where it is null.  Without any such row the model knows no language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.ones(DIMENSIONS), np.zeros((1, DIMENSIONS)), [UNDETERMINED], np.zeros(1))
    each = -(-training_documents // len(sizes))
    part = F.pmod(F.coalesce(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")), F.xxhash64("text")), F.lit(1 << 30)) / (1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, each / n))]), F.col("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                counts = [row.astype("<f4").tobytes() for row in gram_counts(rows["text"])]
                yield pa.RecordBatch.from_arrays([rows["lang"], pa.array(counts, pa.binary())], names=["lang", "counts"])

    rows = known.where(part < share).select("lang", "text").mapInArrow(count, "lang string, counts binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["counts"])))
    counts = np.stack([np.frombuffer(r["counts"], "<f4") for r in rows]).astype(float)
    langs = np.array([r["lang"] for r in rows])
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1
    vectors = scaled(np.log1p(counts) * idf)
    centroids, names, floors = [], [], []
    for lang in sorted(set(langs)):
        own = vectors[langs == lang]
        found, cluster = k_means(own, clusters)
        for k in np.unique(cluster):
            centroids.append(found[k])
            names.append(str(lang))
            floors.append(np.quantile(own[cluster == k] @ found[k], rejected_share))
    return LanguageModel(idf, np.stack(centroids), names, np.array(floors))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row, from its whole text alone.

    ``score`` is the cosine to the nearest centroid, within 0 and 1.  Null texts and those
    without a letter are ``und`` with score 0, and rejected.
    """
    names = pa.array(model.languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                best, cosine = model.nearest(gram_counts(rows["text"]))
                lettered = pc.fill_null(pc.match_substring_regex(rows["text"], r"\pL"), False)
                known = lettered.to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pc.if_else(lettered, names.take(pa.array(best)), UNDETERMINED),
                        pa.array(np.where(known, np.clip(cosine, 0, 1), 0.0)),
                        pa.array(~known | (cosine < model.floors[best])),
                    ],
                    names=["doc_id", "lang_pred", "score", "rejected"],
                )

    columns = "doc_id long, lang_pred string, score double, rejected boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, columns)
