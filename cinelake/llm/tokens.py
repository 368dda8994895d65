"""Whole texts to token ids, remembering the ids of words seen before.

Made for tokenizers that drop white space and encode every word by itself, as
BPE vocabularies with word ends do.  Their ids of a text are the ids of its
space-separated words in turn, so each distinct word is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 22
WORDS_PER_CALL = 256
#: Stands between words of a call; it must have one id, which only it gets.
MARK = "~"


class WordEncoder:
    """Encodes texts word by word; the memory of words is emptied when full."""

    def __init__(self, path: str, most_words: int = 1_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        (self.mark_id,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.most_words = most_words
        self.forget()

    def forget(self) -> None:
        """Empty the memory, but for the word without ids (code 0)."""
        self.codes: dict[str, int] = {"": 0}
        self.ids = np.empty(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.used = 0

    def learn(self, words: list[str]) -> None:
        """Encode new words, many in one call with a mark after each."""
        plain = [w for w in words if MARK not in w]
        calls = [plain[k : k + WORDS_PER_CALL] for k in range(0, len(plain), WORDS_PER_CALL)]
        texts = [f" {MARK} ".join([*call, ""]) for call in calls]
        for call, encoding in zip(calls, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoding.ids, np.uint32)
            marks = np.flatnonzero(ids == self.mark_id)
            self.remember(call, np.delete(ids, marks), np.diff(marks, prepend=-1) - 1)
        for word in [w for w in words if MARK in w]:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            self.remember([word], np.array(ids, np.uint32), np.array([len(ids)]))

    def remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        first = len(self.codes)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * (self.used + len(ids)))
        if first + len(words) >= len(self.starts):
            self.starts = np.resize(self.starts, 2 * (first + len(words)))
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[first + 1 : first + 1 + len(words)] = self.used + np.cumsum(sizes)
        self.used += len(ids)
        self.codes.update(zip(words, range(first, first + len(words))))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has.

        ``end_id`` follows each text.  A null text is encoded as an empty one.
        """
        if len(self.codes) > self.most_words:
            self.forget()
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn([w for w in distinct if w not in self.codes])
        codes = np.fromiter(map(self.codes.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        sizes = self.starts[codes + 1] - self.starts[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[codes] - ends[:-1], sizes) + np.arange(ends[-1])
        text_ends = ends[np.cumsum(pc.list_value_length(lists).to_numpy())]
        return np.insert(self.ids[places], text_ends, end_id), np.diff(text_ends, prepend=0) + 1


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python process, so that tasks share its memory."""
    return WordEncoder(path)


def encoded(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Encode the column ``text``: slices of the batches, their ids and each text's number of ids."""
    encoder = word_encoder(path)
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                part = batch.slice(start, end - start)
                yield part, *encoder.encode(part["text"], end_id)
