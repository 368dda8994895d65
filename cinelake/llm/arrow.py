"""Helpers for tasks that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Join and cut sorted batches so that no group of equal integer keys is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = [batch[key].to_numpy() for key in keys]
        if held and any(held[-1][key][-1].as_py() != v[0] for key, v in zip(keys, values)):
            yield pa.Table.from_batches(held)
            held = []
        changed = np.zeros(len(batch) - 1, bool)
        for v in values:
            changed |= v[1:] != v[:-1]
        cuts = np.flatnonzero(changed)
        if len(cuts):
            last = int(cuts[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
