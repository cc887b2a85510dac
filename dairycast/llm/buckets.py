"""Walk over the rows of a Spark partition bucket by bucket, with column arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def gathered(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All batches of the partition as one table, or None if it has no row."""
    table = pa.Table.from_batches(kept) if (kept := [b for b in batches if b.num_rows]) else None
    return table and table.combine_chunks()


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of a partition sorted by ``key``, a few batches at a time, never parting rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts rows by ``keys``, and where in it each new key starts."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        ranked = key[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    return order, np.flatnonzero(new)


class Groups:
    """Union-find over row numbers; a group's root is its smallest row."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            one, other = self.parent[a], self.parent[b]
            apart = one != other
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
            while (self.parent != (up := self.parent[self.parent])).any():
                self.parent = up
