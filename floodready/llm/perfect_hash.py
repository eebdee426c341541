"""Minimal perfect hash tables of strings, for looking up many strings at once.

A table of n strings gives each of them its own slot from 0 to n - 1.  Strings whose hash meets no
other in a bit table get the number of set bits before theirs; the others go on to the next, smaller
table.  A lookup also compares the string stored at the slot, so foreign strings are never taken for
stored ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floodready.llm.text_hashes import mixed

STEP = 0x9E3779B97F4A7C15
LEVELS = 40  # two strings that still meet after so many tables have the same hash


class PerfectHash:
    def __init__(self, strings: pa.Array, levels: list[np.ndarray]):
        """``strings`` in the order of their slots; ``levels``: the bit tables."""
        self.strings = strings
        self.levels = levels
        self.ranks = [np.cumsum(level) - 1 for level in levels]
        self.bases = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.unplaced = strings.slice(int(self.bases[-1]))

    @classmethod
    def build(cls, strings: pa.Array, hashes: np.ndarray) -> PerfectHash:
        """A table of distinct ``strings``."""
        levels, order, rest = [], [], np.arange(len(strings))
        while len(rest) and len(levels) < LEVELS:
            at = places(hashes[rest], len(levels), 2 * len(rest))
            alone = np.bincount(at, minlength=2 * len(rest)) == 1
            placed = alone[at]
            order.append(rest[placed][np.argsort(at[placed])])
            levels.append(alone)
            rest = rest[~placed]
        return cls(strings.take(pa.array(np.concatenate([*order, rest]).astype(np.int64))), levels)

    def find(self, strings: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of each string, -1 for those that the table does not hold."""
        slots, rest = np.full(len(strings), -1), np.arange(len(strings))
        for k, level in enumerate(self.levels):
            at = places(hashes[rest], k, len(level))
            hit = level[at]
            slots[rest[hit]] = self.bases[k] + self.ranks[k][at[hit]]
            rest = rest[~hit]
        found = np.flatnonzero(slots >= 0)
        right = pc.equal(self.strings.take(pa.array(slots[found])), strings.take(pa.array(found)))
        slots[found[~right.to_numpy(zero_copy_only=False)]] = -1
        if len(self.unplaced):
            at = pc.index_in(strings, self.unplaced).fill_null(-1).to_numpy().astype(np.int64)
            slots = np.where(at >= 0, at + self.bases[-1], slots)
        return slots


def places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(hashes + np.uint64(level * STEP % (1 << 64))) % np.uint64(size)).astype(np.int64)
