"""Hashes of words and word sequences, computed with numpy over the bytes of an Arrow column.

The words of many texts are found and hashed at once: every byte adds a random number times a power
of an odd base to a running sum, so the hash of any stretch is a difference of two sums, shifted
back by the inverse power.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20   # texts taken at once; a longer text is taken alone, whole
BASE = 0x9E3779B97F4A7C15 | 3
INVERSE = pow(BASE, -1, 1 << 64)

BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32      # A-Z only


class Words(NamedTuple):
    """Words of the texts from row ``first`` on: ``bounds`` has the range of each text's words."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    last_bytes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any of them can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of the texts in them) for stretches of rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words_in(column: pa.Array) -> Iterator[Words]:
    """Hash every stretch of bytes other than ASCII white space, with A-Z lower-cased."""
    powers = inverses = np.ones(1, np.uint64)
    for first, data, offsets in text_chunks(column):
        if len(data) >= len(powers):
            powers, inverses = (powers_of(x, max(len(data), CHUNK_BYTES) + 1) for x in (BASE, INVERSE))
        data = LOWER[data]
        inside = np.concatenate([[False], ~IS_SPACE[data], [False]])
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        border = offsets[(offsets > 0) & (offsets < len(data))]
        begins[border] = inside[border + 1]
        ends[border - 1] = inside[border]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers[:len(data)])])
        hashes = mixed((sums[stops] - sums[starts]) * inverses[starts])
        yield Words(first, np.searchsorted(starts, offsets), hashes,
                    data[stops - 1].astype(np.uint16) << np.uint16(8) | data[np.maximum(stops - 2, starts)])


def powers_of(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(n - 1, base, np.uint64))])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words; a shorter text is one run of all its words."""
    counts = np.diff(words.bounds)
    n = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(text)) + np.repeat(words.bounds[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
    end = words.bounds[1:][text]
    total = np.zeros(len(text), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        total = total * np.uint64(BASE) + np.where(at + k < end, padded[at + k], np.uint64(k + 1))
    return text, mixed(total)
