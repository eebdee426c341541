"""Terms (runs of letters, or of letters and digits) of many texts at once, told apart exactly.

Terms are found and hashed over the bytes of an Arrow column.  Equal hashes are never trusted: the
bytes behind them are compared, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from floodready.llm.text_hashes import BASE, BYTE_CODES, CHUNK_BYTES, INVERSE, LOWER, mixed, powers_of, text_chunks

LETTERS = np.zeros(256, bool)           # ASCII letters and every byte of other characters
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[0x30:0x3A] = True


class Stretches(NamedTuple):
    """Stretches of bytes ``data[starts:stops]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def take(self, at: np.ndarray) -> Stretches:
        return Stretches(self.data, self.starts[at], self.stops[at])

    def hashes(self) -> np.ndarray:
        """A hash of the bytes of each stretch, the same wherever it lies."""
        n = len(self.data) + 1
        powers, inverses = chunk_powers() if n <= CHUNK_BYTES + 1 else (powers_of(BASE, n), powers_of(INVERSE, n))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[self.data] * powers[:n - 1])])
        return mixed((sums[self.stops] - sums[self.starts]) * inverses[self.starts])

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all stretches one after another, and where each begins (and the last ends)."""
        lengths = self.stops - self.starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        return self.data[np.arange(offsets[-1]) + np.repeat(self.starts - offsets[:-1], lengths)], offsets

    def strings(self) -> pa.Array:
        data, offsets = self.joined()
        return pa.Array.from_buffers(pa.large_string(), len(self.starts),
                                     [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first stretch of each distinct content, its hash, and the number of each stretch's content."""
        hashes = self.hashes()
        _, first, ids = np.unique(hashes, return_index=True, return_inverse=True)
        same = self.take(first[ids])
        if (np.array_equal(self.stops - self.starts, same.stops - same.starts)
                and np.array_equal(self.joined()[0], same.joined()[0])):
            return first, hashes[first], ids
        contents = np.array(self.strings().to_pylist(), object)  # two contents with one hash
        _, first, ids = np.unique(contents, return_index=True, return_inverse=True)
        return first, hashes[first], ids


@cache
def chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    return powers_of(BASE, CHUNK_BYTES + 1), powers_of(INVERSE, CHUNK_BYTES + 1)


def stretches_of(strings: pa.Array) -> Stretches:
    """The strings of an Arrow column without nulls."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Stretches(data[offsets[0]:offsets[-1]], offsets[:-1] - offsets[0], offsets[1:] - offsets[0])


def terms_in(column: pa.Array, part_of_term: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, Stretches]]:
    """(first row, rows, text of each term, terms) for stretches of rows; A-Z are lower-cased, null is empty.

    ``part_of_term`` tells of each byte value whether it belongs to terms.
    """
    for first, data, offsets in text_chunks(column):
        inside = part_of_term[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        border = offsets[(offsets > 0) & (offsets < len(data))]  # a term ends with its text
        begins[border] = inside[border]
        ends[border - 1] = inside[border - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        text = np.searchsorted(offsets, starts, "right") - 1
        yield first, len(offsets) - 1, text, Stretches(LOWER[data], starts, stops)
