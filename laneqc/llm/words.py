"""Words and word hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D.  In UTF-8 these separators never occur inside a longer character, so the
split works on the bytes of a column without decoding them.  Texts are taken
in slices of about ``SLICE_BYTES``, which bounds the memory a task needs; a
single longer text is a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: White space and the ASCII punctuation that may stand around a word.
IS_BREAK = IS_SPACE.copy()
IS_BREAK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x9E3779B97F4A7C15 | 3
INVERSE = pow(BASE, -1, 1 << 64)


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if n > len(_powers[0]):
        for i, factor in enumerate((BASE, INVERSE)):
            table = np.full((n // (1 << 18) + 1) << 18, factor, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, out=table)
    return _powers


def span_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[first:last]`` for every pair; equal spans hash alike anywhere."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))


@dataclass
class Words:
    """The words of some consecutive rows."""

    row: int  #: number of the first row in its column
    data: np.ndarray  #: bytes of the texts
    offsets: np.ndarray  #: text i is data[offsets[i]:offsets[i + 1]]
    first: np.ndarray  #: where each word begins in data
    last: np.ndarray  #: where it ends
    bounds: np.ndarray  #: the words of text i are those from bounds[i] to bounds[i + 1]

    @property
    def rows(self) -> slice:
        return slice(self.row, self.row + len(self.offsets) - 1)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def doc(self) -> np.ndarray:
        """For each word, the number of its text within this slice."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        values = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
        return span_hashes(values[self.data], self.first, self.last)

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words inside a text, and the number of each run's first word."""
        at = np.arange(max(len(hashes) - n + 1, 0))
        doc = self.doc()
        at = at[doc[at] == doc[at + n - 1]]
        return span_hashes(hashes, at, at + n), at


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of consecutive rows; a null text is an empty one."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + slice_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, data[ends[row] : ends[end]], ends[row : end + 1] - ends[row]
        row = end


def split_words(column: pa.Array, slice_bytes: int = SLICE_BYTES, breaks: np.ndarray = IS_SPACE) -> Iterator[Words]:
    """The words of every text of a column, slice by slice; ``breaks`` says which bytes part words."""
    for row, data, offsets in text_slices(column, slice_bytes):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~breaks[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        yield Words(row, data, offsets, first, last, np.searchsorted(first, offsets))
