"""Vectorised words, hashes and n-grams of whole Arrow text columns.

A word is a longest run of bytes other than space and the five ASCII control
characters from tab to carriage return; only ``A``-``Z`` are lower-cased. All
work is done on the UTF-8 bytes of a column at once, so a task needs no Python
object per word and no per-row loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_BYTES = LOWER.tobytes()

PIECE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of an odd base modulo 2^64, kept for later calls."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def pieces(batch: pa.RecordBatch, text: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` holding about ``limit`` bytes of text each, one row at least."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    piece = np.cumsum(size) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each row starts and the last ends; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass(frozen=True)
class Words:
    """Words of a text column in order: row ``i`` has words ``first[i]`` to ``first[i + 1] - 1``."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each lower-cased word, equal wherever the word stands."""
        return self.span_hashes(self.start, self.end)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The same hash for any byte spans."""
        inverse = powers(pow(BASE, -1, 1 << 64), len(self.raw) + 1)
        return mix((self.sums[end] - self.sums[start]) * inverse[start])


def words(column: pa.Array, space: np.ndarray = SPACE) -> Words:
    """Find and hash the words of a column; ``space`` marks the bytes that separate words."""
    raw, at = text_bytes(column)
    n = len(raw)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~space[raw]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = at[(at > 0) & (at < n)]
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start = np.flatnonzero(begins)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[LOWER[raw]] * powers(BASE, n + 1)[:n], out=sums[1:])
    return Words(raw, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at), sums)


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each row's stretch; rows without values give 0."""
    out = np.zeros(len(first) - 1, np.result_type(values, np.int64))
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full], dtype=out.dtype)
    return out
