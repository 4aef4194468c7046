"""Vectorised hashes of words, lines and word shingles over Arrow string columns.

A piece of text gets the hash sum(byte[i] * P**(i - start)) modulo 2**64,
mixed afterwards. All pieces of a batch come from one running sum, so no
Python code runs per word. Hashes depend on nothing but the bytes: every
executor, retry and run gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Text bytes hashed at a time; a longer document is hashed alone.
CHUNK_BYTES = 1 << 20

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[0x0A] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``P**i`` and ``P**-i`` for i below at least ``n``."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)

        def run(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        made = run(_BASE), run(_INVERSE)
        if size > 8 * CHUNK_BYTES:
            return made
        _powers = made
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hash(values: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of ``values[first:stop]`` for each pair; equal content gives equal hashes anywhere."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[stop] - total[first]) * down[first] + (stop - first).astype(np.uint64))


@dataclass
class Chunk:
    """Some documents of a batch as one byte array."""

    first_row: int
    offsets: np.ndarray
    data: np.ndarray

    def pieces(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every run without separators, in order."""
        solid = ~separators[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.empty(len(self.data), bool)
        before[:1] = False
        before[1:] = solid[:-1]
        starts = np.flatnonzero(solid & (~before | edge[:-1]))
        after = np.empty(len(self.data), bool)
        after[-1:] = False
        after[:-1] = solid[1:]
        return starts, np.flatnonzero(solid & (~after | edge[1:])) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
        """Hash of each piece; ``lower`` folds A-Z first."""
        return range_hash((_LOWER if lower else _SAME)[self.data].astype(np.uint64) + np.uint64(1), starts, ends)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the lower-cased words, and for each document where its words begin (and the end)."""
        starts, ends = self.pieces(ASCII_SPACE)
        return self.hashes(starts, ends, lower=True), np.searchsorted(starts, self.offsets)


def chunks(texts: pa.Array) -> Iterator[Chunk]:
    """Cut a string column into byte arrays of bounded size; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        own = offsets[row : stop + 1]
        yield Chunk(row, own - own[0], data[own[0] : own[-1]])
        row = stop


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within documents, and each document's bounds among them.

    A document with fewer words (but at least one) has its whole sequence as its only shingle.
    """
    counts = np.diff(bounds)
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(own)])
    first = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], own)
    stop = np.minimum(first + size, np.repeat(bounds[1:], own))
    return range_hash(words, first, stop), out_bounds
