"""Elias-Fano coding of monotone integer sequences, with vectorised access and search.

A value's low bytes are stored as they are; its high part is the distance to the
previous high part, in unary, in one bit vector. Everything works on arrays
that may be memory-mapped.
"""

from __future__ import annotations

import numpy as np

_COUNT = np.array([bin(b).count("1") for b in range(256)], np.uint8)
# place of the k-th one in each byte
_PLACE = np.zeros((256, 8), np.uint8)
for _b in range(256):
    _ones = [i for i in range(8) if _b >> i & 1]
    _PLACE[_b, : len(_ones)] = _ones


class EliasFano:
    """A non-decreasing sequence of numbers below 2**62."""

    def __init__(self, size: int, low_bytes: int, low: np.ndarray, high: np.ndarray):
        self.size, self.low_bytes = size, low_bytes
        self.low = low.reshape(size, low_bytes)
        self.high = high.reshape(-1, 8)
        ones = np.concatenate([[0], np.cumsum(_COUNT[self.high].sum(1, dtype=np.int64))])
        self.ones, self.zeros = ones, 64 * np.arange(len(ones)) - ones

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
        """(low_bytes, low, high) of the sequence."""
        values = np.asarray(values, np.int64)
        size, top = len(values), int(values[-1]) if len(values) else 0
        low_bytes = max(0, -(-int(np.log2(max(1, top / max(1, size)))) // 8))
        low = values.astype("<u8")[:, None].view(np.uint8)[:, :low_bytes]
        high = values >> 8 * low_bytes
        bits = np.zeros(-(-(size + int(high[-1] if size else 0) + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(size)] = 1
        return low_bytes, low.tobytes(), np.packbits(bits, bitorder="little").tobytes()

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Position of the k-th one (or zero) bit, from 0."""
        before = self.ones if ones else self.zeros
        word = np.searchsorted(before, k, "right") - 1
        left = k - before[word]
        data = self.high[word] if ones else ~self.high[word]
        sums = np.cumsum(_COUNT[data], axis=1, dtype=np.uint8)
        byte = (sums <= left[:, None]).sum(1)
        row = np.arange(len(k))
        left = left - np.where(byte > 0, sums[row, byte - 1], 0)
        return 64 * word + 8 * byte + _PLACE[data[row, byte], left]

    def _low(self, i: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i), np.int64)
        for b in range(self.low_bytes):
            out |= self.low[i, b].astype(np.int64) << 8 * b
        return out

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at places ``i``."""
        return (self._select(i, True) - i) << 8 * self.low_bytes | self._low(i)

    def find(self, x: np.ndarray) -> np.ndarray:
        """Place of the first value equal to each ``x``, or -1."""
        high, low = x >> 8 * self.low_bytes, x & (1 << 8 * self.low_bytes) - 1
        known = high < self.zeros[-1]
        safe = np.where(known, high, 0)
        stop = self._select(safe, False) - safe
        start = np.where(safe > 0, self._select(np.maximum(safe - 1, 0), False) - safe + 1, 0)
        end = stop.copy()
        while (active := np.flatnonzero(start < stop)).size:
            middle = (start[active] + stop[active]) // 2
            less = self._low(middle) < low[active]
            start[active] = np.where(less, middle + 1, start[active])
            stop[active] = np.where(less, stop[active], middle)
        place = np.minimum(start, max(0, self.size - 1))
        return np.where(known & (start < end) & (self._low(place) == low), start, -1) if self.size else np.full(len(x), -1)
