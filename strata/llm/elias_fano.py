"""Elias-Fano coding of rising numbers, here the ends of documents in an array of token ids.

``n`` numbers up to ``u`` take about ``2 + log2(u / n)`` bits each.  The low bits of
each are stored as they are; the high bits as a bit vector in which the ``i``-th set
bit stands at ``high + i``.  Counts of set bits per 512-bit stretch let ``select``
find any number without decoding the others.
"""

from __future__ import annotations

import numpy as np

STRETCH = 512
_HEADER = 3  # numbers, low bits of each, bytes of the high part


def encode(values: np.ndarray) -> bytes:
    """The code of non-negative ``values`` that never fall."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    low_bits = max(0, int(np.log2(max(1, int(values[-1]) // n)))) if n else 0
    shift = np.uint64(low_bits)
    high = (values >> shift).astype(np.int64) + np.arange(n)
    bits = np.zeros(int(high[-1]) + 1 if n else 0, np.uint8)
    bits[high] = 1
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    packed = np.packbits(bits, bitorder="little").tobytes()
    head = np.array([n, low_bits, len(packed)], "<i8").tobytes()
    return head + packed + np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()


class EliasFano:
    """Reads a code made by ``encode``: any single number, or all of them."""

    def __init__(self, code: bytes):
        self.n, self.low_bits, size = (int(x) for x in np.frombuffer(code, "<i8", _HEADER))
        self.high = np.frombuffer(code, np.uint8, size, _HEADER * 8)
        self.low = np.frombuffer(code, np.uint8, -1, _HEADER * 8 + size)
        padded = np.zeros(-(-size * 8 // STRETCH) * STRETCH // 8, np.uint8)
        padded[:size] = self.high
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(padded.reshape(-1, STRETCH // 8)).sum(1, dtype=np.int64))])

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The ``i``-th number."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        stretch = int(np.searchsorted(self.before, i, "right")) - 1
        begin = stretch * STRETCH // 8
        bits = np.unpackbits(self.high[begin : begin + STRETCH // 8], bitorder="little")
        at = stretch * STRETCH + int(np.flatnonzero(bits)[i - self.before[stretch]])
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : -(-(first + self.low_bits) // 8)], bitorder="little")
        low = bits[first % 8 : first % 8 + self.low_bits].astype(np.int64)
        return ((at - i) << self.low_bits) + int((low << np.arange(self.low_bits)).sum())

    def all(self) -> np.ndarray:
        """Every number, in order."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.low, bitorder="little")[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(1) if self.low_bits else 0
        return (high << self.low_bits) + low
