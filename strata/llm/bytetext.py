"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is one array of bytes with offsets.  ``sum(value[byte] * ODD**i)``
over a prefix, modulo 2**64, gives the hash of any range of bytes by one
subtraction, so words and fixed-length strings are hashed without a loop per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; the arrays of a step take a few times eight bytes for each.
BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``ODD**i`` and its inverse for ``i <= n``."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n, BLOCK) + 1
        found = []
        for base in (_ODD, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            found.append(np.cumprod(steps))
        _powers[:] = found
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def byte_values(fold_case: bool = False) -> np.ndarray:
    """A fixed random 64-bit value for each byte; with ``fold_case`` A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def pack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, end to end, and where each text begins (and the last ends)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        _, offsets = pack(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


class Words:
    """The words of packed texts: runs of bytes marked in ``inside``, which never cross texts.

    ``starts, ends`` are byte positions, ``hashes`` 64-bit hashes of the bytes, and
    ``first[i]:first[i + 1]`` are the words of text ``i``.  With ``joints``, a pair
    of byte sets, words also end between a byte of one set and a byte of the other.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        inside: np.ndarray,
        values: np.ndarray,
        joints: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        mask = inside[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        if joints:
            a, b = joints[0][data], joints[1][data]
            edge[1:-1] |= (a[:-1] & b[1:]) | (b[:-1] & a[1:])
        begin, end = mask.copy(), mask.copy()
        begin[1:] &= ~mask[:-1] | edge[1:-1]
        end[:-1] &= ~mask[1:] | edge[1:-1]
        self.starts = np.flatnonzero(begin)
        self.ends = np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = np.empty(len(self.starts), np.uint64)
        done = 0
        while done < len(self.starts):
            at = self.starts[done]
            upto = max(done + 1, int(np.searchsorted(self.ends, at + BLOCK, "right")))
            sums = prefix_sums(data[at : self.ends[upto - 1]], values)
            self.hashes[done:upto] = range_hashes(sums, self.starts[done:upto] - at, self.ends[done:upto] - at)
            done = upto


def prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hashes`` takes the hash of any range of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def byte_set(pattern_bytes: bytes, negate: bool = False) -> np.ndarray:
    """A table of 256 flags, true for the given bytes (or for all others)."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return ~table if negate else table


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open ranges, as separate ranges in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((first, end))
    return out
