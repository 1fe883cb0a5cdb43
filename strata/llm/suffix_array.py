"""Maximal repeats of a set of byte strings, from an enhanced suffix array.

The array is built by prefix doubling with numpy sorts, which also keeps the ranks
that give the longest common prefix of neighbours.  A stack scan then walks the tree
of common-prefix intervals.  An interval whose suffixes are preceded by different
bytes is a maximal repeat: it can be extended neither to the right nor to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes in the first sort: each takes nine bits of a key, zero standing for the string's end.
FIRST = 7


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return ranks


def sorted_suffixes(data: np.ndarray, left: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of at least ``shortest`` bytes in order, and the common prefix of each with the one before.

    ``left[i]`` is the number of bytes from ``i`` to the end of its string.
    """
    n, longest = len(data), int(left.max(initial=0))
    symbols = np.concatenate([data.astype(np.int64) + 1, np.zeros(FIRST, np.int64)])
    keys = np.zeros(n, np.int64)
    for j in range(FIRST):
        keys = (keys << 9) | np.where(left > j, symbols[j : j + n], 0)
    levels, length = [_ranks(keys)], FIRST
    while length < longest:
        last = levels[-1].astype(np.int64) + 1
        following = np.zeros(n, np.int64)
        if length < n:
            following[:-length] = np.where(left[:-length] > length, last[length:], 0)
        levels.append(_ranks((last << 32) | following))
        length *= 2
    suffixes = np.flatnonzero(left >= shortest)
    suffixes = suffixes[np.argsort(levels[-1][suffixes], kind="stable")]
    common = np.zeros(len(suffixes), np.int64)
    if len(suffixes) > 1:
        a, b = suffixes[:-1], suffixes[1:]
        most = np.minimum(left[a], left[b])
        prefix = np.zeros(len(a), np.int64)
        for level in reversed(levels):
            at_a, at_b = np.minimum(a + prefix, n - 1), np.minimum(b + prefix, n - 1)
            prefix += np.where((prefix < most) & (level[at_a] == level[at_b]), length, 0)
            length //= 2
        going = np.ones(len(a), bool)
        for _ in range(FIRST - 1):  # the rest is shorter than the first sort's strings
            going &= (prefix < most) & (data[np.minimum(a + prefix, n - 1)] == data[np.minimum(b + prefix, n - 1)])
            prefix += going
        common[1:] = np.minimum(prefix, most)
    return suffixes, common


def maximal_repeats(data: np.ndarray, starts: np.ndarray, shortest: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(length, positions)`` of the maximal repeats of at least ``shortest`` bytes.

    ``starts`` are where the strings begin in ``data``; what precedes them is unknown
    and counts as different.  Each position comes with the longest of its repeats; it
    also is an occurrence of the shorter ones around that.
    """
    ends = np.append(starts[1:], len(data))
    left = np.repeat(ends, ends - starts) - np.arange(len(data))
    suffixes, common = sorted_suffixes(data, left, shortest)
    before = np.concatenate([[0], data[:-1].astype(np.int16) + 1])[: len(data)]
    before[starts] = -1
    before = before[suffixes]
    # Suffixes between two common prefixes below the limit hang together
    edges = np.append(np.flatnonzero(common < shortest), len(suffixes)) if len(suffixes) else np.zeros(1, np.int64)
    firsts, sizes = edges[:-1], np.diff(edges)
    if not len(firsts):
        return
    low, high = np.minimum.reduceat(before, firsts), np.maximum.reduceat(before, firsts)
    for first, size in zip(*(x[(sizes > 1) & ((low != high) | (low < 0))].tolist() for x in (firsts, sizes)), strict=True):
        yield from _intervals(suffixes[first : first + size], common[first : first + size].tolist(), before[first : first + size].tolist())


def _intervals(suffixes: np.ndarray, common: list[int], before: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """The stack scan: open intervals as ``[length, byte before or -1 if it differs, suffixes not yet given out]``."""
    stack: list[list] = []
    for i, byte in enumerate(before):
        length = common[i + 1] if i + 1 < len(common) else 0
        node = [0, byte, [i]]
        while stack and stack[-1][0] >= length:
            top = stack[-1]
            if top[1] != node[1]:
                top[1] = -1
            top[2] += node[2]
            if top[0] == length:
                break
            stack.pop()
            if top[1] < 0 and top[2]:
                yield top[0], suffixes[top[2]]
                top[2] = []
            node = top
        else:
            if length:
                stack.append([length, node[1], node[2]])
