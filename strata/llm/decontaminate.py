"""Benchmark passages in training texts, found with a suffix automaton.

The benchmark's items, as sequences of normalised words, become one generalised
suffix automaton.  Streaming the words of a document through it gives, at every
word, the longest item passage that ends there; wherever that reaches the window
length, the window's words are hit.

A benchmark is far smaller than a corpus but has no fixed size.  It is read in
blocks of at most ``BLOCK_WORDS`` words (or one longer item), each small enough to
send to all tasks.  The texts are read once for each block; only hits are kept in between.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.bytetext import Words, byte_set, byte_values, merged, pack, slices
from strata.llm.tables import cut, texts, unused

WINDOW = 10
BLOCK_WORDS = 200_000
#: Bytes of words: 0-9, A-Z, a-z and all of non-ASCII characters; upper case counts as lower case.
INSIDE = byte_set(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
VALUES = byte_values(fold_case=True)


def packed_words(column: pa.Array) -> Words:
    data, offsets = pack(column)
    return Words(data, offsets, INSIDE, VALUES)


class PassageIndex:
    """A generalised suffix automaton over the words of benchmark items."""

    def __init__(self, names: list[str], items: pa.Array, window: int = WINDOW):
        words = packed_words(items)
        self.names, self.window = names, window
        self.vocabulary, ids = np.unique(words.hashes, return_inverse=True)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [ids[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        #: The items with a window that ends in a state, and the sizes of these windows
        self.items: list[dict[int, set[int]]] = [{} for _ in self.next]
        for item, sequence in enumerate(sequences):
            size = min(window, len(sequence))
            state = length = 0
            for word in sequence:
                state, length = self.step(state, length, word)
                if length >= size:
                    self.items[self._suffix(state, size)].setdefault(size, set()).add(item)
        self.shortest = min((min(window, len(s)) for s in sequences if s), default=0)
        #: The nearest state up the links, itself included, in which windows end
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if self.items[state] else self.nearest[self.link[state]]

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to from ``state``, with only the passages that extend it."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of what leads to ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The state and length of the longest passage that ends with ``word``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def matches(self, ids: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """``(first, end, items)`` of every window among ``ids``, by its end."""
        state = length = 0
        for at, word in enumerate(ids):
            state, length = self.step(state, length, word)
            ending = self.nearest[state] if length >= self.shortest else -1
            while ending > 0:
                for size, items in self.items[ending].items():
                    if size <= length:
                        yield at + 1 - size, at + 1, items
                ending = self.nearest[self.link[ending]]

    def search(self, column: pa.Array) -> tuple[Words, list[list[tuple[int, int]]], list[list[str]]]:
        """Of each text, the ranges of words that windows cover and the items these come from.

        Only stretches of words that all occur in the benchmark, at least as long
        as its shortest window, are streamed; nothing else can match.
        """
        words = packed_words(column)
        ranges: list[list[tuple[int, int]]] = [[] for _ in range(len(column))]
        found: list[set[int]] = [set() for _ in range(len(column))]
        if self.shortest and len(words.hashes):
            ids = np.searchsorted(self.vocabulary, words.hashes)
            ids[ids == len(self.vocabulary)] = 0
            known = self.vocabulary[ids] == words.hashes
            begin, end = known.copy(), known.copy()
            edge = np.zeros(len(known) + 1, bool)
            edge[words.first] = True
            begin[1:] &= ~known[:-1] | edge[1:-1]
            end[:-1] &= ~known[1:] | edge[1:-1]
            begins, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
            enough = ends - begins >= self.shortest
            begins, ends = begins[enough], ends[enough]
            owners = np.searchsorted(words.first, begins, "right") - 1
            for first, stop, text in zip(begins.tolist(), ends.tolist(), owners.tolist(), strict=True):
                offset = first - int(words.first[text])
                for a, b, items in self.matches(ids[first:stop].tolist()):
                    ranges[text].append((offset + a, offset + b))
                    found[text] |= items
        return words, [merged(r) for r in ranges], [[self.names[i] for i in items] for items in found]


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[tuple[list[str], pa.Array]]:
    """The items of a benchmark in blocks of at most ``size`` words; the driver holds one at a time."""
    names: list[str] = []
    items: list[str] = []
    words = 0
    rows = texts(benchmark, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("string"))
    for row in rows.toLocalIterator():
        count = len(packed_words(pa.array([row.text])).hashes)
        if items and words + count > size:
            yield names, pa.array(items)
            names, items, words = [], [], 0
        names.append(row.doc_id)
        items.append(row.text)
        words += count
    yield names, pa.array(items, pa.string())


_INDEXES: dict[str, PassageIndex] = {}
HIT = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("start_byte", pa.int64()), ("end_byte", pa.int64())])
HITS = "array<struct<first: bigint, end: bigint, start_byte: bigint, end_byte: bigint>>"


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with the benchmark passages of each row: all columns plus ``n_words, hits, items``.

    A window is ``window`` consecutive words of an item, or all words of a shorter
    one.  ``hits`` are the separate ranges of words that occurring windows cover,
    with their bytes; ``items`` the ids, as text, of the items they come from,
    sorted.  Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    in lower case.

    No row is shuffled, unless the benchmark takes several blocks: then the rows meet
    the hits of earlier blocks once.  NULL texts have no words; items without words match
    nothing, and an item without an id counts towards ``hits`` only.  ``keep``
    limits which columns of ``docs`` are returned.
    """
    n_words, hits, items, digest = (unused(c, docs) for c in ("n_words", "hits", "items", "digest"))
    blocks = benchmark_blocks(benchmark, item_id_col, item_text_col, block_words)
    block, following = next(blocks), next(blocks, None)
    keyed = docs.withColumn(digest, F.md5(F.col(text_col)))
    nothing = F.array().cast(HITS), F.array().cast("array<string>")
    rows = docs.withColumns({hits: nothing[0], items: nothing[1]})
    earlier: list[DataFrame] = []
    while following is not None:
        # Hits depend on the text alone, so they are kept by its hash, and only where there are any
        found = _search(keyed.withColumns({hits: nothing[0], items: nothing[1]}), text_col, [digest], (n_words, hits, items), block, window)
        earlier.append(cut(found.where(F.size(hits) > 0).groupBy(digest).agg(F.first(hits).alias(hits), F.first(items).alias(items))))
        block, following = following, next(blocks, None)
    if earlier:
        known = reduce(DataFrame.unionByName, earlier).groupBy(digest).agg(
            F.flatten(F.collect_list(hits)).alias(hits), F.flatten(F.collect_list(items)).alias(items)
        )
        rows = keyed.join(known, digest, "left").withColumns(
            {hits: F.coalesce(hits, nothing[0]), items: F.coalesce(items, nothing[1])}
        )
    return _search(rows, text_col, docs.columns if keep is None else keep, (n_words, hits, items), block, window)


def _search(
    rows: DataFrame, text_col: str, keep: Sequence[str], names: tuple[str, str, str], block: tuple[list[str], pa.Array], window: int
) -> DataFrame:
    """The columns ``keep`` of ``rows`` and, under ``names``, the number of words, and the hits and items with those of one block added."""
    n_words, hits_name, items_name = names
    returned, key = [*keep, *names], uuid.uuid4().hex
    read = dict.fromkeys([*keep, text_col, hits_name, items_name])
    sent = rows.sparkSession.sparkContext.broadcast(block)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _INDEXES:
            _INDEXES.clear()
            _INDEXES[key] = PassageIndex(*sent.value, window)
        for batch in slices(batches, text_col):
            words, ranges, found = _INDEXES[key].search(batch.column(text_col))
            _, offsets = pack(batch.column(text_col))
            earlier = batch.column(hits_name).to_pylist()
            hits, items = [], []
            for i, own in enumerate(ranges):
                own = merged(own + [(h["first"], h["end"]) for h in earlier[i]]) if earlier[i] else own
                at = words.first[i]
                hits.append([(a, b, words.starts[at + a] - offsets[i], words.ends[at + b - 1] - offsets[i]) for a, b in own])
                known = batch.column(items_name)[i].as_py()
                items.append(sorted({*known, *(x for x in found[i] if x is not None)}))
            new = {
                n_words: pa.array(np.diff(words.first)),
                hits_name: pa.array(hits, pa.list_(HIT)),
                items_name: pa.array(items, pa.list_(pa.string())),
            }
            yield pa.record_batch([new[c] if c in new else batch.column(c) for c in returned], returned)

    shape = rows.withColumn(n_words, F.lit(0).cast("long")).select(*[F.col(f"`{c}`") for c in returned]).schema
    return rows.select(*[F.col(f"`{c}`") for c in read]).mapInArrow(scan, shape)


def hit_words(hits: Column) -> Column:
    """How many words the ranges of ``hits`` cover."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["first"])


def remove_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    max_coverage: float = 0.5,
    window: int = WINDOW,
    text_col: str = "text",
    **names: str,
) -> DataFrame:
    """``docs`` without benchmark passages; the columns stay as they are.

    Covered words are cut out of the text (a space takes their place).  A document
    of which more than ``max_coverage`` of the words is covered goes as a whole.
    Untouched documents keep their text byte by byte.
    """
    found = benchmark_hits(docs, benchmark, window, text_col=text_col, **names)
    n_words, hits, _ = found.columns[len(docs.columns) :]
    raw = F.encode(F.col(text_col), "UTF-8")
    gaps = F.transform(
        F.sequence(F.lit(0), F.size(hits)),
        lambda i: F.struct(
            F.coalesce(F.get(F.col(hits), i - F.lit(1))["end_byte"], F.lit(0)).alias("a"),
            F.coalesce(F.get(F.col(hits), i)["start_byte"], F.octet_length(F.col(text_col)).cast("long")).alias("b"),
        ),
    )
    kept = F.transform(gaps, lambda g: F.substring(raw, g["a"].cast("int") + 1, (g["b"] - g["a"]).cast("int")).cast("string"))
    return (
        found.where(hit_words(F.col(hits)) <= F.col(n_words) * max_coverage)
        .withColumn(text_col, F.when(F.size(hits) > 0, F.array_join(kept, " ")).otherwise(F.col(text_col)))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
