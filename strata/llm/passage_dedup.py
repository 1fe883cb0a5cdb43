"""Passages that occur more than once anywhere in a corpus, byte by byte.

A suffix array of a whole corpus fits no machine, but strings that repeat can be
brought together first.  Every string of ``window`` bytes is assigned to its anchor,
the piece of ``ANCHOR`` bytes inside it with the smallest hash.  Equal strings have
equal anchors, so only stretches of text whose anchor occurs again can hold a repeat,
and stretches with different anchors never need to meet.  The stretches of one anchor
go to one task, which builds their enhanced suffix array and gives out the maximal
repeats with all their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bytetext import byte_values, merged, pack, prefix_sums, range_hashes, slices
from strata.llm.suffix_array import maximal_repeats
from strata.llm.tables import cut, text_key, texts

WINDOW, ANCHOR = 400, 128
#: Anchors with more stretches than this are compared string by string instead of in one suffix array.
MOST_STRETCHES = 4096
#: Bytes of text in one suffix array, unless a single anchor has more.
ARRAY_BYTES = 1 << 20
#: Text hashed at a time; long texts are cut with an overlap.
PIECE = 1 << 21
_VALUES = byte_values()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    forward = np.minimum.accumulate(rows, 1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Runs of strings with one anchor, as rows ``text, first, end, hash, again``.

    The strings begin at ``first`` to ``end - 1``.  ``again`` is 1 if the anchor occurs
    more than once within the run, which then can hold repeats of itself.
    """
    found = []
    for begin in range(0, max(0, len(data) - window + 1), PIECE):
        piece = data[begin : begin + PIECE + window - 1]
        sums = prefix_sums(piece, _VALUES)
        at = np.arange(len(piece) - anchor + 1)
        hashes = range_hashes(sums, at, at + anchor)
        width = window - anchor + 1
        least = _sliding_minimum(hashes, width)
        position = np.arange(begin, begin + len(least))
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[begin : begin + len(least)]
        whole = position + window <= offsets[text + 1]
        new = whole.copy()
        new[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        stop = whole.copy()
        stop[:-1] &= ~whole[1:] | (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        first, last = np.flatnonzero(new), np.flatnonzero(stop)
        views = np.lib.stride_tricks.sliding_window_view(hashes, width)
        leftmost = first + (views[first] == least[first][:, None]).argmax(1)
        rightmost = last + width - 1 - (views[last] == least[last][:, None])[:, ::-1].argmax(1)
        found.append(
            np.stack([text[first], first + begin, last + begin + 1, least[first].view(np.int64), leftmost != rightmost], 1)
        )
    return np.concatenate(found) if found else np.zeros((0, 5), np.int64)


def _anchor_lists(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = stretches(*pack(batch.column("text")), window, anchor)
        times = found[:, 4] + 1
        ends = np.concatenate([[0], np.cumsum(np.bincount(found[:, 0], times, batch.num_rows).astype(np.int32))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.repeat(found[:, 3], times)))
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), lists], ["doc_id", "text_key", "anchors"])


def _stretches_of(batches: Iterator[pa.RecordBatch], window: int, anchor: int, column: str) -> Iterator[pa.RecordBatch]:
    """The text of the stretches whose anchor is in the list ``column`` of their document."""
    most = 2 * (window - anchor + 1)
    for batch in slices(batches, "text"):
        data, offsets = pack(batch.column("text"))
        found = stretches(data, offsets, window, anchor)
        edges = np.searchsorted(found[:, 0], np.arange(batch.num_rows + 1))
        wanted = np.zeros(len(found), bool)
        for i, anchors in enumerate(batch.column(column)):
            wanted[edges[i] : edges[i + 1]] = np.isin(found[edges[i] : edges[i + 1], 3], anchors.values.to_numpy())
        found = found[wanted]
        parts = -(-(found[:, 2] - found[:, 1]) // most)  # a run over repetitive text can be long
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        text, first, end, key, again = np.repeat(found, parts, 0).T
        first = first + number * most
        end = np.minimum(end, first + most)
        raw = data.tobytes()
        yield pa.record_batch(
            [
                batch.column("doc_id").take(pa.array(text)),
                batch.column("text_key").take(pa.array(text)),
                pa.array(first - offsets[text]),
                pa.array(key),
                pa.array(again == 1),
                pa.array([raw[a : b + window - 1] for a, b in zip(first.tolist(), end.tolist(), strict=True)], pa.binary()),
            ],
            ["doc_id", "text_key", "start", "anchor", "again", "stretch"],
        )


SPANS_DDL = "array<struct<start: bigint, end: bigint, repeat: bigint>>"


def _repeats_by_anchor(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The repeats in each stretch; rows arrive sorted by anchor, and whole anchors share a suffix array.

    Equal stretches stand in the array once, and are a repeat as a whole.  One that is the
    only stretch of its anchor, and holds the anchor once, has no other repeat: equal
    strings have equal anchors.  It needs no place in the array.
    """
    held: list[pa.RecordBatch] = []
    size = 0

    def search() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        places: dict[bytes, int] = {}
        which = np.array([places.setdefault(x, len(places)) for x in rows["stretch"].to_pylist()])
        anchor_of, again = np.zeros(len(places), np.int64), np.zeros(len(places), bool)
        anchor_of[which], again[which] = rows["anchor"].to_numpy(), rows["again"].to_numpy()
        _, group, n_distinct = np.unique(anchor_of, return_inverse=True, return_counts=True)
        alone = (n_distinct[group] == 1) & ~again
        order = np.argsort(alone, kind="stable")  # the others come first
        which = np.argsort(order)[which]
        distinct = list(places)
        distinct = [distinct[i] for i in order]
        data = np.frombuffer(b"".join(distinct), np.uint8)
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
        starts = np.cumsum(sizes) - sizes
        equal = np.flatnonzero(np.bincount(which) > 1)
        searched = int(len(alone) - alone.sum())
        repeats = list(maximal_repeats(data[: sizes[:searched].sum()], starts[:searched], window))
        begin = np.concatenate([starts[equal], *(positions for _, positions in repeats)])
        length = np.repeat([length for length, _ in repeats] or [0], [len(p) for _, p in repeats] or [0])
        owner = np.searchsorted(starts, begin, "right") - 1
        at = begin - starts[owner]
        spans = np.stack([owner, at, at + np.concatenate([sizes[equal], length])], 1)
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        first = np.searchsorted(spans[:, 0], np.arange(len(places) + 1))
        names = range_hashes(
            prefix_sums(data, _VALUES), starts[spans[:, 0]] + spans[:, 1], starts[spans[:, 0]] + spans[:, 2]
        ).view(np.int64)
        counts = np.diff(first)[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        taken = np.repeat(first[which] - ends[:-1], counts) + np.arange(ends[-1])
        offset = np.repeat(rows["start"].to_numpy(), counts)
        values = pa.StructArray.from_arrays(
            [pa.array(offset + spans[taken, 1]), pa.array(offset + spans[taken, 2]), pa.array(names[taken])],
            ["start", "end", "repeat"],
        )
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
        keys = [rows[c].chunk(0) for c in ("doc_id", "text_key")]
        return pa.record_batch([*keys, lists], ["doc_id", "text_key", "spans"])

    last = None
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        bytes_before = np.concatenate([[0], np.cumsum(_sizes(batch.column("stretch")))])
        edges = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        if last is not None and len(anchors) and anchors[0] != last:
            edges = np.concatenate([[0], edges])
        begin = 0
        for edge in edges.tolist():
            if size + bytes_before[edge] - bytes_before[begin] >= ARRAY_BYTES:
                held.append(batch.slice(begin, edge - begin))
                yield search()
                held, size, begin = [], 0, edge
        held.append(batch.slice(begin))
        size += int(bytes_before[-1] - bytes_before[begin])
        last = anchors[-1] if len(anchors) else last
    if sum(b.num_rows for b in held):
        yield search()


def _sizes(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).to_numpy(zero_copy_only=False)


def _window_hashes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """A row for each string of each stretch."""
    for batch in batches:
        for i in range(batch.num_rows):
            data = np.frombuffer(batch.column("stretch")[i].as_py(), np.uint8)
            at = np.arange(len(data) - window + 1)
            a = range_hashes(prefix_sums(data, _VALUES), at, at + window).view(np.int64)
            b = range_hashes(prefix_sums(data, _VALUES[::-1]), at, at + window).view(np.int64)
            same = [pa.array([batch.column(c)[i].as_py()] * len(at), batch.column(c).type) for c in ("anchor", "digest", "times")]
            yield pa.record_batch([*same, pa.array(at), pa.array(a), pa.array(b)], ["anchor", "digest", "times", "at", "a", "b"])


def _repeats_by_string(found: DataFrame, window: int) -> DataFrame:
    """The same for anchors with very many stretches: each string is counted by a 128-bit hash."""
    found = found.withColumn("digest", F.md5("stretch"))
    strings = (
        found.groupBy("anchor", "digest", "stretch")
        .agg(F.count("*").alias("times"))
        .mapInArrow(
            lambda batches: _window_hashes(batches, window),
            "anchor bigint, digest string, times bigint, at bigint, a bigint, b bigint",
        )
    )
    repeated = strings.groupBy("a", "b").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
    span = F.struct(F.col("at").alias("start"), (F.col("at") + window).alias("end"), F.col("a").alias("repeat"))
    spans = strings.join(repeated, ["a", "b"]).groupBy("anchor", "digest").agg(F.collect_list(span).alias("spans"))
    start = F.col("offset")
    return (
        found.select("doc_id", "text_key", F.col("start").alias("offset"), "anchor", "digest")
        .join(spans, ["anchor", "digest"])
        .select(
            "doc_id",
            "text_key",
            F.transform(
                "spans",
                lambda s: F.struct(
                    (s["start"] + start).alias("start"), (s["end"] + start).alias("end"), s["repeat"].alias("repeat")
                ),
            ).alias("spans"),
        )
    )


def repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    anchor: int = ANCHOR,
    most_stretches: int = MOST_STRETCHES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents that may hold repeats, the occurrences of all repeats in them, and the documents' keys.

    The first table has ``doc_id, text_key, text``.  The second has a row for each
    stretch with a repeat, ``doc_id, text_key, spans``: byte ranges and, as ``repeat``,
    a hash of their content, equal for all occurrences of a repeat.  Repeats longer
    than a stretch come in overlapping parts.  The third has ``id, key``.

    Only the lists of anchors are written down.  The texts move once: whatever reads the
    first two tables together finds them dealt out by their keys.
    """
    rows = texts(docs, id_col, text_col).withColumn("text_key", text_key())
    kind = rows.schema["doc_id"].dataType.simpleString()
    lists = cut(
        rows.mapInArrow(
            lambda batches: _anchor_lists(batches, window, anchor), f"doc_id {kind}, text_key bigint, anchors array<bigint>"
        )
    )
    anchors = lists.select("doc_id", "text_key", F.explode("anchors").alias("anchor"))
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    crowded = F.col("n") > most_stretches
    wanted = cut(
        anchors.join(repeated, "anchor")
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(
            F.collect_set(F.when(~crowded, F.col("anchor"))).alias("anchors"),
            F.collect_set(F.when(crowded, F.col("anchor"))).alias("crowded"),
        )
    )
    concerned = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).drop("id", "key")
    schema = f"doc_id {kind}, text_key bigint, start bigint, anchor bigint, again boolean, stretch binary"

    def found(column: str) -> DataFrame:
        return concerned.where(F.size(column) > 0).mapInArrow(
            lambda batches: _stretches_of(batches, window, anchor, column), schema
        )

    by_anchor = (
        found("anchors")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: _repeats_by_anchor(batches, window), f"doc_id {kind}, text_key bigint, spans {SPANS_DDL}")
        .where(F.size("spans") > 0)
    )
    occurrences = by_anchor.unionByName(_repeats_by_string(found("crowded"), window))
    return concerned.drop("anchors", "crowded"), occurrences, wanted.select("id", "key")


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
            raw, parts, at = text.encode(), [], 0
            own = merged([(s["start"], s["end"]) for r in ranges or () for s in r])
            for start, end in own:
                parts.append(raw[at:start])
                at = end
            spans.append([{"start": a, "end": b} for a, b in own])
            kept.append(b"".join([*parts, raw[at:]]))
        found = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.record_batch([batch.column("doc_id"), found, pa.array(kept, pa.binary())], ["doc_id", "spans", "kept"])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    anchor: int = ANCHOR,
    most_stretches: int = MOST_STRETCHES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Documents without the bytes that a repeated string of ``window`` bytes covers.

    The first table, ``doc_id, spans, kept``, has the documents that may hold repeats:
    the removed byte ranges and the remaining bytes (binary, as a range may end inside
    a character).  The second has their keys, ``id, key`` (see ``other_rows``); all
    other documents stay as they are, and their texts need not be moved.

    A string is repeated if it starts anywhere else in the corpus, the same document
    and overlapping places included; all occurrences go.  Hashes only choose what is
    compared; repeats are found on the bytes themselves, but for anchors that occur
    more than ``most_stretches`` times, whose strings are counted by a 128-bit hash so
    that no task has to hold them together.

    NULL, empty and shorter texts stay as they are.  Equal rows are copies of each
    other and lose what they share.
    """
    rows = texts(docs, id_col, text_col).withColumn("text_key", text_key())
    kind = rows.schema["doc_id"].dataType.simpleString()
    concerned, occurrences, keys = repeated_passages(rows, window, anchor, most_stretches)
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    places = F.transform("spans", lambda s: F.struct(s["start"], s["end"]))  # what is repeated there needn't move
    ranges = occurrences.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_list(places).alias("ranges")
    )
    changed = (
        concerned.join(ranges, same, "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(_without_spans, f"doc_id {kind}, spans array<struct<start: bigint, end: bigint>>, kept binary")
    )
    return changed, keys


def other_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows``, having ``doc_id`` and ``text_key``, whose keys are not in ``keys``."""
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return rows.join(keys, same, "left_anti")
