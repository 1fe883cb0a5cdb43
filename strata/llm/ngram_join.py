"""Documents joined on the Jaccard similarity of their word n-grams.

Documents with the same set of n-grams are one class and compared once.  MinHash
signatures cut into bands propose which classes to compare; the comparison then
uses the full sets, so every reported link is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.bytetext import Words, byte_set, byte_values, mix, pack, slices
from strata.llm.components import connected_components
from strata.llm.tables import cut, text_key, texts, unused

N, SIMILARITY, RECALL = 5, 0.8, 0.999
#: Classes compared with each other at a time.
BLOCK_ROWS = 256
_INSIDE, _VALUES = byte_set(b" \t\n\x0b\f\r", negate=True), byte_values(fold_case=True)
_ORDER = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def ngram_sets(column: pa.Array, n: int = N) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's word n-grams.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    A text of fewer than ``n`` words, but not none, has one n-gram: all of it.
    """
    data, offsets = pack(column)
    words = Words(data, offsets, _INSIDE, _VALUES)
    count = len(words.hashes)
    owner_end = np.repeat(words.first[1:], np.diff(words.first))
    grams = np.zeros(count, np.uint64)
    for j in range(min(n, count)):
        grams[: count - j] += np.where(
            np.arange(j, count) < owner_end[: count - j], words.hashes[j:] * _ORDER[j], np.uint64(0)
        )
    grams = mix(grams)
    return [np.unique(grams[a : max(a + 1, b - n + 1)]) if b > a else grams[:0] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most: int = 160) -> tuple[int, int]:
    """``(bands, rows)``: the longest bands for which two sets at ``similarity`` share one with chance ``recall``.

    Longer bands propose fewer pairs in vain; ``most`` bounds the signature.
    """
    best = 1, 1
    for rows in range(1, most + 1):
        chance = similarity**rows
        bands = 1 if chance >= recall else math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands * rows > most:
            break
        best = bands, rows
    return best


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the MinHash signature of a set."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    factors = (seeds[: bands * rows] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shifts = (seeds[bands * rows :] >> np.uint64(32)).astype(np.uint32)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 1024):
        part = values[at : at + 1024] * factors[:, None]
        part += shifts[:, None]
        np.minimum(least, part.min(1), out=least)
    sums = (mix(least.astype(np.uint64) + np.uint64(1)).reshape(bands, rows) * _ORDER[:rows]).sum(1, dtype=np.uint64)
    return mix(sums + np.arange(bands, dtype=np.uint64)).view(np.int64)


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """The matrix of which sets are at least ``similarity`` alike."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[which] > 1
    number = np.cumsum(counts > 1) - 1
    owner, column = owner[shared], number[which[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((m, m), np.float32)
    width = 2048
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        block = np.zeros((m, width), np.float32)
        block[owner[a:b], column[a:b] - at] = 1
        common += block @ block.T
    either = sizes[:, None] + sizes[None, :] - common
    alike = common >= similarity * either - 1e-6
    np.fill_diagonal(alike, False)
    return alike


def _signatures(rows: DataFrame, n: int, bands: int, band_rows: int) -> DataFrame:
    kind = rows.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = ngram_sets(batch.column("text"), n)
            keys = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            found = [band_hashes(s, bands, band_rows) if len(s) else None for s in sets]
            yield pa.record_batch(
                [*(batch.column(c) for c in ("doc_id", "text_key")), pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "set_key", "bands"],
            )

    return rows.mapInArrow(sign, f"doc_id {kind}, text_key bigint, set_key binary, bands array<bigint>")


def _compare(batches: Iterator[pa.RecordBatch], n: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Compares the classes of each block, which arrive together, and returns their links and local groups."""
    columns = ["node", "weight", "side", "text"]
    held: list[pa.RecordBatch] = []
    block = None

    def compare() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        rows = rows.take(np.unique(rows["node"].to_numpy(), return_index=True)[1])  # one row for repeated ones
        sets = ngram_sets(rows["text"], n)
        node, weight, side = (rows[c].to_numpy() for c in columns[:3])
        alike = linked(sets, similarity)
        if side.any():  # two blocks meet here; within each, the classes have met elsewhere
            alike &= side[:, None] != side[None, :]
        label = node.copy()
        while True:
            least = np.minimum(label, np.where(alike, label[None, :], np.iinfo(np.int64).max).min(1))
            if (least == label).all():
                break
            label = least
        some = alike.any(1)
        links, classes = alike @ weight, alike.sum(1)
        return pa.record_batch(
            [pa.array(x[some], pa.int64()) for x in (node, label, links, classes)], ["a", "b", "links", "classes"]
        )

    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("candidate", "low", "high")], 1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a == b:
                continue
            if held and block != tuple(keys[a]):
                yield compare()
                held.clear()
            block = tuple(keys[a])
            held.append(batch.slice(a, b - a).select(columns))
    if held:
        yield compare()


def join_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    n: int = N,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links, copy_id, n_similar_texts``.

    ``class_id`` is the smallest id that links of at least ``similarity`` lead to,
    over any number of steps.  ``copy_id`` is the smallest id with the same set of
    word ``n``-grams.  ``n_links`` counts the other documents at least that
    similar, copies included; ``n_similar_texts`` the linked sets.

    1. Documents with one set of n-grams fold into a row in a partial aggregate, however many there are.
    2. Sets sharing a band of their signature (``choose_bands``) become
       candidates, each tied to the smallest id of the band, never to all others.
    3. Candidates that hang together are compared on their full sets, in blocks of
       about ``block_rows``: a large group is many blocks, spread over tasks.  A text
       goes only to blocks with a band of its own, so chains of chance candidates stay
       cheap, however long.  Only counts and one tie per document leave a block, not pairs.

    Documents without words are alone and have no links.  Rows that
    repeat an id and text get equal results; those that repeat an id with another text
    get their own.  Ids must be integers; a missing one comes after all others.
    """
    return _classified(docs, similarity, n, recall, block_rows, id_col, text_col).select(
        "doc_id", F.col("leader.doc_id").alias("class_id"), "n_links", F.col("first.doc_id").alias("copy_id"), "n_similar_texts"
    )


def _classified(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    n: int = N,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, text_key, own, first, leader, n_links, n_similar_texts``: each row's place in the
    order of documents, and those of the first one with its n-grams and of the first one in its group.
    """
    bands, band_rows = choose_bands(similarity, recall)
    rows = texts(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("text_key", text_key())
    own = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    signed = cut(_signatures(rows, n, bands, band_rows))
    # Classes have numbers of their own, as an id can occur with several texts
    classes = cut(
        signed.where(F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min(own).alias("first"), F.count("*").alias("class_size"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    ties = banded.join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b"))
    candidates = connected_components(ties)
    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("n_blocks"))
    placed = (
        candidates.join(blocks, "component")
        .join(classes.select("node", "class_size", "first"), "node")
        .select(
            "node",
            "class_size",
            F.col("first.doc_id").alias("id"),
            F.col("first.text_key").alias("key"),
            "component",
            "n_blocks",
            F.pmod(F.xxhash64("node"), "n_blocks").cast("int").alias("own"),
        )
    )
    # In a group of several blocks, a set meets the blocks that share a band with it
    banded = (
        classes.select("node", "bands")
        .join(placed.where("n_blocks > 1").select("node", "own"), "node")
        .select("node", "own", F.explode("bands").alias("band"))
    )
    mates = banded.join(banded.groupBy("band").agg(F.collect_set("own").alias("blocks")), "band")
    others = mates.select("node", F.explode("blocks").alias("other")).groupBy("node").agg(F.collect_set("other").alias("others"))
    # One text stands for a class; rows that repeat its id and text are one
    meeting = (
        rows.join(placed.join(others, "node", "left"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
        .withColumn("other", F.explode(F.coalesce("others", F.array(F.lit(0)))))
        .select(
            F.col("component").alias("candidate"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            "node",
            F.col("class_size").alias("weight"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            "text",
        )
    )
    found = cut(
        meeting.repartition("candidate", "low", "high")
        .sortWithinPartitions("candidate", "low", "high", "node")
        .mapInArrow(lambda batches: _compare(batches, n, similarity), "a bigint, b bigint, links bigint, classes bigint")
    )
    groups = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"), F.sum("classes").alias("classes"))
    leaders = groups.join(classes.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("leader"))
    known = (
        classes.select("set_key", "node", "first", "class_size")
        .join(groups.join(leaders, "component"), "node", "left")
        .join(links, "node", "left")
    )
    return signed.select("doc_id", "text_key", "set_key", own.alias("own")).join(known, "set_key", "left").select(
        "doc_id",
        "text_key",
        "own",
        F.coalesce("first", "own").alias("first"),
        F.coalesce("leader", "first", "own").alias("leader"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("class_size") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("classes", F.lit(0)).alias("n_similar_texts"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: float) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id; all columns stay.

    A document is an id with a text: of rows that repeat both one stays, and an id's
    other texts stay or go by themselves.  Documents without an id come after all others.
    """
    names = [unused(name, docs) for name in ("id_or_zero", "id_missing", "key_of_text")]

    def keys(doc_id: Column, key: Column) -> list[Column]:
        """Never NULL, so that the join and the choice among equal rows share a shuffle."""
        return [c.alias(name) for c, name in zip((F.coalesce(doc_id, F.lit(0)), doc_id.isNull(), key), names, strict=True)]

    others = (
        _classified(docs, id_col=id_col, text_col=text_col, **settings)
        .where(~F.col("own").eqNullSafe(F.col("leader")))
        .select(*keys(F.col("doc_id"), F.col("text_key")))
        .distinct()
    )
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keyed = docs.select("*", *keys(F.col(id_col).cast("long"), F.xxhash64(text)))
    return keyed.join(others, names, "left_anti").dropDuplicates(names).select(*docs.columns)
