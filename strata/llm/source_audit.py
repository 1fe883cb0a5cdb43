"""How the sources of a corpus differ in the words they use, language by language.

Arrow's kernels split and count words where the texts lie.  The counts are merged, and
the terms of a language are dealt over shards; each shard holds its terms as columns of
counts by source and adds its part to all comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.bytetext import pack, slices
from strata.llm.tables import cut

#: What separates terms: all ASCII characters but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Frequencies are whole numbers of this part.
UNIT = 1_000_000_000
#: Text counted at a time, and counts compared at a time.
TEXT_BYTES, CELLS = 8 << 20, 1 << 20


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, times, docs`` of each part of the texts."""
    for batch in slices(batches, "text", TEXT_BYTES):
        data, offsets = pack(batch.column("text"))  # a copy of its own: ascii_lower misreads slices of a column
        texts = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(data))
        lists = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
        terms = pc.list_flatten(lists).dictionary_encode()
        table = pa.table({"row": pc.list_parent_indices(lists), "term": terms.indices})
        each = table.group_by(["row", "term"]).aggregate([([], "count_all")])
        row = each["row"].combine_chunks()
        places = {c: batch.column(c).dictionary_encode() for c in ("lang", "source")}
        keyed = pa.table({c: p.indices.take(row) for c, p in places.items()} | {"term": each["term"], "times": each["count_all"]})
        counts = keyed.group_by(["lang", "source", "term"]).aggregate([("times", "sum"), ("times", "count")])
        words = {c: p.dictionary.take(counts[c].combine_chunks()) for c, p in places.items()}
        words["term"] = terms.dictionary.take(counts["term"].combine_chunks()).cast(pa.string())
        kept = pa.table(words | {"times": counts["times_sum"], "docs": counts["times_count"]})
        yield from kept.filter(pc.not_equal(kept["term"], "")).combine_chunks().to_batches()


def _frequency(times: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    return 1 + UNIT * (times + 5) // (total + 5 * terms)


def _compare(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Each shard's part of the sums between sources, and its ``top`` terms of each source.

    A shard's sources arrive first, then its terms.
    """
    shard, sources, totals, n_terms = None, [], [], 0
    held: list[tuple[str, list[dict]]] = []
    sums, best = np.zeros((0, 0), object), []

    def add() -> None:
        """Counts the held terms in."""
        nonlocal sums
        if sums.shape[0] != len(sources):
            sums = np.zeros((len(sources), len(sources)), object)
            best[:] = [[] for _ in sources]
        if not held:
            return
        number = {source: i for i, source in enumerate(sources)}
        large = max(totals, default=0) >= 2**63 // UNIT - 10  # beyond 64 bits Python's numbers take over
        kind = object if large or sum(totals) >= 2**63 // UNIT - 10 else np.int64
        times = np.zeros((len(sources), len(held)), kind)
        for column, (_, counts) in enumerate(held):
            for count in counts:
                times[number[count["source"]], column] = count["times"]
        total = np.array(totals, kind)
        shares = _frequency(times, total[:, None], n_terms)
        overall = _frequency(times.sum(0), total.sum(), n_terms)
        for i, share in enumerate(shares):
            sums[i] += np.abs(shares - share).sum(1)
            over = np.flatnonzero((times[i] > 0) & (share > overall))
            ranked = sorted([*best[i], *((-int(share[j] - overall[j]), held[j][0]) for j in over)])
            best[i] = ranked[:top]
        held.clear()

    def results() -> pa.RecordBatch:
        add()
        lang = shard[0]
        rows = [(lang, a, "pair", b, int(sums[i, j])) for i, a in enumerate(sources) for j, b in enumerate(sources) if i != j]
        rows += [(lang, source, "term", term, -away) for source, terms in zip(sources, best, strict=True) for away, term in terms]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.string()] * 4 + [pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "source", "part", "item", "value"])

    for batch in batches:
        for row in batch.to_pylist():
            if (row["lang"], row["shard"]) != shard:
                if shard is not None:
                    yield results()
                shard, sources, totals, sums = (row["lang"], row["shard"]), [], [], np.zeros((0, 0), object)
            if row["counts"] is None:
                sources.append(row["name"])
                totals.append(row["total"])
                n_terms = row["terms"]
            else:
                held.append((row["name"], row["counts"]))
                if len(held) * len(sources) >= CELLS:
                    add()
    if shard is not None:
        yield results()


def source_divergence(
    docs: DataFrame,
    min_docs: int = 30,
    top: int = 50,
    shards: int = 32,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others and from its language.

    A term is a run of letters, of any script, with A-Z in lower case.  A language keeps
    the terms that ``min_docs`` of its documents have.  The frequency of a term in a source is
    ``1 + floor(10**9 * (times + 5) / (N + 5 * V))``, for ``N`` occurrences of the ``V`` kept terms there.

    Part ``pair`` has, for each other source of the language, the differences of all
    frequencies, summed.  Part ``term`` has the ``top`` terms of the source that are more
    frequent in it than in its language, with the difference.  Ranks begin with the largest
    value; ties go by ``item``.

    Missing texts, languages and sources count as empty ones.  Repeated rows count each
    time.  Sources without terms are compared too.  An empty table gives no rows.
    """
    rows = docs.select(*[
        F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
        for name, column in (("text", text_col), ("lang", lang_col), ("source", source_col))
    ])
    parts = rows.mapInArrow(_term_counts, "lang string, source string, term string, times bigint, docs bigint")
    kept = cut(
        parts.groupBy("lang", "term", "source")
        .agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.collect_list(F.struct("source", "times")).alias("counts"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_docs)
    )
    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("times").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    sources = (
        rows.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .select(
            "lang",
            F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
            F.col("source").alias("name"),
            F.coalesce("total", F.lit(0)).alias("total"),
            F.coalesce("terms", F.lit(0)).alias("terms"),
            F.lit(None).cast("array<struct<source: string, times: bigint>>").alias("counts"),
        )
    )
    none = F.lit(None).cast("long")
    terms = kept.select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard"), F.col("term").alias("name"),
        none.alias("total"), none.alias("terms"), "counts",
    )
    compared = (
        sources.unionByName(terms)
        .withColumn("is_term", F.col("counts").isNotNull())
        .repartition("lang", "shard")
        .sortWithinPartitions("lang", "shard", "is_term", "name")
        .mapInArrow(partial(_compare, top=top), "lang string, source string, part string, item string, value bigint")
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        compared.groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where((F.col("part") == "pair") | (F.col("rank") <= top))
    )
