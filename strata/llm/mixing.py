"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import cut, text_key, unused

#: A word: a run without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), budget_share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """How much of each source the mix takes.

    ``sizes`` has one row per source: ``source, source_size``.  Sources in
    code-point order, NULL last, weigh ``weights`` in turn and share
    ``budget_share`` of all sizes in proportion.  No source gives more than
    ``max_epochs`` times its size; what it can't give is shared by the others
    by weight.  Adds ``target``.

    The limit binds first where ``size / weight`` is smallest.  With the sources
    in that order, running sums tell which are at their limit, and the rest
    share what remains.  The windows run over the source summary, one row each.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(listed, (F.row_number().over(by_name) - 1) % len(weights)))
    level = (F.col("limit") / F.col("weight")).asc()
    order = Window.orderBy(level, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    limited = (
        ranked.withColumn("limit", F.col("source_size") * max_epochs)
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
        .withColumn("limits_before", F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("weights_onward", F.sum("weight").over(onward))
        .withColumn(
            "full",
            F.col("limits_before") + F.col("limit") / F.col("weight") * F.col("weights_onward") <= F.col("budget"),
        )
        .withColumn("left", F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything))
        .withColumn("open_weight", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
    )
    return limited.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("limit").cast("double"))
        .otherwise(F.col("left") * F.col("weight") / F.col("open_weight"))
        .alias("target"),
    )


def _filled(docs: str, before: str, rest: str, place: str) -> Column:
    """Which of ``docs``, in their order, bring the sum from ``before`` close to ``rest``.

    A document that would go beyond is passed over, and later ones that fit are taken.  If one
    more brings the sum closer although it goes beyond, the smallest does.  ``last`` is the last document
    before the first one passed over, and ``others`` has what is taken after it.
    """
    none = F.lit(None).cast(place)
    start = F.struct(
        F.col(before).cast("long").alias("sum"),
        none.alias("last"),
        F.array().cast(f"array<{place}>").alias("others"),
        F.lit(None).cast(f"struct<size:bigint,place:{place}>").alias("least"),
    )

    def step(done: Column, doc: Column) -> Column:
        fits, whole = done["sum"] + doc["size"] <= F.col(rest), done["least"].isNull()
        passed = F.struct(doc["size"].alias("size"), doc["place"].alias("place"))
        return F.struct(
            F.when(fits, done["sum"] + doc["size"]).otherwise(done["sum"]).alias("sum"),
            F.when(fits & whole, doc["place"]).otherwise(done["last"]).alias("last"),
            F.when(fits & ~whole, F.array_append(done["others"], doc["place"])).otherwise(done["others"]).alias("others"),
            F.when(fits, done["least"]).otherwise(F.least(done["least"], passed)).alias("least"),
        )

    def end(done: Column) -> Column:
        closer = done["least"]["size"] < 2 * (F.col(rest) - done["sum"])
        others = F.when(closer, F.array_append(done["others"], done["least"]["place"])).otherwise(done["others"])
        return F.struct(done["last"].alias("last"), others.alias("others"))

    return F.aggregate(docs, start, step, end)


def mix_sources(
    docs: DataFrame,
    quality: DataFrame | None = None,
    weights: Sequence[int] = (1, 2, 3),
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    docs_per_slice: int = 1_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, text_key, source, size, source_size, target, copies``.

    A source's target (``source_targets``) is filled with complete epochs first.
    The rest is drawn without replacement, the chance of a document growing with
    its quality: every document gets the exponential key ``-ln(u) / weight``, and
    those with the smallest keys are taken.  Where the target is met, documents too large
    for what is left are passed over for later ones that fit.  ``u`` comes from a hash of ``seed``, the id
    and the text, so reruns agree.  ``quality`` holds positive weights as ``doc_id,
    weight``; documents without one weigh 1.

    Texts are read once, for their sizes; all else works on a few numbers for each
    document.  No source is sorted as a whole: keys fall into slices of about
    ``docs_per_slice`` documents, sums per slice find the one in which the target is
    met, and only its documents are put in order.

    Sizes count words; a NULL text has none.  Equal rows share their key and are
    taken together.  A NULL source is a source of its own.  An empty table gives no rows.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    ).select("doc_id", text_key().alias("text_key"), "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"))
    if quality is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        known = quality.groupBy(F.col("doc_id").alias("id")).agg(F.avg("weight").alias("weight"))
        rows = rows.join(known, F.col("doc_id") == F.col("id"), "left").drop("id").fillna(1.0, ["weight"])
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_key"), 11).cast("double") + 0.5) / float(1 << 53)
    rows = cut(rows.withColumn("place", F.struct((-F.log(u) / F.col("weight")).alias("key"), "doc_id", "text_key")).drop("weight"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (
        source_targets(sizes.select("source", "source_size"), weights, budget_share, max_epochs)
        .withColumnRenamed("source", "mix_source")
        .join(sizes.select("source", "n_docs"), F.col("mix_source").eqNullSafe(F.col("source")))
        .drop("source")
        .withColumn("n_slices", F.ceil(F.col("n_docs") / docs_per_slice))
        .withColumn("epochs", epochs)
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    # exp(-key) lies between 0 and 1 and falls as the key grows, so it numbers the slices
    placed = rows.join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).withColumn(
        "slice", F.floor((1 - F.exp(-F.col("place.key"))) * F.col("n_slices"))
    )
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        placed.groupBy("source", "slice", "rest")
        .agg(F.sum("size").alias("slice_size"))
        .withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("slice_size")))
        .select(F.col("source").alias("edge_source"), F.col("slice").alias("edge"), "before")
    )
    at_edge = F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("slice") == F.col("edge"))
    drawn = (
        placed.join(edges, at_edge)
        .groupBy("edge_source", "edge", "before", "rest", "place")  # equal rows are taken together
        .agg(F.sum("size").alias("size"))
        .groupBy("edge_source", "edge", "before", "rest")
        .agg(F.array_sort(F.collect_list(F.struct("place", "size"))).alias("docs"))
        .select("edge_source", "edge", _filled("docs", "before", "rest", rows.schema["place"].dataType.simpleString()).alias("drawn"))
    )
    chosen = (F.col("slice") < F.col("edge")) | (
        (F.col("slice") == F.col("edge"))
        & (F.coalesce(F.col("place") <= F.col("drawn.last"), F.lit(False)) | F.array_contains("drawn.others", F.col("place")))
    )
    return placed.join(drawn, F.col("source").eqNullSafe(F.col("edge_source")), "left").select(
        "doc_id",
        "text_key",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("epochs") + F.coalesce(chosen, F.lit(False)).cast("long")).alias("copies"),
    )


def mixed_documents(docs: DataFrame, quality: DataFrame | None = None, **settings: Any) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it; all columns stay."""
    id_col, text_col = settings.get("id_col", "doc_id"), settings.get("text_col", "text")
    taken = mix_sources(docs, quality, **settings).where("copies > 0").select("doc_id", "text_key", "copies").distinct()
    mix = taken.select(F.struct("doc_id", "text_key", "copies").alias(unused("mix", docs)))
    chosen = F.col(mix.columns[0])
    key = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    times = F.explode(F.sequence(F.lit(1).cast("long"), chosen["copies"]))
    return (
        docs.join(mix, F.col(id_col).eqNullSafe(chosen["doc_id"]) & (key == chosen["text_key"]))
        .withColumn(unused("time", docs), times)
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
