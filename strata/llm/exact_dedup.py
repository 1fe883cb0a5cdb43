"""Exact duplicate documents: grouped by a 128-bit content hash, confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import texts, unused

#: ASCII white space: runs of it count as one space when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def single_spaced(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, " ")


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stands for its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Texts are equal
    when they agree byte by byte after each run of ASCII white space became one
    space; the smallest ``doc_id`` of a group stays.

    The grouping key is the MD5 of the text *and* the text itself, so two texts
    with the same hash stay apart.  Copies meet in the map-side partial
    aggregate, so a text that a third of all documents share crosses the shuffle
    once per task.  Documents then find their group by two digests, without a
    second shuffle of texts.

    NULL and empty texts form one group.  Rows that repeat a ``doc_id`` and text
    count separately in ``group_size`` and get equal results; a group whose ids
    are all NULL has a NULL ``keep_id`` and keeps its rows.
    """
    rows = texts(docs, id_col, text_col).withColumn("text", single_spaced(F.col("text")))
    groups = (
        rows.groupBy(F.md5("text").alias("md5"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("md5", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select("doc_id", F.md5("text").alias("md5"), F.sha2("text", 256).alias("text_sha256"))
    return members.join(groups, ["md5", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the smallest id; all columns stay.

    An id's other texts stay or go by themselves.  Of rows that repeat id and text one
    stays.  Rows without an id come after all others.
    """
    keys = [unused("id_of_row", docs), unused("digest_of_text", docs)]
    first = mark_exact_duplicates(docs, id_col, text_col).where("kept").select("doc_id", "text_sha256").distinct()
    first = first.select(F.struct("doc_id", "text_sha256").alias(unused("first", docs)))
    text = single_spaced(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    keyed = docs.select("*", F.col(id_col).alias(keys[0]), F.sha2(text, 256).alias(keys[1]))
    chosen = F.col(first.columns[0])
    same = F.col(keys[0]).eqNullSafe(chosen["doc_id"]) & (F.col(keys[1]) == chosen["text_sha256"])
    return keyed.join(first, same, "left_semi").dropDuplicates(keys).select(*[F.col(f"`{c}`") for c in docs.columns])
