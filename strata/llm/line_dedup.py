"""Lines that many documents repeat, such as menus and licence notices, dropped from all but one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import text_key, texts

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line as it is compared: trimmed of ASCII white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def _keyed_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """A row for each line long enough to be compared.

    ``a, b`` is the 128-bit hash of its key, ``at`` its position, and ``first``
    is 1 for the first line of the document with that key.  Sorting the lines of
    a document by key finds those without a shuffle.
    """
    hashed = F.transform(
        F.filter(
            F.transform(
                F.split("text", "\n", -1), lambda line, at: F.struct(line_key(line).alias("key"), at.alias("at"))
            ),
            lambda x: F.char_length(x["key"]) >= min_chars,
        ),
        lambda x: F.struct(
            F.xxhash64(F.lit(1), x["key"]).alias("a"), F.xxhash64(F.lit(2), x["key"]).alias("b"), x["at"].alias("at")
        ),
    )
    ordered = rows.select("doc_id", text_key().alias("text_key"), F.array_sort(hashed).alias("lines"))
    return ordered.select(
        "doc_id", "text_key", "lines", F.posexplode("lines").alias("i", "line")
    ).select(
        "doc_id",
        "text_key",
        "line.a",
        "line.b",
        "line.at",
        F.when(
            (F.col("i") > 0)
            & (F.expr("lines[greatest(i - 1, 0)].a") == F.col("line.a"))
            & (F.expr("lines[greatest(i - 1, 0)].b") == F.col("line.b")),
            0,
        ).otherwise(1).alias("first"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document without the lines that at least ``min_docs`` documents hold.

    Returns ``doc_id, n_lines, n_dropped, text``.  A line's key (``line_key``) must
    have ``min_chars`` code points; lines with a key found in ``min_docs``
    documents stay only in the largest ``doc_id`` that has it.  All other lines
    stay in their order, joined by line feeds.

    Only hashes and positions of lines are counted and joined, and the count is
    partially aggregated before its shuffle, so a line of a third of all documents
    costs one row per task there.  Texts are shuffled once, to meet their dropped
    positions.

    A NULL or empty text is one empty line.  Rows that repeat a ``doc_id`` count
    as further documents; equal rows get equal results.
    """
    rows = texts(docs, id_col, text_col)
    lines = _keyed_lines(rows, min_chars)
    repeated = (
        lines.groupBy("a", "b")
        .agg(F.sum("first").alias("n_docs"), F.max("doc_id").alias("last_id"))
        .where(F.col("n_docs") >= min_docs)
        .select("a", "b", "last_id")
    )
    dropped = (
        lines.join(repeated, ["a", "b"])
        .where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.collect_list("at").alias("dropped"))
    )
    keyed = rows.withColumn("text_key", text_key())
    joined = keyed.join(
        dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left"
    ).withColumn("lines", F.split("text", "\n", -1))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return joined.withColumn("kept", F.when(F.col("dropped").isNotNull(), kept)).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n"))
        .alias("text"),
    )
