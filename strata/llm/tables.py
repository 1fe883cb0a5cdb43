"""Small helpers shared by the corpus operators: reading tables, naming columns, cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.readers import feed_path, ingest_parquet
from strata.sources.storage import shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return ingest_parquet(spark, feed_path(folder, name))


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` reduced to ``doc_id`` and ``text``, a missing text being empty."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def unused(name: str, df: DataFrame) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key() -> Column:
    """A 64-bit hash of ``text``; with ``doc_id`` it tells rows apart that share an id but not a text."""
    return F.xxhash64("text")


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps restart from there."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
