"""Readers for landed feed files.

Every reader runs on the executors: Spark lists and splits the files, so
nothing passes through the driver.  A feed lives at ``<base_dir>/<name>.parquet``
(a file or a folder of files); readers also take explicit paths or globs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.schemas import FEEDS


def feed_path(base_dir: str, name: str) -> str:
    """Where feed ``name`` is landed under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def ingest_parquet(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """All rows and columns of a Parquet feed, read with ``schema`` when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if isinstance(paths, str):
        paths = [paths]
    return reader.parquet(*paths)


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A named raw feed read with its declared schema."""
    return ingest_parquet(spark, feed_path(base_dir, name), FEEDS[name])


def ingest_csv(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """The records of CSV files with a header, each file read by its own header.

    Returns ``path, source_file`` (its name), ``modified_at, line_number`` and ``columns`` as text,
    unchanged, line breaks included.  Files may have any number of columns in any order.
    ``line_number`` is the record's place in its file, the header being 1.  An empty field
    is empty text and an absent column NULL, but a file that lacks one of ``required`` raises.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    first_lines = (
        spark.read.text(paths)
        .where("_metadata.file_block_start = 0")
        .select("_metadata.file_path", "value", F.monotonically_increasing_id().alias("id"))
        .groupBy("file_path")
        .agg(F.min_by("value", "id").alias("header"))
    )
    width = first_lines.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    names = [f"c{i}" for i in range(width)]
    lines = (
        spark.read.schema(", ".join(f"{name} string" for name in names))
        .options(header=False, multiLine=True, quote='"', escape='"', maxColumns=width + 1,
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(paths)
    )
    # A file is read by one task, in order, so its rows get consecutive ids
    placed = lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.monotonically_increasing_id().alias("id"),
        F.array(*names).alias("fields"),
    )
    whole = Window.partitionBy("path")
    known = placed.withColumns({"header": F.min_by("fields", "id").over(whole), "first": F.min("id").over(whole)})

    def field(name: str) -> Column:
        value = F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)
        present = F.array_contains(F.transform("header", lambda h: F.coalesce(h, F.lit(""))), name)
        absent = F.raise_error(F.concat(F.lit(f"no column {name} in "), "path")).cast("string") if name in required else F.lit(None)
        return F.when(present, F.coalesce(value, F.lit(""))).otherwise(absent).alias(name)

    line = (F.col("id") - F.col("first") + 1).cast("int").alias("line_number")
    return known.where("id > first").select("path", "source_file", "modified_at", line, *[field(name) for name in columns])
