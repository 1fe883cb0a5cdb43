"""Landing of downloaded exchange-rate CSV files as raw rate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.readers import feed_path, ingest_csv, read_feed
from strata.sources.schemas import RATE_OBSERVATIONS
from strata.sources.tables import path_exists

#: The text columns of a rate row, taken from the file by header name.
TEXT_COLUMNS = RATE_OBSERVATIONS.fieldNames()[3:]
#: Without these a file gives no rates, so landing fails.
NEEDED = ("CURRENCY", "CURRENCY_DENOM", "TIME_PERIOD", "OBS_VALUE")


def read_rate_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The records of rate files, shaped like the raw rate table, with the ``path`` of their file.

    Fields keep their text unchanged.  ``downloaded_at`` is the file's modification time.
    An absent column gives NULL, but a file without one of ``NEEDED`` raises.
    """
    rows = ingest_csv(spark, paths, TEXT_COLUMNS, NEEDED).withColumn("OBS_COMMENT", F.nullif("OBS_COMMENT", F.lit("")))
    return rows.select("source_file", F.col("modified_at").alias("downloaded_at"), "line_number", *TEXT_COLUMNS, "path")


def _contents(rows: DataFrame, *file: str) -> DataFrame:
    """``file`` and ``content``: a 128-bit digest of the records of each file, whatever their order."""
    line = F.struct("line_number", *TEXT_COLUMNS)
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), line)) for seed in (1, 2)]
    return rows.groupBy(*file).agg(F.concat_ws(":", F.count("*"), *digests).alias("content"))


def land_rate_files(spark: SparkSession, paths: str | Sequence[str], base_dir: str) -> DataFrame:
    """Append the files not landed yet to the rate feed of ``base_dir``, where all rate jobs read; returns the feed.

    A file has landed when one of the same name and content has.  A corrected download
    lands under its old name again, as do files of one name from different folders.
    """
    rows, feed = read_rate_files(spark, paths), feed_path(base_dir, "rate_observations")
    found = _contents(rows, "source_file", "path").groupBy("source_file", "content").agg(F.min("path").alias("path"))
    if path_exists(spark, feed):
        landed = _contents(read_feed(spark, base_dir, "rate_observations"), "source_file", "downloaded_at")
        found = found.join(landed, ["source_file", "content"], "left_anti")
    rows.join(found.select("path"), "path", "left_semi").drop("path").write.mode("append").parquet(feed)
    return read_feed(spark, base_dir, "rate_observations")
