"""Drift of the landed trip files: each file's columns against all files landed before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from strata.sources.readers import read_feed
from strata.sources.schemas import TRIP_RECORDS
from strata.sources.storage import checkpointed

# Jobs of this module that take (spark, base_dir).
JOBS = ("landed_file_drift",)

NUMERIC_COLUMNS = [f.name for f in TRIP_RECORDS.fields if isinstance(f.dataType, NumericType)]

# Points that stand for the values of one column of one file; shares are off by less than 1 / POINTS.
POINTS = 1000


def with_counts_up_to(df: DataFrame, keys: Sequence[str], value: str, n: str) -> DataFrame:
    """``df`` with ``below`` and ``up_to``: the sums of ``n`` over smaller values, and over values no larger.

    Rows are compared with those of the same ``keys``, none of which may be NULL.  Sums are taken
    per whole number first and then within it, so a key with many values isn't one task's work.
    """
    df = df.withColumn("_whole", F.floor(value))
    earlier = Window.partitionBy(*keys).orderBy("_whole").rowsBetween(Window.unboundedPreceding, -1)
    wholes = df.groupBy(*keys, "_whole").agg(F.sum(n).alias("_n")).select(
        *keys, "_whole", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_whole").orderBy(value)  # takes in all rows of an equal value
    same = Window.partitionBy(*keys, "_whole", value)
    return (df.join(wholes, [*keys, "_whole"])
            .withColumn("up_to", F.col("_before") + F.sum(n).over(within))
            .withColumn("below", F.col("up_to") - F.sum(n).over(same))
            .drop("_whole", "_before"))


def earlier_counts(points: DataFrame) -> DataFrame:
    """``column_name, place, value, below, up_to``: how many values of earlier files lie below each point, and up to it.

    ``points`` holds ``column_name, place, files, value, n``, with files numbered from 0 in landing order.
    The files before number 13 (binary 1101) are the blocks 0-7, 8-11 and 12, one for each of its
    binary ones.  So a file meets one block for each binary digit, not every earlier file.
    """
    digit = F.explode(F.sequence(F.lit(0), F.length(F.bin("files")) - 1))
    block = F.expr("shiftright(place, digit)")
    later = block % 2 == 1
    halves = (points.withColumn("digit", digit)
              .where(later | (F.expr("shiftleft(shiftright(place, digit) + 1, digit)") < F.col("files")))
              .select("column_name", "digit", F.expr("shiftright(place, digit + 1)").alias("pair"), "place", "value",
                      later.alias("later"), F.when(later, 0).otherwise(F.col("n")).alias("n")))
    return (with_counts_up_to(halves, ["column_name", "digit", "pair"], "value", "n").where("later")
            .groupBy("column_name", "place", "value").agg(F.sum("below").alias("below"), F.sum("up_to").alias("up_to")))


def file_drift(trips: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, points: int = POINTS) -> DataFrame:
    """One row per file and column: its share of NULLs and the drift of its values, against all earlier files.

    ``trips`` holds ``source_file``, ``landed_at`` and ``columns``.  Files follow each other by
    their earliest ``landed_at``, then by name; a missing time or name comes first.

    ``value_drift`` is the greatest difference, over all numbers x, between the shares of values
    up to x (the Kolmogorov-Smirnov distance).  It is exact for files of at most ``points``
    distinct values, and else off by less than ``1 / points``: a file's values are summed up in that
    many points, which no other file changes.  NaN is neither NULL nor compared.

    One pass counts the distinct values of each file and writes them to the checkpoint folder; the
    rest works on counts.
    """
    counts = checkpointed(
        trips.unpivot(["source_file", "landed_at"], [F.col(c).cast("double").alias(c) for c in columns], "column_name", "value")
        .groupBy("source_file", "column_name", (F.col("value") + F.lit(0.0)).alias("value"))
        .agg(F.count("*").alias("n"), F.min("landed_at").alias("landed_at")))
    number = F.col("value").isNotNull() & ~F.isnan("value")
    order = Window.partitionBy("column_name").orderBy("landed_at", "source_file")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    files = (counts.groupBy("source_file", "column_name")
             .agg(F.min("landed_at").alias("landed_at"), F.sum("n").alias("rows"),
                  F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                  F.sum(F.when(number, F.col("n")).otherwise(0)).alias("numbers"))
             .select("*", (F.row_number().over(order) - 1).alias("place"),
                     F.count("*").over(Window.partitionBy("column_name")).cast("int").alias("files"),
                     *[F.sum(c).over(before).alias(f"earlier_{c}") for c in ("rows", "nulls", "numbers")]))
    placed = counts.where(number).alias("c").join(
        files.alias("f"), F.col("c.source_file").eqNullSafe(F.col("f.source_file")) & (F.col("c.column_name") == F.col("f.column_name"))
    ).select("f.column_name", "place", "files", "numbers", "earlier_numbers", "value", "n")
    # Values whose counts begin in one of ``points`` equal parts become one point, at the largest of them
    own = checkpointed(
        with_counts_up_to(placed, ["column_name", "place"], "value", "n")
        .groupBy("column_name", "place", "files", "numbers", "earlier_numbers", F.floor(F.col("below") * points / F.col("numbers")).alias("part"))
        .agg(F.max("value").alias("value"), F.sum("n").alias("n"), F.min("below").alias("own_below"), F.max("up_to").alias("own_up_to")))
    # Both shares change in steps, so they differ most at a value of the file or just below one
    apart = [F.abs(F.col(f"own_{side}") / F.col("numbers") - F.col(side) / F.col("earlier_numbers")) for side in ("below", "up_to")]
    drift = (own.where("earlier_numbers > 0").join(earlier_counts(own), ["column_name", "place", "value"])
             .groupBy("column_name", "place").agg(F.max(F.greatest(*apart)).alias("value_drift")))
    return files.join(drift, ["column_name", "place"], "left").select(
        "source_file", "landed_at", "column_name", (F.col("nulls") / F.col("rows")).alias("null_share"),
        (F.col("earlier_nulls") / F.col("earlier_rows")).alias("earlier_null_share"), "value_drift")


def landed_file_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed trip file against all files landed before it, to catch files that lost or distorted values."""
    return file_drift(read_feed(spark, base_dir, "landed_trip_records"))
