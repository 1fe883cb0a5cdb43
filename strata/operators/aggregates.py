"""Grouped measures over trips and facts, and row-count reports.

Every aggregate is a plain ``groupBy().agg()``: Spark computes partial
aggregates before the shuffle, so a hot group (one busy zone, one payment
code) sends one partial row per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import exact_mean, exact_sum, pct


def trip_measures(names: Sequence[str] | None = None) -> list[Column]:
    """The daily trip measures, in fact-table order, or those named in ``names`` in that order.

    Sums of money and miles are exact (integer cents); means divide the exact sum
    by the count.  Nothing is rounded.
    """
    measures = {
        "trip_count": F.count(F.lit(1)),
        "total_passengers": exact_sum("passenger_count"),
        "total_distance_miles": exact_sum("trip_distance"),
        "avg_trip_distance": exact_mean("trip_distance"),
        "total_fare_amount": exact_sum("fare_amount"),
        "total_tip_amount": exact_sum("tip_amount"),
        "total_tolls_amount": exact_sum("tolls_amount"),
        "total_revenue": exact_sum("total_amount"),
        "avg_revenue_per_trip": exact_mean("total_amount"),
        "avg_trip_duration_min": exact_mean("trip_duration_minutes"),
        "first_trip_time": F.min("tpep_pickup_datetime"),
        "last_trip_time": F.max("tpep_pickup_datetime"),
    }
    chosen = list(measures) if names is None else list(names)
    unknown = [n for n in chosen if n not in measures]
    if unknown:
        raise ValueError(f"unknown trip measures: {unknown}")
    return [measures[n].alias(n) for n in chosen]


FACT_MEASURES = [
    "trip_count", "total_passengers", "total_distance_miles", "avg_trip_distance",
    "total_fare_amount", "total_tip_amount", "total_tolls_amount", "total_revenue",
    "avg_revenue_per_trip", "avg_trip_duration_min", "first_trip_time", "last_trip_time",
]


def daily_aggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = FACT_MEASURES,
                    ts_col: str = "tpep_pickup_datetime", date_name: str = "pickup_date") -> DataFrame:
    """Group by the pickup day and ``keys`` (a NULL key is its own group) and compute ``measures``."""
    day = F.to_date(F.col(ts_col)).alias(date_name)
    return df.groupBy(day, *keys).agg(*trip_measures(measures))


def rejection_rate(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """``raw_count, clean_count, removed, removed_pct`` (1 decimal, NULL when nothing was read).

    Both inputs are tagged and counted in one aggregate over their union.
    """
    tagged = raw.select(F.lit(1).alias("_raw"), F.lit(0).alias("_clean")).unionByName(
        clean.select(F.lit(0).alias("_raw"), F.lit(1).alias("_clean")))
    counts = tagged.agg(F.count_if(F.col("_raw") == 1).alias("raw_count"),
                        F.count_if(F.col("_clean") == 1).alias("clean_count"))
    return counts.select(
        "raw_count",
        "clean_count",
        (F.col("raw_count") - F.col("clean_count")).alias("removed"),
        pct(F.col("raw_count") - F.col("clean_count"), F.col("raw_count"), 1).alias("removed_pct"),
    )


def payment_summary(fact: DataFrame) -> DataFrame:
    """Trips and revenue per payment code and name, highest revenue first."""
    return (
        fact.groupBy("payment_type", "payment_type_name")
        .agg(F.sum("trip_count").alias("total_trips"), exact_sum("total_revenue").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_first("payment_type"))
    )


def table_row_counts(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """``(table_name, row_count)`` per table; a table that could not be read reports NULL.

    Counts are taken in one job over the union of one-row aggregates.
    """
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(spark.createDataFrame([(name, None)], "table_name string, row_count bigint"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_row_counts(spark: SparkSession, names: list[str] | None = None, prefix: str | None = None) -> DataFrame:
    """``(table_name, row_count)`` for named catalog tables or those starting with ``prefix``.

    A named table that cannot be read reports NULL instead of failing the report.
    """
    wanted = list(names or [])
    if prefix is not None:
        wanted += sorted(t.name for t in spark.catalog.listTables() if t.name.startswith(prefix))
    tables = {}
    for name in wanted:
        try:
            tables[name] = spark.read.table(name)
        except Exception:
            tables[name] = None
    if not tables:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return table_row_counts(spark, tables)
