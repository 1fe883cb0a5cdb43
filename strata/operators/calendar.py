"""Calendar dimension: day spines, calendar parts and date keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.temporal import date_key, weekend_flag

DIM_DATE_COLUMNS = [
    "date_id", "calendar_date", "year", "month", "day", "quarter", "day_of_week",
    "week_of_year", "day_of_year", "month_name", "day_name", "is_weekend",
]


def _as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "calendar_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, generated in parallel."""
    first, last = _as_date(start), _as_date(end)
    days = (last - first).days + 1
    return spark.range(0, max(days, 0)).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def spine_between(bounds: DataFrame, lo: str = "min_date", hi: str = "max_date",
                  name: str = "calendar_date") -> DataFrame:
    """One row per day between the dates of each bounds row (from an aggregate, never collected).

    The span is first cut into months, which are spread over the cluster, and
    each month is expanded to its days there, so a long span is not generated
    by a single task.
    """
    first, last = F.col(lo), F.col(hi)
    months = bounds.select(
        first.alias("_lo"), last.alias("_hi"),
        F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))).alias("_m"),
    ).repartition("_m")
    days = F.sequence(F.greatest(F.col("_m"), F.col("_lo")), F.least(F.last_day(F.col("_m")), F.col("_hi")))
    return months.select(F.explode(days).alias(name))


def calendar_parts(df: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """Add calendar year, month, day, quarter, day of week (Sunday = 1), ISO week and day of year."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "quarter": F.quarter(d),
        "day_of_week": F.dayofweek(d),
        "week_of_year": F.weekofyear(d),
        "day_of_year": F.dayofyear(d),
    })


def calendar_names(df: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """Add full English month and weekday names."""
    d = F.col(date_col)
    return df.withColumns({"month_name": F.date_format(d, "MMMM"), "day_name": F.date_format(d, "EEEE")})


def dim_date_from(days: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """The calendar dimension over a frame of distinct days."""
    d = F.col(date_col)
    out = calendar_names(calendar_parts(days, date_col), date_col)
    out = out.withColumns({"date_id": date_key(d), "is_weekend": weekend_flag(d)})
    return out.withColumnRenamed(date_col, "calendar_date").select(*DIM_DATE_COLUMNS)


def attach_date_key(fact: DataFrame, date_col: str, start: str | dt.date, end: str | dt.date,
                    name: str = "date_id") -> DataFrame:
    """Add the calendar key of ``date_col`` when it lies in the calendar, else NULL; rows are kept.

    The calendar is a contiguous day spine, so membership is a range test:
    the key is computed in place and the fact is never joined or shuffled.
    """
    return fact.withColumn(name, date_key_in_range(F.col(date_col), start, end))


def date_hour(df: DataFrame, ts_col: str = "tpep_pickup_datetime", prefix: str = "pickup") -> DataFrame:
    """Add ``<prefix>_date`` and ``<prefix>_hour`` (0-23) of a timestamp, as written."""
    return df.withColumns({f"{prefix}_date": F.to_date(F.col(ts_col)), f"{prefix}_hour": F.hour(F.col(ts_col))})


def lookup_date_key(fact: DataFrame, dim: DataFrame, date_col: str) -> DataFrame:
    """Left-join the calendar key of ``date_col`` from ``dim``; rows outside the calendar keep NULL."""
    return fact.join(dim.select(F.col("calendar_date").alias(date_col), "date_id"), date_col, "left")


def date_key_in_range(day: Column, start: str | dt.date, end: str | dt.date) -> Column:
    return F.when(day.between(F.lit(_as_date(start)), F.lit(_as_date(end))), date_key(day))
