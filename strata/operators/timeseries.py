"""Keyed series: bounds, gap filling, lags, growth, forward fill and moving averages.

A series is the rows of one key ordered by a period column.  Every window
here is partitioned by the series keys, so series are spread over tasks and
never gathered into one partition; a daily series holds at most 366 rows a
year, so each window partition stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _window(keys: Sequence[str], order_col: str):
    return Window.partitionBy(*keys).orderBy(order_col) if keys else Window.orderBy(order_col)


def date_bounds(df: DataFrame, date_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """``min_date`` and ``max_date`` per key, kept in the plan (never collected)."""
    return df.groupBy(*keys).agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))


def densify_dates(df: DataFrame, date_col: str, keys: Sequence[str] = (), flag: str | None = None) -> DataFrame:
    """Add a row for every missing day between a key's first and last dates.

    ``df`` holds one row per key and date.  Added rows carry the key and the
    date; other columns are NULL.  The gaps are found with ``lead`` over the
    key's own window and filled with a date sequence, so no calendar is
    joined and the key partitioning is reused by later windows on the same key.
    When ``flag`` is given it names a boolean column that is TRUE on added rows.
    """
    nxt = F.col("_next")
    gap = F.when(
        nxt > F.date_add(F.col(date_col), 1),
        F.sequence(F.date_add(F.col(date_col), 1), F.date_sub(nxt, 1)),
    )
    others = [c for c in df.columns if c not in (*keys, date_col)]
    no_days = F.array().cast(f"array<{df.schema[date_col].dataType.simpleString()}>")
    days = F.concat(F.array(F.col(date_col)), F.coalesce(gap, no_days))
    with_next = df.withColumn("_next", F.lead(date_col).over(_window(keys, date_col)))
    exploded = with_next.select(*keys, date_col, *others, F.explode(days).alias("_day"))
    added = F.col("_day") != F.col(date_col)
    out = exploded.select(
        *keys,
        F.col("_day").alias(date_col),
        *[F.when(~added, F.col(c)).alias(c) for c in others],
        added.alias("_added"),
    )
    return out.withColumnRenamed("_added", flag) if flag else out.drop("_added")


def lag_value(df: DataFrame, value_col: str, order_col: str, keys: Sequence[str] = (),
              offset: int = 1, name: str | None = None) -> DataFrame:
    """The value ``offset`` rows back within the key; NULL on the first rows."""
    return df.withColumn(name or f"prev_{value_col}", F.lag(value_col, offset).over(_window(keys, order_col)))


def growth_pct_col(value: Column, prev: Column, scale: int = 2) -> Column:
    """``round((value - prev) / prev * 100, scale)``; NULL when prev is NULL or 0 or value is NULL."""
    return F.round(F.try_divide(value - prev, prev) * F.lit(100.0), scale)


def growth_pct(df: DataFrame, value_col: str, order_col: str, keys: Sequence[str] = (),
               scale: int = 2, name: str = "growth_pct") -> DataFrame:
    """Growth against the previous row present (so a missing period spans several periods)."""
    prev = F.lag(value_col, 1).over(_window(keys, order_col))
    return df.withColumn(name, growth_pct_col(F.col(value_col), prev, scale))


def forward_fill_col(value_col: str, order_col: str, keys: Sequence[str] = ()) -> Column:
    frame = _window(keys, order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value_col, ignorenulls=True).over(frame)


def forward_fill(df: DataFrame, value_col: str, order_col: str, keys: Sequence[str] = (),
                 name: str | None = None) -> DataFrame:
    """The latest non-NULL value on or before each row; leading NULLs stay NULL."""
    return df.withColumn(name or f"{value_col}_filled", forward_fill_col(value_col, order_col, keys))


def moving_average_col(value_col: str, order_col: str, keys: Sequence[str] = (), n: int = 7,
                       scale: int = 4, value_scale: int = 10) -> Column:
    """Exact mean of the non-NULL values of the row and the ``n - 1`` rows before, rounded half up.

    The mean is taken over DECIMAL values (the text of each double), so it is
    exact and the rounding of a tie is the decimal one.
    """
    frame = _window(keys, order_col).rowsBetween(1 - n, Window.currentRow)
    mean = F.avg(F.col(value_col).cast(DecimalType(18 + value_scale, value_scale))).over(frame)
    return F.round(mean, scale).cast("double")


def moving_average(df: DataFrame, value_col: str, order_col: str, keys: Sequence[str] = (),
                   n: int = 7, scale: int = 4, name: str | None = None) -> DataFrame:
    """Mean over the current row and the ``n - 1`` previous rows (a shorter frame at the start)."""
    return df.withColumn(name or f"{value_col}_{n}d_avg", moving_average_col(value_col, order_col, keys, n, scale))


def daily_series(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str = "date",
    value_col: str = "exchange_rate",
    n: int = 7,
    scale: int = 4,
) -> DataFrame:
    """Dense daily series per key with forward-filled values and an ``n``-day moving average.

    ``df`` has one row per key and date.  Output adds ``<value>_filled``,
    ``<value>_<n>d_avg`` and ``last_observed_date`` (latest date on or before
    the row with a non-NULL value).  One shuffle on the keys serves the gap
    fill and both windows.
    """
    dense = densify_dates(df, date_col, keys)
    frame = _window(keys, date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = f"{value_col}_filled"
    return (
        dense.withColumn(filled, F.last(value_col, ignorenulls=True).over(frame))
        .withColumn(
            "last_observed_date",
            F.last(F.when(F.col(value_col).isNotNull(), F.col(date_col)), ignorenulls=True).over(frame),
        )
        .withColumn(f"{value_col}_{n}d_avg", moving_average_col(filled, date_col, keys, n, scale))
    )


def gap_profile(df: DataFrame, date_col: str, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """``total_days, missing_original, date_from, date_to`` per key (one row when no keys)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_days"),
        F.coalesce(F.count_if(F.col(value_col).isNull()), F.lit(0)).cast("long").alias("missing_original"),
        F.min(date_col).alias("date_from"),
        F.max(date_col).alias("date_to"),
    )
