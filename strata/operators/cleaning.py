"""Row validation, projection, stamping and deduplication.

Validation rules are named predicates that are TRUE exactly when a row
passes and never NULL, so the same rules give the cleaned rows (all pass)
and the quarantine (some fail, each failure named) and the two partition
the input.  The cleaning filter is a plain conjunction of column tests, so
Catalyst pushes the comparisons with literals into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, FloatType

from strata.functions.temporal import CITY_BOX, in_box


@dataclass(frozen=True)
class Rule:
    """A validation rule: ``passes`` is TRUE when the row obeys it and is never NULL."""

    name: str
    passes: Column


def _positive(col: Column) -> Column:
    return col.isNotNull() & (col > 0)


def zone_trip_rules(
    pickup: str = "tpep_pickup_datetime",
    dropoff: str = "tpep_dropoff_datetime",
) -> list[Rule]:
    """Rules for zone-coded trips, in reporting order."""
    pu, do = F.col(pickup), F.col(dropoff)
    return [
        Rule("pickup_missing", pu.isNotNull()),
        Rule("dropoff_missing", do.isNotNull()),
        Rule("not_after_pickup", pu.isNull() | do.isNull() | (pu < do)),
        Rule("total_not_positive", _positive(F.col("total_amount"))),
        Rule("passengers_not_positive", _positive(F.col("passenger_count"))),
        Rule("distance_negative", F.col("trip_distance").isNotNull() & (F.col("trip_distance") >= 0)),
    ]


def gps_trip_rules(
    lon: tuple[float, float] = CITY_BOX["lon"],
    lat: tuple[float, float] = CITY_BOX["lat"],
    pickup: str = "tpep_pickup_datetime",
    dropoff: str = "tpep_dropoff_datetime",
) -> list[Rule]:
    """Rules for GPS-coded trips: both points in the box, ordered times, positive total and passengers."""
    pu, do = F.col(pickup), F.col(dropoff)
    return [
        Rule("pickup_outside_box", in_box(F.col("pickup_longitude"), F.col("pickup_latitude"), lon, lat)),
        Rule("dropoff_outside_box", in_box(F.col("dropoff_longitude"), F.col("dropoff_latitude"), lon, lat)),
        Rule("times_invalid", pu.isNotNull() & do.isNotNull() & (pu < do)),
        Rule("total_not_positive", _positive(F.col("total_amount"))),
        Rule("passengers_not_positive", _positive(F.col("passenger_count"))),
    ]


def all_pass(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passes
    return cond


def filter_bbox(
    df: DataFrame,
    points: Sequence[tuple[str, str]] = (("pickup_longitude", "pickup_latitude"),
                                         ("dropoff_longitude", "dropoff_latitude")),
    lon: tuple[float, float] = CITY_BOX["lon"],
    lat: tuple[float, float] = CITY_BOX["lat"],
) -> DataFrame:
    """Rows whose every (longitude, latitude) point lies in the box, edges included; NULL fails."""
    # Plain comparisons reach the Parquet scan; in a filter NULL fails without further care
    for lon_col, lat_col in points:
        df = df.filter(F.col(lon_col).between(*lon) & F.col(lat_col).between(*lat))
    return df


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str], date_format: str = "yyyy-MM-dd",
                 strict: bool = False) -> DataFrame:
    """Cast the named columns; text that does not parse gives NULL unless ``strict``.

    Dates are parsed with ``date_format``.  A floating NaN becomes NULL, since
    missing figures must not compare as numbers.  With ``strict`` a bad value
    raises instead.
    """
    out = {}
    for name, dtype in types.items():
        target = dtype if isinstance(dtype, DataType) else _parse_type(df, dtype)
        col = F.col(name)
        if isinstance(target, DateType) and dict(df.dtypes)[name] == "string":
            value = F.to_date(col, date_format) if strict else F.try_to_date(col, date_format)
        else:
            value = col.cast(target) if strict else col.try_cast(target)
        if isinstance(target, (DoubleType, FloatType)):
            value = F.when(~F.isnan(value), value)
        out[name] = value
    return df.withColumns(out)


def _parse_type(df: DataFrame, ddl: str) -> DataType:
    return df.sparkSession.createDataFrame([], f"x {ddl}").schema["x"].dataType


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every rule."""
    return df.filter(all_pass(rules))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """The names of the rules a row breaks, in rule order."""
    return F.array_compact(F.array(*[F.when(~r.passes, F.lit(r.name)) for r in rules]))


def quarantine(df: DataFrame, rules: Sequence[Rule], column: str = "failed_rules") -> DataFrame:
    """Rows breaking at least one rule, with the list of broken rules appended."""
    return df.filter(~all_pass(rules)).withColumn(column, failed_rules(rules))


def rule_failure_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(rule, failed_rows)``: one row per rule, counted in a single pass over ``df``."""
    counts = df.agg(*[F.count_if(~r.passes).alias(f"c{i}") for i, r in enumerate(rules)])
    pairs = ", ".join(f"'{r.name}', c{i}" for i, r in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, failed_rows)")


def select_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Keep, order and rename columns; a sequence keeps names as they are."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)


def run_time(at: dt.datetime | None = None) -> Column:
    """The processing time of a run: pinned to ``at`` when given, else the query's current time."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def stamp_audit(df: DataFrame, name: str, at: dt.datetime | None = None) -> DataFrame:
    """Add the run's processing time as column ``name`` (the same on every row)."""
    return df.withColumn(name, run_time(at))


def tag_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant columns."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def filter_recent(df: DataFrame, date_col: str, days: int = 365, as_of: dt.date | None = None) -> DataFrame:
    """Keep dates on or after ``as_of - days`` (no upper bound); NULL dates are dropped."""
    anchor = F.current_date() if as_of is None else F.lit(as_of)
    return df.filter(F.col(date_col) >= F.date_sub(anchor, days))


def filter_series_range(
    df: DataFrame, key_col: str, keys: Sequence[str], period_col: str, start: int, end: int
) -> DataFrame:
    """Restrict a keyed series to chosen keys and an inclusive period range."""
    return df.filter(F.col(key_col).isin(*keys) & F.col(period_col).between(start, end))


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` ascending (by default all other columns).

    Computed as a ``min_by`` aggregate, so partial winners merge before the shuffle.
    A NULL in an ordering column sorts after every value.
    """
    others = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by else others
    rank = F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")) for c in order])
    winner = F.min_by(F.struct(*others), rank).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*").select(*df.columns)


def dedupe_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order_by`` values (NULLs lose).

    Written as a ``max_by`` aggregate rather than a ranked window: Spark
    merges partial winners before the shuffle, so a hot key moves one row
    per map task instead of all of its rows.
    """
    others = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*others), F.struct(*order_by)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*").select(*df.columns)
