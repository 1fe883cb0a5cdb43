"""Full refresh: rebuild the nine layered tables from the raw feeds, in dependency order.

Each step reads the tables written earlier in the same run, never an
older copy.  Every table is written as a new version whose name starts with
the run id, and a step whose table already has a committed version of this
run is skipped, so a run stopped half way completes when started again
with the same run id.  A failed step raises at once and leaves every
previous table readable.  With a pinned clock (``at``) the run id is fixed,
and a rerun leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregates import table_row_counts
from strata.operators.cleaning import all_pass, zone_trip_rules
from strata.plans.gold import CALENDAR_END, CALENDAR_START, ENRICHED_COLUMNS, dim_date, enrich_fact, fact_from_trips
from strata.plans.indicator import bronze_indicator_rows, with_growth
from strata.plans.rates import RUN_DATE, bronze_rates_rows, silver_rates_from
from strata.plans.trips import clean_zone_trips, land
from strata.sources.readers import read_feed
from strata.sources.tables import TableStore, warehouse

log = logging.getLogger(__name__)

TABLE_ORDER = [
    "bronze_nyc_taxi_yellow",
    "bronze_worldbank_gdp",
    "bronze_ecb_fx",
    "silver_nyc_taxi",
    "silver_worldbank_gdp",
    "silver_ecb_fx",
    "dim_date",
    "fact_taxi_daily",
    "fact_taxi_daily_enriched",
]


# Jobs of this module that take (spark, base_dir).
JOBS = (
    "full_refresh",
    "published_tables_check",
)


def run_id_for(at: dt.datetime | None, base_dir: str) -> str:
    """The id of a run: its clock (pinned or current, in microseconds) and the feeds it reads."""
    micros = int(at.timestamp() * 1_000_000) if at is not None else time.time_ns() // 1000
    return f"{micros:020d}-{hashlib.sha1(base_dir.encode()).hexdigest()[:8]}"


def _steps(spark: SparkSession, base_dir: str, at: dt.datetime | None, as_of: dt.date | None,
           read: Callable[[str], DataFrame]) -> list[tuple[str, Callable[[], DataFrame]]]:
    return [
        ("bronze_nyc_taxi_yellow", lambda: land(read_feed(spark, base_dir, "trip_records"), at)),
        ("bronze_worldbank_gdp", lambda: bronze_indicator_rows(spark, base_dir, at)),
        ("bronze_ecb_fx", lambda: bronze_rates_rows(spark, base_dir, at, as_of)),
        ("silver_nyc_taxi", lambda: clean_zone_trips(read("bronze_nyc_taxi_yellow"), at)),
        ("silver_worldbank_gdp", lambda: with_growth(read("bronze_worldbank_gdp"), at)),
        ("silver_ecb_fx", lambda: silver_rates_from(read("bronze_ecb_fx"), at)),
        ("dim_date", lambda: dim_date(spark)),
        ("fact_taxi_daily", lambda: fact_from_trips(read("silver_nyc_taxi"), at)),
        ("fact_taxi_daily_enriched", lambda: enrich_fact(read("fact_taxi_daily")).select(*ENRICHED_COLUMNS)),
    ]


def run_full_refresh(spark: SparkSession, base_dir: str, store: TableStore, at: dt.datetime | None = None,
                     run_id: str | None = None, as_of: dt.date | None = RUN_DATE) -> DataFrame:
    """Write the nine tables of one run under ``store`` and return ``(table_name, row_count)``."""
    run = run_id or run_id_for(at, base_dir)

    def read(name: str) -> DataFrame:
        df = store.read(name, run)
        if df is None:
            raise RuntimeError(f"table {name} of run {run} is missing")
        return df

    for name, build in _steps(spark, base_dir, at, as_of, read):
        written = store.current_path(name, run)
        if written is not None:
            store.register(name, written)
            log.info("run %s: %s already written, skipped", run, name)
            continue
        result = store.write(build(), name, run)
        log.info("run %s: wrote %s (%s rows)", run, name, result.rows)
        if name == "fact_taxi_daily":
            _check_fact(read("silver_nyc_taxi"), read("fact_taxi_daily"))

    tables = {name: store.read(name, run) for name in TABLE_ORDER}
    return table_row_counts(spark, tables)


def _check_fact(silver: DataFrame, fact: DataFrame) -> None:
    """The fact's trip counts must add up to the cleaned trips."""
    cleaned = silver.count()
    counted = fact.agg(F.sum("trip_count")).first()[0] or 0
    if cleaned != counted:
        raise RuntimeError(f"fact trip counts add up to {counted}, but {cleaned} trips were cleaned")


def full_refresh(spark: SparkSession, base_dir: str, at: dt.datetime | None = None,
                 run_id: str | None = None, catalog: bool | None = None,
                 as_of: dt.date | None = RUN_DATE) -> DataFrame:
    """Rebuild the nine layered tables in the session's warehouse and report their row counts.

    Pass the ``run_id`` (or pinned clock ``at``) of a stopped run to complete it.
    With ``catalog`` the nine names are kept as external catalog tables that
    point at the newest versions.  Rates cover the 365 days before ``as_of``, today when None.
    """
    store = warehouse(spark, catalog)
    return run_full_refresh(spark, base_dir, store, at, run_id, as_of)


def published_tables_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the nine tables in the catalog and reconcile each layer, read by name, with the one before."""
    store = warehouse(spark, catalog=True)
    run_full_refresh(spark, base_dir, store)
    raw = read_feed(spark, base_dir, "trip_records")
    named = {name: spark.read.table(store.catalog_name(name)) for name in TABLE_ORDER}

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    silver, fact, rates = named["silver_nyc_taxi"], named["fact_taxi_daily"], named["bronze_ecb_fx"]
    days = F.datediff(F.max("date"), F.min("date")) + 1
    checks = {
        "trips_landed": (rows(raw), rows(named["bronze_nyc_taxi_yellow"])),
        "trips_cleaned": (raw.agg(F.count_if(all_pass(zone_trip_rules())).alias("n")), rows(silver)),
        "trips_in_fact": (rows(silver), fact.agg(F.coalesce(F.sum("trip_count"), F.lit(0)).alias("n"))),
        "fact_labelled": (rows(fact), rows(named["fact_taxi_daily_enriched"])),
        "gdp_kept": (rows(named["bronze_worldbank_gdp"]), rows(named["silver_worldbank_gdp"])),
        "rate_days": (rates.agg(F.coalesce(days, F.lit(0)).cast("long").alias("n")), rows(named["silver_ecb_fx"])),
        "calendar_days": (spark.range(1).select(F.lit((CALENDAR_END - CALENDAR_START).days + 1).cast("long").alias("n")),
                          rows(named["dim_date"])),
    }
    counts = [side.select(F.lit(name).alias("check_name"), F.lit(actual).alias("actual"), "n")
              for name, sides in checks.items() for actual, side in enumerate(sides)]
    counted = reduce(DataFrame.unionByName, counts).groupBy("check_name").agg(
        F.max(F.when(F.col("actual") == 0, F.col("n"))).alias("expected_count"),
        F.max(F.when(F.col("actual") == 1, F.col("n"))).alias("actual_count"))
    return counted.withColumn("passed", F.col("expected_count") == F.col("actual_count"))
