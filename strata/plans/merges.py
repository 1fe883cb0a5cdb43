"""Merge jobs: keep keyed tables current by merging new input instead of rebuilding them.

``merge_trip_batch`` adds a batch of trips to running totals per pickup day and
payment code.  Counts, sums, minima and maxima all merge, so each trip is read once,
late rows land in their day's group, and no trip is stored a second time.

``merge_trip_files`` keeps totals per landed file and day, which tell how each file
changed the days before it.

``merge_rate_rows`` merges downloaded rate files into a keyed rate table, in
which every key keeps its latest download, so files may arrive in any order
and more than once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import surrogate_key
from strata.functions.numeric import exact_sum, known
from strata.operators.calendar import date_key_in_range
from strata.operators.cleaning import all_pass, dedupe_latest, zone_trip_rules
from strata.operators.merge import upsert
from strata.plans.gold import CALENDAR_END, CALENDAR_START
from strata.plans.rates import as_series, typed_rates
from strata.plans.trips import PICKUP, valid_trips
from strata.sources.readers import feed_path, read_feed
from strata.sources.schemas import TRIP_RECORDS
from strata.sources.storage import job_dir
from strata.sources.tables import TableStore
from strata.streaming.trips import run_per_batch, trip_stream

log = logging.getLogger(__name__)

FACT_KEYS = ["pickup_date", "payment_type"]
MERGED_FACT_MEASURES = ["trip_count", "total_passengers", "total_distance_miles", "total_revenue",
                        "avg_revenue_per_trip", "avg_trip_duration_min", "first_trip_time", "last_trip_time"]
MERGED_FACT_COLUMNS = [*FACT_KEYS, *MERGED_FACT_MEASURES, "taxi_fact_key", "date_id"]
# Trip columns whose sum and number of known values are kept for each group.
SUMMED = ["passenger_count", "trip_distance", "total_amount", "trip_duration_minutes"]

RATE_KEYS = ["base_currency", "target_currency", "date"]
RATE_TABLE_COLUMNS = [*RATE_KEYS, "exchange_rate", "source_file"]
# Kept with each rate to tell which of two downloads is the later one.
RATE_ORIGIN = ["downloaded_at", "line_number"]


# Jobs of this module that take (spark, base_dir).
JOBS = (
    "fact_daily_merge",
    "daily_restatement_log",
    "fx_rates_merge",
)


# ---------------------------------------------------------------- daily fact

def group_totals(valid: DataFrame) -> DataFrame:
    """What cleaned trips add to the totals of each pickup day and payment code."""
    return valid.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        *[exact_sum(c).alias(f"sum_{c}") for c in SUMMED],
        *[F.count(known(c)).alias(f"n_{c}") for c in SUMMED],
        F.min(PICKUP).alias("first_trip_time"),
        F.max(PICKUP).alias("last_trip_time"),
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """Totals of the same group added up."""
    return totals.groupBy(*FACT_KEYS).agg(
        F.sum("trip_count").alias("trip_count"),
        *[exact_sum(f"sum_{c}").alias(f"sum_{c}") for c in SUMMED],
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in SUMMED],
        F.min("first_trip_time").alias("first_trip_time"),
        F.max("last_trip_time").alias("last_trip_time"),
    )


def fact_from_totals(totals: DataFrame) -> DataFrame:
    """The daily fact that running totals stand for."""
    def mean(column: str):
        return F.try_divide(F.col(f"sum_{column}"), F.col(f"n_{column}").cast("double"))

    return totals.withColumns({
        "total_passengers": F.col("sum_passenger_count"),
        "total_distance_miles": F.col("sum_trip_distance"),
        "total_revenue": F.col("sum_total_amount"),
        "avg_revenue_per_trip": mean("total_amount"),
        "avg_trip_duration_min": mean("trip_duration_minutes"),
        "taxi_fact_key": surrogate_key(*FACT_KEYS),
        "date_id": date_key_in_range(F.col("pickup_date"), CALENDAR_START, CALENDAR_END),
    }).select(*MERGED_FACT_COLUMNS)


def merge_trip_batch(spark: SparkSession, store: TableStore, raw_batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge one batch of raw zone-coded trips into the daily fact kept in ``store``; returns the fact.

    A batch whose ``batch_id`` is merged already changes nothing.  The totals hold one
    small row per day and payment code, so writing them anew costs little.
    """
    if store.current_path("daily_trip_groups", batch_id) is not None:
        log.info("batch %s already merged", batch_id)
    else:
        totals = group_totals(valid_trips(raw_batch))
        current = store.read("daily_trip_groups")
        store.write(totals if current is None else add_totals(current.unionByName(totals)), "daily_trip_groups", batch_id)
    return fact_from_totals(store.read("daily_trip_groups"))


def merge_landed_trips(spark: SparkSession, source: str, store: TableStore, checkpoint_dir: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Merge the trip files under ``source`` that earlier runs have not merged; returns the fact."""
    options = {} if files_per_batch is None else {"max_files_per_trigger": files_per_batch}
    run_per_batch(trip_stream(spark, source, **options),
                  lambda batch, number: merge_trip_batch(spark, store, batch, f"b{number}"), checkpoint_dir)
    totals = store.read("daily_trip_groups")
    if totals is None:  # nothing has landed yet
        totals = group_totals(valid_trips(spark.createDataFrame([], TRIP_RECORDS)))
    return fact_from_totals(totals)


def fact_daily_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily trip fact, kept current by merging newly landed trip files into it."""
    source = feed_path(base_dir, "trip_records")
    root = job_dir(spark, "fact_daily_merge", source, "totals")
    return merge_landed_trips(spark, source, TableStore(spark, f"{root}/tables"), f"{root}/checkpoint")


# ---------------------------------------------------------------- restatements

def merge_trip_files(store: TableStore, landed: DataFrame) -> DataFrame:
    """Merge landed trip files into daily totals; returns what each file added to each day.

    ``trip_file_days`` keeps one row per file and pickup day with a valid trip, and
    ``daily_trip_totals`` the current totals per day.  A file merged again replaces its
    own rows, so nothing changes.  Files count in the order in which they landed,
    also when they are merged in another.
    """
    valid = all_pass(zone_trip_rules())
    per_day = landed.groupBy("source_file", F.to_date(PICKUP).alias("pickup_date")).agg(
        F.min("landed_at").alias("landed_at"),
        F.count_if(valid).alias("added_trips"),
        exact_sum(F.when(valid, F.col("total_amount"))).alias("added_revenue"),
    )
    files = (per_day.withColumn("landed_at", F.min("landed_at").over(Window.partitionBy("source_file")))
             .where("added_trips > 0"))
    store.write(upsert(store.read("trip_file_days"), files, ["source_file"]), "trip_file_days")
    merged = store.read("trip_file_days")
    store.write(merged.groupBy("pickup_date").agg(F.sum("added_trips").alias("trip_count"),
                                                  exact_sum("added_revenue").alias("total_revenue")), "daily_trip_totals")
    arrived = Window.partitionBy("pickup_date").orderBy("landed_at", "source_file")
    so_far = arrived.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.select(
        "source_file",
        "landed_at",
        "pickup_date",
        "added_trips",
        "added_revenue",
        F.sum("added_trips").over(so_far).alias("trips_so_far"),
        exact_sum("added_revenue", over=so_far).alias("revenue_so_far"),
        (F.row_number().over(arrived) > 1).alias("restated"),
    )


def daily_restatement_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day that each landed trip file adds to or restates, with the day's totals so far."""
    store = TableStore(spark, f"{job_dir(spark, 'daily_restatement_log', base_dir)}/tables")
    return merge_trip_files(store, read_feed(spark, base_dir, "landed_trip_records"))


DAILY_RESTATEMENT_LOG_SQL = """
with files as (select source_file, min(landed_at) as landed_at from landed_trip_records group by source_file),
added as (
  select source_file, cast(tpep_pickup_datetime as date) as pickup_date, count(*) as added_trips,
         sum(cast(total_amount as decimal(18,2))) as added
  from landed_trip_records
  where tpep_pickup_datetime < tpep_dropoff_datetime and total_amount > 0 and passenger_count > 0 and trip_distance >= 0
  group by all
)
select source_file, landed_at, pickup_date, added_trips, cast(added as double) as added_revenue,
       cast(sum(added_trips) over w as bigint) as trips_so_far, cast(sum(added) over w as double) as revenue_so_far,
       row_number() over w > 1 as restated
from added join files using (source_file)
window w as (partition by pickup_date order by landed_at, source_file rows unbounded preceding)
"""


# ---------------------------------------------------------------- rate table

def merge_rate_rows(spark: SparkSession, store: TableStore, raw_rows: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Merge the raw rows of downloaded files into the keyed rate table.

    Each key keeps the row of its latest download, whatever order files arrive in:
    the table remembers where each rate came from, so merging a file again or an
    older one later changes nothing.  Rows whose date is not ``yyyy-MM-dd`` are skipped.
    """
    rows = as_series(typed_rates(raw_rows).filter(F.col("date").isNotNull())).select(*RATE_TABLE_COLUMNS, *RATE_ORIGIN)
    current = store.read("merged_fx_rates")
    if current is not None:
        rows = rows.unionByName(current)
    latest = dedupe_latest(rows, RATE_KEYS, ["downloaded_at", "source_file", "line_number"])
    store.write(latest.select(*RATE_TABLE_COLUMNS, *RATE_ORIGIN), "merged_fx_rates", batch_id)
    return store.read("merged_fx_rates").select(*RATE_TABLE_COLUMNS)


def fx_rates_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every downloaded rate file into the keyed rate table, later downloads winning."""
    store = TableStore(spark, f"{job_dir(spark, 'fx_rates_merge', base_dir)}/tables")
    return merge_rate_rows(spark, store, read_feed(spark, base_dir, "rate_observations"))


FX_RATES_MERGE_SQL = r"""
with typed as (
  select source_file, line_number, downloaded_at, CURRENCY as base_currency, CURRENCY_DENOM as target_currency,
         case when regexp_matches(TIME_PERIOD, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              then cast(try_strptime(TIME_PERIOD, '%Y-%m-%d') as date) end as date,
         case when regexp_matches(trim(OBS_VALUE), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              then cast(trim(OBS_VALUE) as double) end as exchange_rate
  from rate_observations
)
select base_currency, target_currency, date, exchange_rate, source_file from (
  select *, row_number() over (partition by base_currency, target_currency, date
                               order by downloaded_at desc, source_file desc, line_number desc) as rn
  from typed where date is not null) where rn = 1
"""
