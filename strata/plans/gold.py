"""Reporting tables: calendar dimension, daily trip fact, payment labels and fact reports.

The fact has one row per pickup day and payment code, so it stays small
however many trips feed it (days x codes).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.codes import (
    REPORT_PAYMENT_DESCRIPTION_DEFAULT,
    REPORT_PAYMENT_DESCRIPTIONS,
    REPORT_PAYMENT_NAME_DEFAULT,
    REPORT_PAYMENT_NAMES,
    decode_codes,
)
from strata.functions.keys import surrogate_key
from strata.functions.numeric import exact_sum
from strata.operators.aggregates import FACT_MEASURES, daily_aggregate, payment_summary
from strata.operators.calendar import (
    date_key_in_range,
    date_spine,
    dim_date_from,
    spine_between,
)
from strata.operators.cleaning import run_time
from strata.operators.timeseries import date_bounds
from strata.plans.trips import valid_gps_trips, valid_trips
from strata.sources.readers import read_feed
from strata.sources.tables import TableStore, warehouse

log = logging.getLogger(__name__)

# The reporting calendar: first and last day of the date dimension.
CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

FACT_COLUMNS = ["pickup_date", "payment_type", *FACT_MEASURES,
                "fact_ingestion_timestamp", "taxi_fact_key", "date_id"]
ENRICHED_COLUMNS = [*FACT_COLUMNS, "payment_type_name", "payment_description"]


# Jobs of this module that take (spark, base_dir).
JOBS = (
    "fact_daily",
    "fact_daily_enriched",
    "fact_daily_geo",
    "fact_daily_geo_enriched",
    "dim_date_trip_span",
    "payment_summary_report",
    "monthly_payment_revenue",
    "weekday_profile",
    "fact_calendar_misses",
)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar dimension, one row per day from ``start`` to ``end``."""
    return dim_date_from(date_spine(spark, start, end))


def fact_from_trips(valid: DataFrame, at: dt.datetime | None = None, start: dt.date = CALENDAR_START,
                    end: dt.date = CALENDAR_END) -> DataFrame:
    """The daily fact by pickup day and payment code from cleaned trips.

    ``date_id`` is the calendar key when the day lies in ``start..end``
    (a range test, so the fact is never joined), else NULL.
    """
    agg = daily_aggregate(valid, ["payment_type"])
    return agg.withColumns({
        "fact_ingestion_timestamp": run_time(at),
        "taxi_fact_key": surrogate_key("pickup_date", "payment_type"),
        "date_id": date_key_in_range(F.col("pickup_date"), start, end),
    }).select(*FACT_COLUMNS)


def enrich_fact(fact: DataFrame) -> DataFrame:
    """Add the reporting payment name and description."""
    code = F.col("payment_type")
    return fact.withColumns({
        "payment_type_name": decode_codes(code, REPORT_PAYMENT_NAMES, REPORT_PAYMENT_NAME_DEFAULT),
        "payment_description": decode_codes(code, REPORT_PAYMENT_DESCRIPTIONS, REPORT_PAYMENT_DESCRIPTION_DEFAULT),
    })


def build_fact_tables(spark: SparkSession, valid: DataFrame, store: TableStore, at: dt.datetime | None = None,
                      run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write ``dim_date``, then ``fact_taxi_daily``, then ``fact_taxi_daily_enriched``.

    The enriched table is built from the fact written in the same call, and
    the fact's trip counts must add up to the number of cleaned trips.
    """
    store.write(dim_date(spark), "dim_date", run_id)
    cleaned = Observation("cleaned_trips")
    fact_obs = Observation("fact_trips")
    fact = fact_from_trips(valid.observe(cleaned, F.count(F.lit(1)).alias("rows")), at)
    fact = fact.observe(fact_obs, F.sum("trip_count").alias("trips"))
    written = store.write(fact, "fact_taxi_daily", run_id)
    kept, counted = cleaned.get.get("rows"), fact_obs.get.get("trips") or 0
    if kept is not None and kept != counted:
        raise RuntimeError(f"fact trip counts add up to {counted}, but {kept} trips were cleaned")
    fact_df = spark.read.parquet(written.path)
    enriched = store.write(enrich_fact(fact_df).select(*ENRICHED_COLUMNS), "fact_taxi_daily_enriched", run_id)
    return fact_df, spark.read.parquet(enriched.path)


def fact_daily(spark: SparkSession, base_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Build and write the daily trip fact keyed to the calendar (after the calendar)."""
    store = warehouse(spark)
    fact, _ = build_fact_tables(spark, valid_trips(read_feed(spark, base_dir, "trip_records")), store, at)
    return fact


def fact_daily_enriched(spark: SparkSession, base_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """The daily fact of this run with the reporting payment labels."""
    store = warehouse(spark)
    _, enriched = build_fact_tables(spark, valid_trips(read_feed(spark, base_dir, "trip_records")), store, at)
    return enriched


def fact_daily_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily fact by pickup day and payment code from the GPS-coded cleaning variant."""
    valid = valid_gps_trips(read_feed(spark, base_dir, "gps_trip_records"))
    agg = daily_aggregate(valid, ["payment_type"])
    return agg.withColumn("date_id", date_key_in_range(F.col("pickup_date"), CALENDAR_START, CALENDAR_END))


def fact_daily_geo_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily fact of GPS-coded trips with the reporting payment labels, to compare both fleets side by side."""
    return enrich_fact(fact_daily_geo(spark, base_dir))


def dim_date_trip_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar over exactly the span of valid pickup dates, stray years included.

    The span comes from a one-row aggregate kept in the plan; the days are
    generated from it on the executors.
    """
    valid = valid_trips(read_feed(spark, base_dir, "trip_records"))
    return dim_date_from(spine_between(date_bounds(valid, "pickup_date")))


# ---------------------------------------------------------------- fact reports

def _fact_of_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_fact(fact_from_trips(valid_trips(read_feed(spark, base_dir, "trip_records"))))


def payment_summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and revenue per payment type from the enriched fact, highest revenue first."""
    return payment_summary(_fact_of_run(spark, base_dir))


def monthly_payment_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched fact rolled up to calendar month and payment name through the calendar."""
    fact = _fact_of_run(spark, base_dir)
    joined = fact.join(dim_date(spark), "date_id", "inner")
    return joined.groupBy("year", "month", "month_name", "payment_type_name").agg(
        F.sum("trip_count").alias("total_trips"), exact_sum("total_revenue").alias("total_revenue"))


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and revenue per day of week through the calendar, weekends flagged."""
    fact = _fact_of_run(spark, base_dir)
    per_day = fact.join(dim_date(spark), "date_id", "inner").groupBy("day_of_week", "day_name", "is_weekend").agg(
        F.sum("trip_count").alias("total_trips"), exact_sum("total_revenue").alias("total_revenue"))
    return per_day.withColumn("avg_revenue_per_trip", F.try_divide(F.col("total_revenue"), F.col("total_trips")))


def fact_calendar_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows whose pickup day lies outside the calendar, so stray clocks show up."""
    fact = _fact_of_run(spark, base_dir)
    return fact.filter(F.col("date_id").isNull()).select("pickup_date", "payment_type", "trip_count")


# ---------------------------------------------------------------- DuckDB statements

FACT_CTE = """
with valid as (
  select *, cast(tpep_pickup_datetime as date) as pickup_date
  from trip_records
  where tpep_pickup_datetime is not null and tpep_dropoff_datetime is not null
    and tpep_pickup_datetime < tpep_dropoff_datetime
    and total_amount > 0 and passenger_count > 0 and trip_distance >= 0
), fact as (
  select pickup_date, payment_type, count(*) as trip_count,
         cast(sum(cast(total_amount as decimal(18,2))) as double) as total_revenue,
         case when pickup_date between date '2019-01-01' and date '2026-12-31'
              then cast(strftime(pickup_date, '%Y%m%d') as integer) end as date_id,
         case payment_type when 1 then 'Credit Card' when 2 then 'Cash' when 3 then 'No Charge'
              when 4 then 'Dispute' when 5 then 'Unknown' when 6 then 'Voided Trip' else 'Other' end
           as payment_type_name
  from valid group by pickup_date, payment_type
)
"""

PAYMENT_SUMMARY_SQL = FACT_CTE + """
select payment_type, payment_type_name, sum(trip_count) as total_trips,
       cast(sum(cast(total_revenue as decimal(18,2))) as double) as total_revenue
from fact group by all order by total_revenue desc, payment_type nulls first
"""

MONTHLY_PAYMENT_REVENUE_SQL = FACT_CTE + """
select cast(year(pickup_date) as integer) as year, cast(month(pickup_date) as integer) as month,
       monthname(pickup_date) as month_name, payment_type_name, sum(trip_count) as total_trips,
       cast(sum(cast(total_revenue as decimal(18,2))) as double) as total_revenue
from fact where date_id is not null group by all
"""

WEEKDAY_PROFILE_SQL = FACT_CTE + """
select day_of_week, day_name, is_weekend, total_trips, total_revenue, total_revenue / total_trips as avg_revenue_per_trip
from (select cast(dayofweek(pickup_date) + 1 as integer) as day_of_week, dayname(pickup_date) as day_name,
             cast(case when dayofweek(pickup_date) in (0, 6) then 1 else 0 end as integer) as is_weekend,
             sum(trip_count) as total_trips,
             cast(sum(cast(total_revenue as decimal(18,2))) as double) as total_revenue
      from fact where date_id is not null group by all)
"""

FACT_CALENDAR_MISSES_SQL = FACT_CTE + """
select pickup_date, payment_type, trip_count from fact where date_id is null
"""

DIM_DATE_TRIP_SPAN_SQL = """
with valid as (
  select cast(tpep_pickup_datetime as date) as d
  from trip_records
  where tpep_pickup_datetime is not null and tpep_dropoff_datetime is not null
    and tpep_pickup_datetime < tpep_dropoff_datetime
    and total_amount > 0 and passenger_count > 0 and trip_distance >= 0
), days as (
  select cast(unnest(generate_series(min(d), max(d), interval 1 day)) as date) as calendar_date from valid
)
select cast(strftime(calendar_date, '%Y%m%d') as integer) as date_id, calendar_date,
       cast(year(calendar_date) as integer) as year, cast(month(calendar_date) as integer) as month,
       cast(day(calendar_date) as integer) as day, cast(quarter(calendar_date) as integer) as quarter,
       cast(dayofweek(calendar_date) + 1 as integer) as day_of_week,
       cast(weekofyear(calendar_date) as integer) as week_of_year,
       cast(dayofyear(calendar_date) as integer) as day_of_year,
       monthname(calendar_date) as month_name, dayname(calendar_date) as day_name,
       cast(case when dayofweek(calendar_date) in (0, 6) then 1 else 0 end as integer) as is_weekend
from days
"""


def _fact_measures_sql(source: str, measures: str) -> str:
    return f"""
with valid as (
  select *, cast(tpep_pickup_datetime as date) as pickup_date,
         round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) as trip_duration_minutes
  from {source}
)
select pickup_date, payment_type, {measures}
from valid group by pickup_date, payment_type
"""


def _xsum(col: str) -> str:
    return f"cast(sum(cast({col} as decimal(18,2))) as double)"


FACT_KEY_SQL = ("cast('0x' || left(md5(coalesce(cast(pickup_date as varchar), '<null>') || '|' || "
                "coalesce(cast(payment_type as varchar), '<null>')), 15) as bigint)")
DATE_ID_SQL = ("case when pickup_date between date '2019-01-01' and date '2026-12-31' "
               "then cast(strftime(pickup_date, '%Y%m%d') as integer) end")

FACT_DAILY_GEO_SQL = _fact_measures_sql(
    """(select * from gps_trip_records
        where coalesce(pickup_longitude between -74.05 and -73.75 and pickup_latitude between 40.58 and 40.90
                       and dropoff_longitude between -74.05 and -73.75 and dropoff_latitude between 40.58 and 40.90,
                       false)
          and tpep_pickup_datetime < tpep_dropoff_datetime and total_amount > 0 and passenger_count > 0)""",
    f"""count(*) as trip_count, {_xsum('passenger_count')} as total_passengers,
       {_xsum('trip_distance')} as total_distance_miles, {_xsum('trip_distance')} / count(*) as avg_trip_distance,
       {_xsum('fare_amount')} as total_fare_amount, {_xsum('tip_amount')} as total_tip_amount,
       {_xsum('tolls_amount')} as total_tolls_amount, {_xsum('total_amount')} as total_revenue,
       {_xsum('total_amount')} / count(*) as avg_revenue_per_trip,
       {_xsum('trip_duration_minutes')} / count(*) as avg_trip_duration_min,
       min(tpep_pickup_datetime) as first_trip_time, max(tpep_pickup_datetime) as last_trip_time,
       {DATE_ID_SQL} as date_id""",
)

VALID_ZONE_TRIPS_SQL = """(select * from trip_records
        where tpep_pickup_datetime is not null and tpep_dropoff_datetime is not null
          and tpep_pickup_datetime < tpep_dropoff_datetime
          and total_amount > 0 and passenger_count > 0 and trip_distance >= 0)"""

MERGED_FACT_SQL = _fact_measures_sql(
    VALID_ZONE_TRIPS_SQL,
    f"""count(*) as trip_count, {_xsum('passenger_count')} as total_passengers,
       {_xsum('trip_distance')} as total_distance_miles, {_xsum('total_amount')} as total_revenue,
       {_xsum('total_amount')} / count(*) as avg_revenue_per_trip,
       {_xsum('trip_duration_minutes')} / count(*) as avg_trip_duration_min,
       min(tpep_pickup_datetime) as first_trip_time, max(tpep_pickup_datetime) as last_trip_time,
       {FACT_KEY_SQL} as taxi_fact_key, {DATE_ID_SQL} as date_id""",
)

# The daily fact without its run stamp.
FACT_DAILY_UNSTAMPED_SQL = _fact_measures_sql(
    VALID_ZONE_TRIPS_SQL,
    f"""count(*) as trip_count, {_xsum('passenger_count')} as total_passengers,
       {_xsum('trip_distance')} as total_distance_miles, {_xsum('trip_distance')} / count(*) as avg_trip_distance,
       {_xsum('fare_amount')} as total_fare_amount, {_xsum('tip_amount')} as total_tip_amount,
       {_xsum('tolls_amount')} as total_tolls_amount, {_xsum('total_amount')} as total_revenue,
       {_xsum('total_amount')} / count(*) as avg_revenue_per_trip,
       {_xsum('trip_duration_minutes')} / count(*) as avg_trip_duration_min,
       min(tpep_pickup_datetime) as first_trip_time, max(tpep_pickup_datetime) as last_trip_time,
       {FACT_KEY_SQL} as taxi_fact_key, {DATE_ID_SQL} as date_id""",
)

# The enriched daily fact without its run stamp.
FACT_DAILY_ENRICHED_UNSTAMPED_SQL = f"""
select *,
       case payment_type when 1 then 'Credit Card' when 2 then 'Cash' when 3 then 'No Charge'
            when 4 then 'Dispute' when 5 then 'Unknown' when 6 then 'Voided Trip' else 'Other' end
         as payment_type_name,
       case payment_type when 1 then 'Standard credit card payment' when 2 then 'Cash payment'
            when 3 then 'No charge for trip' when 4 then 'Payment disputed' when 5 then 'Payment type not recorded'
            when 6 then 'Trip was voided' else 'Unknown payment type' end as payment_description
from ({FACT_DAILY_UNSTAMPED_SQL})
"""
