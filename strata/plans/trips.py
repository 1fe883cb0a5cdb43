"""Trip jobs: landing, the two cleaning variants, quarantines and trip reports.

The transforms (``land``, ``clean_zone_trips`` ...) take and return
DataFrames.  The jobs of the form ``job(spark, base_dir)`` read the raw
feeds under ``base_dir`` and return their result; the table jobs also write
their table to the warehouse of the session (see ``strata.sources.storage``).

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
feed tables; the tests compare each job with its statement.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.codes import (
    CLEAN_PAYMENT_DEFAULT,
    CLEAN_PAYMENT_LABELS,
    TRIP_LENGTH_BOUNDS,
    TRIP_LENGTH_DEFAULT,
    bucketize,
    decode_codes,
)
from strata.functions.numeric import exact_sum, pct, scaled_units
from strata.functions.temporal import CITY_BOX, duration_minutes, in_box
from strata.operators.aggregates import trip_measures
from strata.operators.cleaning import (
    all_pass,
    filter_bbox,
    filter_valid,
    gps_trip_rules,
    quarantine,
    rule_failure_counts,
    run_time,
    zone_trip_rules,
)
from strata.operators.ranking import ranked_top_n
from strata.sources.readers import read_feed
from strata.sources.schemas import GPS_TRIP_COLUMNS, TRIP_COLUMNS
from strata.sources.tables import TableStore, warehouse

log = logging.getLogger(__name__)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

SILVER_ZONE_COLUMNS = [
    "VendorID", PICKUP, DROPOFF, "pickup_date", "pickup_hour", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "payment_type_desc", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "congestion_surcharge", "Airport_fee",
    "total_amount", "trip_duration_minutes", "trip_type", "ingestion_timestamp",
    "silver_processed_timestamp",
]

SILVER_GPS_COLUMNS = [
    "VendorID", PICKUP, DROPOFF, "pickup_date", "pickup_hour", "passenger_count",
    "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "payment_type", "payment_type_desc", "fare_amount", "tip_amount",
    "tolls_amount", "total_amount", "trip_duration_minutes", "trip_type",
    "ingestion_timestamp", "silver_processed_timestamp",
]


# ---------------------------------------------------------------- transforms

# Jobs of this module that take (spark, base_dir).
JOBS = (
    "bronze_trips",
    "bronze_gps_trips",
    "silver_trips",
    "silver_trips_geo",
    "trip_quarantine",
    "gps_trip_quarantine",
    "rejection_rate_report",
    "rejection_by_rule",
    "daily_rejection_rate",
    "gps_box_rejections",
    "trip_exact_repeats",
    "hourly_demand",
    "zone_hour_profile",
    "zone_pair_flows",
    "zone_daily_fact",
    "top_pickup_zones",
    "vendor_daily_summary",
    "trip_type_mix",
    "tip_share_by_payment",
    "airport_fee_audit",
    "fare_component_check",
    "daily_net_revenue",
    "approx_daily_zone_coverage",
    "approx_distinct_routes",
    "approx_duration_quantiles",
    "approx_fare_quantiles_by_payment",
)


def land(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The raw rows unchanged, with the landing time as ``ingestion_timestamp``."""
    return raw.withColumn("ingestion_timestamp", run_time(at))


def enrichments() -> dict[str, Column]:
    """Derived trip columns: duration, pickup day and hour, length class, payment label."""
    duration = duration_minutes(F.col(PICKUP), F.col(DROPOFF))
    return {
        "trip_duration_minutes": duration,
        "pickup_date": F.to_date(F.col(PICKUP)),
        "pickup_hour": F.hour(F.col(PICKUP)),
        "trip_type": bucketize(duration),
        "payment_type_desc": decode_codes(F.col("payment_type"), CLEAN_PAYMENT_LABELS, CLEAN_PAYMENT_DEFAULT),
    }


def enrich_trips(df: DataFrame) -> DataFrame:
    return df.withColumns(enrichments())


def valid_trips(raw: DataFrame) -> DataFrame:
    """Zone-coded trips that pass every cleaning rule, with the derived trip columns."""
    return enrich_trips(filter_valid(raw, zone_trip_rules()))


def valid_gps_trips(raw: DataFrame, lon=CITY_BOX["lon"], lat=CITY_BOX["lat"]) -> DataFrame:
    """GPS-coded trips inside the box that pass every cleaning rule, with the derived columns."""
    return enrich_trips(filter_valid(filter_bbox(raw, lon=lon, lat=lat), gps_trip_rules(lon, lat)))


def clean_zone_trips(bronze: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The cleaned zone-coded trip table from landed rows."""
    return valid_trips(bronze).withColumn("silver_processed_timestamp", run_time(at)).select(*SILVER_ZONE_COLUMNS)


def clean_gps_trips(bronze: DataFrame, at: dt.datetime | None = None, lon=CITY_BOX["lon"],
                    lat=CITY_BOX["lat"]) -> DataFrame:
    """The cleaned GPS-coded trip table from landed rows."""
    return (valid_gps_trips(bronze, lon, lat)
            .withColumn("silver_processed_timestamp", run_time(at))
            .select(*SILVER_GPS_COLUMNS))


def box_status(df: DataFrame) -> Column:
    pickup_in = in_box(F.col("pickup_longitude"), F.col("pickup_latitude"))
    dropoff_in = in_box(F.col("dropoff_longitude"), F.col("dropoff_latitude"))
    return (F.when(pickup_in & dropoff_in, "both_inside")
            .when(dropoff_in, "pickup_outside")
            .when(pickup_in, "dropoff_outside")
            .otherwise("both_outside"))


# ---------------------------------------------------------------- table jobs

def _store(spark: SparkSession) -> TableStore:
    return warehouse(spark)


def bronze_trips(spark: SparkSession, base_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Land the zone-coded trip feed unchanged with an ingestion stamp as ``bronze_nyc_taxi_yellow``."""
    result = _store(spark).write(land(read_feed(spark, base_dir, "trip_records"), at), "bronze_nyc_taxi_yellow")
    log.info("landed %s trip rows", result.rows)
    return spark.read.parquet(result.path)


def bronze_gps_trips(spark: SparkSession, base_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Land the GPS-coded trip feed unchanged with an ingestion stamp as ``bronze_nyc_taxi_gps``."""
    result = _store(spark).write(land(read_feed(spark, base_dir, "gps_trip_records"), at), "bronze_nyc_taxi_gps")
    log.info("landed %s GPS trip rows", result.rows)
    return spark.read.parquet(result.path)


def silver_trips(spark: SparkSession, base_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Validate and enrich zone-coded trips into ``silver_nyc_taxi``; logs raw and kept counts."""
    raw_obs = Observation("raw_trips")
    raw = read_feed(spark, base_dir, "trip_records").observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    result = _store(spark).write(clean_zone_trips(land(raw, at), at), "silver_nyc_taxi")
    log.info("cleaned trips: %s raw, %s kept", raw_obs.get.get("rows"), result.rows)
    return spark.read.parquet(result.path)


def silver_trips_geo(spark: SparkSession, base_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Validate GPS-coded trips against the city box into the coordinate variant of the cleaned table."""
    raw = read_feed(spark, base_dir, "gps_trip_records")
    result = _store(spark).write(clean_gps_trips(land(raw, at), at), "silver_nyc_taxi_geo")
    return spark.read.parquet(result.path)


def trip_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw zone-coded trips failing validation, each with every rule it breaks; kept as a table."""
    raw = read_feed(spark, base_dir, "trip_records")
    result = _store(spark).write(quarantine(raw, zone_trip_rules()), "silver_nyc_taxi_quarantine")
    return spark.read.parquet(result.path)


def gps_trip_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw GPS-coded trips failing the coordinate variant's validation, each broken rule named."""
    return quarantine(read_feed(spark, base_dir, "gps_trip_records"), gps_trip_rules())


# ---------------------------------------------------------------- rejection reports

def rejection_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many raw zone-coded trips cleaning removed and their share of the raw count."""
    raw = read_feed(spark, base_dir, "trip_records")
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(_all_zone_rules()).alias("clean_count"),
    )
    return counts.select(
        "raw_count",
        "clean_count",
        (F.col("raw_count") - F.col("clean_count")).alias("removed"),
        pct(F.col("raw_count") - F.col("clean_count"), F.col("raw_count"), 1).alias("removed_pct"),
    )


def _all_zone_rules() -> Column:
    return all_pass(zone_trip_rules())


def rejection_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw zone-coded trips failing each rule (a row may count under several rules)."""
    return rule_failure_counts(read_feed(spark, base_dir, "trip_records"), zone_trip_rules())


def daily_rejection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pickup day: raw rows, rows kept by cleaning, and the share removed."""
    raw = read_feed(spark, base_dir, "trip_records").filter(F.col(PICKUP).isNotNull())
    daily = raw.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(_all_zone_rules()).alias("clean_count"),
    )
    return daily.withColumn(
        "removed_pct", pct(F.col("raw_count") - F.col("clean_count"), F.col("raw_count"), 1)
    )


def gps_box_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPS-coded trips counted by whether pickup and dropoff lie inside the city box."""
    raw = read_feed(spark, base_dir, "gps_trip_records")
    return raw.groupBy(box_status(raw).alias("box_status")).agg(F.count(F.lit(1)).alias("trip_count"))


def trip_exact_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trip rows occurring more than once (all 19 columns equal, NULLs equal), with their copies."""
    raw = read_feed(spark, base_dir, "trip_records")
    return (raw.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


# ---------------------------------------------------------------- trip reports

def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_trips(read_feed(spark, base_dir, "trip_records"))


def hourly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips, revenue and mean duration per pickup day and hour."""
    return _valid(spark, base_dir).groupBy("pickup_date", "pickup_hour").agg(
        *trip_measures(["trip_count", "total_revenue", "avg_trip_duration_min"]))


def zone_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips by pickup zone and hour of day, pooled over all days."""
    return _valid(spark, base_dir).groupBy("PULocationID", "pickup_hour").agg(
        *trip_measures(["trip_count", "avg_trip_distance", "avg_trip_duration_min"]))


def zone_pair_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips per ordered pickup and dropoff zone pair over the whole period."""
    return _valid(spark, base_dir).groupBy("PULocationID", "DOLocationID").agg(
        *trip_measures(["trip_count", "total_revenue", "avg_trip_distance", "avg_trip_duration_min"]))


def zone_daily_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily trip fact by pickup zone; the busiest zone's partial sums merge before the shuffle."""
    return _valid(spark, base_dir).groupBy("pickup_date", "PULocationID").agg(
        *trip_measures(["trip_count", "total_passengers", "total_distance_miles", "total_revenue",
                        "avg_revenue_per_trip", "avg_trip_duration_min"]))


def top_pickup_zones(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` pickup zones with the most valid trips, ranked (ties to the lower zone id)."""
    per_zone = _valid(spark, base_dir).groupBy("PULocationID").agg(
        *trip_measures(["trip_count", "total_revenue"]))
    ranked = ranked_top_n(per_zone, [F.desc("trip_count"), F.asc("PULocationID")], n)
    return ranked.select("rank", "PULocationID", "trip_count", "total_revenue")


def vendor_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid trips, revenue and tips per pickup day and meter vendor."""
    return _valid(spark, base_dir).groupBy("pickup_date", "VendorID").agg(
        *trip_measures(["trip_count", "total_revenue", "total_tip_amount"]))


def trip_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of short, medium and long valid trips and their share of the day.

    One aggregate per day counts every class (one shuffle, combined map-side);
    the counts are then unpivoted into a row per class that occurs.
    """
    classes = [label for _, _, label in TRIP_LENGTH_BOUNDS] + [TRIP_LENGTH_DEFAULT]
    per_day = _valid(spark, base_dir).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("_day_total"),
        *[F.count_if(F.col("trip_type") == label).alias(f"_n{i}") for i, label in enumerate(classes)],
    )
    pairs = ", ".join(f"'{label}', _n{i}" for i, label in enumerate(classes))
    rows = per_day.selectExpr("pickup_date", "_day_total", f"stack({len(classes)}, {pairs}) as (trip_type, trip_count)")
    return rows.filter(F.col("trip_count") > 0).select(
        "pickup_date", "trip_type", "trip_count", pct(F.col("trip_count"), F.col("_day_total"), 2).alias("share_pct"))


def tip_share_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tips against fares per payment type over valid trips."""
    sums = _valid(spark, base_dir).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("tip_amount").alias("total_tip_amount"),
        exact_sum("fare_amount").alias("total_fare_amount"),
    )
    return sums.withColumn("tip_pct", pct(F.rint(F.col("total_tip_amount") * 100), F.rint(F.col("total_fare_amount") * 100), 2))


# ---------------------------------------------------------------- feed quality reports

# Pickup zones where the airport fee applies.
AIRPORT_ZONES = (132, 138)

# Amount columns that make up the amount charged.
CHARGE_COMPONENTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                     "improvement_surcharge", "congestion_surcharge", "Airport_fee")


def airport_fee_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw trips by pickup class (airport zone or not) and airport-fee status, with the fees charged.

    A fee outside the airport zones, or an airport pickup without one, shows a
    meter misconfiguration; a missing fee marks an incomplete meter record.
    """
    raw = read_feed(spark, base_dir, "trip_records")
    fee = F.col("Airport_fee")
    return raw.groupBy(
        F.when(F.col("PULocationID").isin(*AIRPORT_ZONES), "airport").otherwise("other").alias("pickup_class"),
        F.when(fee.isNull(), "missing").when(fee == 0, "not_charged").otherwise("charged").alias("fee_status"),
    ).agg(F.count(F.lit(1)).alias("trip_count"), exact_sum("Airport_fee").alias("total_fee"))


def fare_component_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pickup day, valid trips whose amount charged differs from the sum of its parts.

    Parts are fare, extra, tax, tip, tolls and surcharges (a missing surcharge
    counts as 0), added as whole cents so a cent of difference is a real one.
    """
    parts = None
    for c in CHARGE_COMPONENTS:
        term = scaled_units(F.coalesce(F.col(c), F.lit(0.0)))
        parts = term if parts is None else parts + term
    diff = F.abs(scaled_units("total_amount") - parts)
    return _valid(spark, base_dir).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(diff > 0).alias("mismatched_trips"),
        (F.max(diff) / F.lit(100.0)).alias("max_difference"),
    )


def daily_net_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pickup day: revenue of valid trips, reversals (rows with every amount negated) and the net.

    Cleaning drops reversal rows because their total is negative, so the
    cleaned revenue alone overstates what was kept; the net subtracts them.
    """
    raw = read_feed(spark, base_dir, "trip_records").filter(F.col(PICKUP).isNotNull())
    valid = _all_zone_rules()
    reversal = F.col("total_amount") < 0
    daily = raw.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count_if(valid).alias("valid_trips"),
        exact_sum(F.when(valid, F.col("total_amount"))).alias("valid_revenue"),
        F.count_if(reversal).alias("reversals"),
        exact_sum(F.when(reversal, F.col("total_amount"))).alias("reversed_amount"),
    )
    net = scaled_units(F.coalesce(F.col("valid_revenue"), F.lit(0.0))) + scaled_units(
        F.coalesce(F.col("reversed_amount"), F.lit(0.0)))
    return daily.withColumn("net_revenue", net / F.lit(100.0))


# ---------------------------------------------------------------- approximate reports

# log2 of the HyperLogLog sketch size: about 0.8 % relative standard error once a
# sketch leaves its exact small-count mode, so 5 % is about six standard errors.
HLL_LG_CONFIG_K = 14


def distinct_estimate(value: Column) -> Column:
    """Estimated distinct count of ``value`` with a mergeable HyperLogLog sketch.

    Small groups are counted exactly (the sketch keeps a list of hashed
    coupons until it fills), so a day with few trips is not off by one the
    way a register-only sketch can be; partial sketches merge before the shuffle.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_CONFIG_K))


def zone_pair_key(pickup: str = "PULocationID", dropoff: str = "DOLocationID") -> Column:
    """An ordered pair of zone ids packed into one 64-bit value (pickup high, dropoff low)."""
    low = F.col(dropoff).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(F.col(pickup).cast("long"), 32).bitwiseOR(low)


def approx_daily_zone_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct pickup zones per day."""
    return _valid(spark, base_dir).groupBy("pickup_date").agg(
        distinct_estimate(F.col("PULocationID")).alias("approx_pickup_zones"))


def approx_distinct_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct ordered (pickup, dropoff) zone pairs per day."""
    return _valid(spark, base_dir).groupBy("pickup_date").agg(
        distinct_estimate(zone_pair_key()).alias("approx_routes"))


# Rank error of the quantile sketches is 1/accuracy: 0.1 %, ten times inside a 1 % tolerance.
QUANTILE_ACCURACY = 1000


def approx_duration_quantiles(spark: SparkSession, base_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day, estimated median and 90th percentile of valid trip durations (rank error 1/accuracy)."""
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9], accuracy)
    return (_valid(spark, base_dir).groupBy("pickup_date").agg(q.alias("q"))
            .select("pickup_date", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes")))


def approx_fare_quantiles_by_payment(spark: SparkSession, base_dir: str,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per payment type, estimated median and 95th percentile of the amount charged."""
    q = F.percentile_approx("total_amount", [0.5, 0.95], accuracy)
    return (_valid(spark, base_dir).groupBy("payment_type").agg(q.alias("q"))
            .select("payment_type", F.col("q")[0].alias("p50_total"), F.col("q")[1].alias("p95_total")))


# ---------------------------------------------------------------- DuckDB statements

VALID_TRIPS_CTE = """
with valid as (
  select *,
         cast(tpep_pickup_datetime as date) as pickup_date,
         cast(hour(tpep_pickup_datetime) as integer) as pickup_hour,
         round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2)
           as trip_duration_minutes
  from trip_records
  where tpep_pickup_datetime is not null and tpep_dropoff_datetime is not null
    and tpep_pickup_datetime < tpep_dropoff_datetime
    and total_amount > 0 and passenger_count > 0 and trip_distance >= 0
)
"""


def _xsum(col: str) -> str:
    return f"cast(sum(cast({col} as decimal(18,2))) as double)"


def _xavg(col: str) -> str:
    return f"{_xsum(col)} / count({col})"


HOURLY_DEMAND_SQL = VALID_TRIPS_CTE + f"""
select pickup_date, pickup_hour, count(*) as trip_count, {_xsum('total_amount')} as total_revenue,
       {_xavg('trip_duration_minutes')} as avg_trip_duration_min
from valid group by all
"""

ZONE_HOUR_PROFILE_SQL = VALID_TRIPS_CTE + f"""
select PULocationID, pickup_hour, count(*) as trip_count, {_xavg('trip_distance')} as avg_trip_distance,
       {_xavg('trip_duration_minutes')} as avg_trip_duration_min
from valid group by all
"""

ZONE_PAIR_FLOWS_SQL = VALID_TRIPS_CTE + f"""
select PULocationID, DOLocationID, count(*) as trip_count, {_xsum('total_amount')} as total_revenue,
       {_xavg('trip_distance')} as avg_trip_distance, {_xavg('trip_duration_minutes')} as avg_trip_duration_min
from valid group by all
"""

ZONE_DAILY_FACT_SQL = VALID_TRIPS_CTE + f"""
select pickup_date, PULocationID, count(*) as trip_count, {_xsum('passenger_count')} as total_passengers,
       {_xsum('trip_distance')} as total_distance_miles, {_xsum('total_amount')} as total_revenue,
       {_xavg('total_amount')} as avg_revenue_per_trip, {_xavg('trip_duration_minutes')} as avg_trip_duration_min
from valid group by all
"""

TOP_PICKUP_ZONES_SQL = VALID_TRIPS_CTE + f"""
select cast(row_number() over (order by trip_count desc, PULocationID) as integer) as rank,
       PULocationID, trip_count, total_revenue
from (select PULocationID, count(*) as trip_count, {_xsum('total_amount')} as total_revenue
      from valid group by all)
order by rank limit 10
"""

VENDOR_DAILY_SUMMARY_SQL = VALID_TRIPS_CTE + f"""
select pickup_date, VendorID, count(*) as trip_count, {_xsum('total_amount')} as total_revenue,
       {_xsum('tip_amount')} as total_tip_amount
from valid group by all
"""

TRIP_TYPE_MIX_SQL = VALID_TRIPS_CTE + """
select pickup_date, trip_type, trip_count,
       round(100 * cast(trip_count as double) / sum(trip_count) over (partition by pickup_date), 2) as share_pct
from (select pickup_date,
             case when trip_duration_minutes < 15 then 'short'
                  when trip_duration_minutes <= 45 then 'medium' else 'long' end as trip_type,
             count(*) as trip_count
      from valid group by all)
"""

TIP_SHARE_BY_PAYMENT_SQL = VALID_TRIPS_CTE + f"""
select payment_type, trip_count, total_tip_amount, total_fare_amount,
       case when total_fare_amount <> 0 then round(100 * total_tip_amount / total_fare_amount, 2) end as tip_pct
from (select payment_type, count(*) as trip_count, {_xsum('tip_amount')} as total_tip_amount,
             {_xsum('fare_amount')} as total_fare_amount
      from valid group by all)
"""

ZONE_RULES_SQL = """(tpep_pickup_datetime is not null and tpep_dropoff_datetime is not null
    and tpep_pickup_datetime < tpep_dropoff_datetime and coalesce(total_amount > 0, false)
    and coalesce(passenger_count > 0, false) and coalesce(trip_distance >= 0, false))"""

REJECTION_RATE_SQL = f"""
select raw_count, clean_count, raw_count - clean_count as removed,
       case when raw_count > 0 then round(100 * cast(raw_count - clean_count as double) / raw_count, 1) end as removed_pct
from (select count(*) as raw_count, count(*) filter (where {ZONE_RULES_SQL}) as clean_count from trip_records)
"""

DAILY_REJECTION_RATE_SQL = f"""
select pickup_date, raw_count, clean_count,
       round(100 * cast(raw_count - clean_count as double) / raw_count, 1) as removed_pct
from (select cast(tpep_pickup_datetime as date) as pickup_date, count(*) as raw_count,
             count(*) filter (where {ZONE_RULES_SQL}) as clean_count
      from trip_records where tpep_pickup_datetime is not null group by all)
"""

REJECTION_BY_RULE_SQL = """
select rule, failed_rows from (
  select 1 as o, 'pickup_missing' as rule, count(*) filter (where tpep_pickup_datetime is null) as failed_rows from trip_records
  union all select 2, 'dropoff_missing', count(*) filter (where tpep_dropoff_datetime is null) from trip_records
  union all select 3, 'not_after_pickup', count(*) filter (where tpep_dropoff_datetime <= tpep_pickup_datetime) from trip_records
  union all select 4, 'total_not_positive', count(*) filter (where total_amount is null or total_amount <= 0) from trip_records
  union all select 5, 'passengers_not_positive', count(*) filter (where passenger_count is null or passenger_count <= 0) from trip_records
  union all select 6, 'distance_negative', count(*) filter (where trip_distance is null or trip_distance < 0) from trip_records
) order by o
"""

GPS_BOX_REJECTIONS_SQL = """
with p as (
  select coalesce(pickup_longitude between -74.05 and -73.75 and pickup_latitude between 40.58 and 40.90, false) as pin,
         coalesce(dropoff_longitude between -74.05 and -73.75 and dropoff_latitude between 40.58 and 40.90, false) as din
  from gps_trip_records)
select case when pin and din then 'both_inside' when din then 'pickup_outside'
            when pin then 'dropoff_outside' else 'both_outside' end as box_status,
       count(*) as trip_count
from p group by all
"""

TRIP_EXACT_REPEATS_SQL = """
select VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, count(*) as copies
from trip_records group by all having count(*) > 1
"""

AIRPORT_FEE_AUDIT_SQL = """
select case when PULocationID in (132, 138) then 'airport' else 'other' end as pickup_class,
       case when Airport_fee is null then 'missing' when Airport_fee = 0 then 'not_charged' else 'charged' end
         as fee_status,
       count(*) as trip_count, cast(sum(cast(Airport_fee as decimal(18,2))) as double) as total_fee
from trip_records group by all
"""

FARE_COMPONENT_CHECK_SQL = VALID_TRIPS_CTE + """
, diffs as (
  select pickup_date,
         abs(cast(total_amount as decimal(18,2)) - (
           cast(fare_amount as decimal(18,2)) + cast(extra as decimal(18,2)) + cast(mta_tax as decimal(18,2))
           + cast(tip_amount as decimal(18,2)) + cast(tolls_amount as decimal(18,2))
           + cast(improvement_surcharge as decimal(18,2))
           + cast(coalesce(congestion_surcharge, 0) as decimal(18,2))
           + cast(coalesce(Airport_fee, 0) as decimal(18,2)))) as diff
  from valid
)
select pickup_date, count(*) as trip_count, count(*) filter (where diff > 0) as mismatched_trips,
       cast(max(diff) as double) as max_difference
from diffs group by all
"""

DAILY_NET_REVENUE_SQL = f"""
select pickup_date, valid_trips, valid_revenue, reversals, reversed_amount,
       cast(cast(coalesce(valid_revenue, 0) as decimal(18,2)) + cast(coalesce(reversed_amount, 0) as decimal(18,2))
            as double) as net_revenue
from (
  select cast(tpep_pickup_datetime as date) as pickup_date,
         count(*) filter (where {ZONE_RULES_SQL}) as valid_trips,
         cast(sum(cast(total_amount as decimal(18,2))) filter (where {ZONE_RULES_SQL}) as double) as valid_revenue,
         count(*) filter (where total_amount < 0) as reversals,
         cast(sum(cast(total_amount as decimal(18,2))) filter (where total_amount < 0) as double) as reversed_amount
  from trip_records where tpep_pickup_datetime is not null group by all)
"""

TRIP_QUARANTINE_SQL = """
select * exclude (rules), list_filter(rules, lambda r: r is not null) as failed_rules
from (
  select *, [case when tpep_pickup_datetime is null then 'pickup_missing' end,
             case when tpep_dropoff_datetime is null then 'dropoff_missing' end,
             case when tpep_dropoff_datetime <= tpep_pickup_datetime then 'not_after_pickup' end,
             case when total_amount is null or total_amount <= 0 then 'total_not_positive' end,
             case when passenger_count is null or passenger_count <= 0 then 'passengers_not_positive' end,
             case when trip_distance is null or trip_distance < 0 then 'distance_negative' end] as rules
  from trip_records)
where len(list_filter(rules, lambda r: r is not null)) > 0
"""

GPS_TRIP_QUARANTINE_SQL = """
select * exclude (rules), list_filter(rules, lambda r: r is not null) as failed_rules
from (
  select *, [case when not coalesce(pickup_longitude between -74.05 and -73.75
                                    and pickup_latitude between 40.58 and 40.90, false)
                  then 'pickup_outside_box' end,
             case when not coalesce(dropoff_longitude between -74.05 and -73.75
                                    and dropoff_latitude between 40.58 and 40.90, false)
                  then 'dropoff_outside_box' end,
             case when not coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false) then 'times_invalid' end,
             case when total_amount is null or total_amount <= 0 then 'total_not_positive' end,
             case when passenger_count is null or passenger_count <= 0 then 'passengers_not_positive' end] as rules
  from gps_trip_records)
where len(list_filter(rules, lambda r: r is not null)) > 0
"""

# The landed trip rows without the landing stamp: the feed itself.
LANDED_TRIPS_UNSTAMPED_SQL = "select * from trip_records"
LANDED_GPS_TRIPS_UNSTAMPED_SQL = "select * from gps_trip_records"

# The cleaned zone-coded trips without the two stamps.
CLEANED_TRIPS_UNSTAMPED_SQL = VALID_TRIPS_CTE + """
select VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_date, pickup_hour, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       case payment_type when 1 then 'Credit card' when 2 then 'Cash' when 3 then 'No charge'
                         when 4 then 'Dispute' else 'Unknown' end as payment_type_desc,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
       Airport_fee, total_amount, trip_duration_minutes,
       case when trip_duration_minutes < 15 then 'short' when trip_duration_minutes <= 45 then 'medium'
            else 'long' end as trip_type
from valid
"""

# The cleaned GPS-coded trips without the two stamps.
CLEANED_GPS_TRIPS_UNSTAMPED_SQL = """
with valid as (
  select *, cast(tpep_pickup_datetime as date) as pickup_date,
         cast(hour(tpep_pickup_datetime) as integer) as pickup_hour,
         round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) as trip_duration_minutes
  from gps_trip_records
  where coalesce(pickup_longitude between -74.05 and -73.75 and pickup_latitude between 40.58 and 40.90
                 and dropoff_longitude between -74.05 and -73.75 and dropoff_latitude between 40.58 and 40.90, false)
    and tpep_pickup_datetime < tpep_dropoff_datetime and total_amount > 0 and passenger_count > 0
)
select VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_date, pickup_hour, passenger_count,
       trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, payment_type,
       case payment_type when 1 then 'Credit card' when 2 then 'Cash' when 3 then 'No charge'
                         when 4 then 'Dispute' else 'Unknown' end as payment_type_desc,
       fare_amount, tip_amount, tolls_amount, total_amount, trip_duration_minutes,
       case when trip_duration_minutes < 15 then 'short' when trip_duration_minutes <= 45 then 'medium'
            else 'long' end as trip_type
from valid
"""
