"""Planning jobs over valid trips: how many cars are under way at once, and where trips will start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.cleaning import filter_valid, zone_trip_rules
from strata.plans.trips import DROPOFF, PICKUP
from strata.sources.readers import read_feed

# Jobs of this module that take (spark, base_dir).
JOBS = (
    "peak_trips_in_progress",
    "zone_demand_forecast",
)

# The forecast of the zone report: its first day, its length and the first day it learns from.
FORECAST_START = dt.date(2024, 6, 17)
FORECAST_DAYS = 14
LEARN_FROM = dt.date(2024, 1, 1)
# How much a week counts against the week after it.
WEEK_DECAY = 0.8


def peak_in_progress(spans: DataFrame, start: str, end: str) -> DataFrame:
    """``trip_date, peak_trips, peak_at``: the most spans open at one moment of each date, and when first.

    A span is open from ``start``, included, to ``end``, excluded.  Both are wall-clock times.

    Every start adds one and every end takes one away.  The changes are summed per
    instant, then run up within each minute, over the minutes of a day and over the
    days, each level passing on its highest point and its net change.  So no task gets
    more than the distinct instants of a minute, and only one row per day meets in one
    place.  Dates on which nothing starts or ends are filled in where spans last through them.
    """
    def change(at, by: int):
        return F.struct(at.alias("at"), F.lit(by).cast("long").alias("change"))

    changes = spans.select(F.explode(F.array(change(F.col(start), 1), change(F.col(end), -1))).alias("c"))
    day, minute = F.to_date("at").alias("day"), (F.hour("at") * 60 + F.minute("at")).alias("minute")
    instants = changes.groupBy("c.at").agg(F.sum("c.change").alias("change")).select("at", "change", day, minute)

    # The highest point is the least pair of (count below zero, instant): ties go to the earliest
    within = Window.partitionBy("day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = (instants.withColumn("low", -F.sum("change").over(within))
               .groupBy("day", "minute").agg(F.sum("change").alias("net"), F.min(F.struct("low", "at")).alias("peak"),
                                             F.min("at").alias("first")))

    def carried(window):
        return F.coalesce(F.sum("net").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def raised(by: str):
        return F.struct((F.col("peak.low") - F.col(by)).alias("low"), F.col("peak.at").alias("at"))

    days = (minutes.withColumn("before", carried(Window.partitionBy("day").orderBy("minute")))
            .groupBy("day").agg(F.sum("net").alias("net"), F.min(raised("before")).alias("peak"), F.min("first").alias("first")))
    by_day = Window.orderBy("day")
    known = days.withColumns({"before": carried(by_day), "next": F.lead("day").over(by_day)})
    # Until its first change a date has the count carried into it
    midnight = F.col("day").cast("timestamp_ntz")
    carried_in = F.when(F.col("first") > midnight, F.struct((-F.col("before")).alias("low"), midnight.alias("at")))
    own = (known.withColumn("peak", F.least(raised("before"), carried_in))
           .select("day", (-F.col("peak.low")).alias("peak_trips"), F.col("peak.at").alias("peak_at")))
    left = F.col("before") + F.col("net")
    quiet = (known.where((left > 0) & (F.datediff("next", "day") > 1))
             .select(left.alias("peak_trips"),
                     F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"))
             .select("day", "peak_trips", F.col("day").cast("timestamp_ntz").alias("peak_at")))
    return own.unionByName(quiet).where("peak_trips > 0").withColumnRenamed("day", "trip_date")


def peak_trips_in_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's greatest number of valid trips under way at one moment, and when, to size the fleet."""
    valid = filter_valid(read_feed(spark, base_dir, "trip_records"), zone_trip_rules())
    return peak_in_progress(valid.select(PICKUP, DROPOFF), PICKUP, DROPOFF)


def forecast_zone_trips(daily: DataFrame, start: dt.date, days: int, learn_from: dt.date, decay: float = WEEK_DECAY) -> DataFrame:
    """Forecast each zone's daily trips for ``days`` days from ``start``, the actual counts beside them.

    ``daily`` holds ``PULocationID, pickup_date, trip_count``.  The forecast is the mean
    of the zone's counts on the same weekday since ``learn_from``, a week counting
    ``decay`` times as much as the one after it; days without a trip count as 0.
    Zones with no trip in that time have no forecast.

    Every learning day adds its weighted share to each day of the forecast, so one
    aggregate gives all rows.
    """
    horizon = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
    learning = F.col("pickup_date") < F.lit(start)
    spread = (daily.where(F.col("pickup_date").between(F.lit(learn_from), F.lit(start + dt.timedelta(days=days - 1))))
              .withColumn("day", F.explode(F.when(learning, horizon).otherwise(F.array("pickup_date")))))
    # Weeks before the last one that ends as the forecast starts
    age = F.floor((F.datediff(F.lit(start), "pickup_date") - 1) / 7)
    same_weekday = F.datediff("day", "pickup_date") % 7 == 0
    share = F.when(learning & same_weekday, F.col("trip_count") * F.pow(F.lit(decay), age)).otherwise(0.0)
    weeks = F.floor((F.datediff(F.lit(start), F.lit(learn_from)) - 1 - F.pmod(F.datediff(F.lit(start), "day") - 1, F.lit(7))) / 7) + 1
    all_shares = (1 - F.pow(F.lit(decay), weeks)) / (1 - decay)
    return (spread.groupBy("PULocationID", "day")
            .agg(F.sum(share).alias("shares"),
                 F.sum(F.when(learning, 0).otherwise(F.col("trip_count"))).alias("actual_trips"),
                 F.count_if(learning).alias("learned"))
            .where("learned > 0")
            .select("PULocationID", F.col("day").alias("pickup_date"),
                    (F.col("shares") / all_shares).alias("predicted_trips"), "actual_trips"))


def zone_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast the daily trips of every pickup zone two weeks ahead, to plan where cars are needed."""
    valid = filter_valid(read_feed(spark, base_dir, "trip_records"), zone_trip_rules())
    daily = valid.groupBy("PULocationID", F.to_date(PICKUP).alias("pickup_date")).agg(F.count(F.lit(1)).alias("trip_count"))
    return forecast_zone_trips(daily, FORECAST_START, FORECAST_DAYS, LEARN_FROM)


PEAK_TRIPS_IN_PROGRESS_SQL = """
with valid as (
  select tpep_pickup_datetime as s, tpep_dropoff_datetime as e from trip_records
  where tpep_pickup_datetime < tpep_dropoff_datetime and total_amount > 0 and passenger_count > 0 and trip_distance >= 0
), days as (
  select cast(unnest(generate_series(cast(s as date), cast(e - interval 1 microsecond as date), interval 1 day)) as date) as d,
         s, e from valid
), changes as (
  select d, greatest(s, cast(d as timestamp)) as t, 1 as step from days
  union all select d, e, -1 from days where e < d + 1
), counts as (
  select d, t, sum(sum(step)) over (partition by d order by t) as n from changes group by d, t
)
select d as trip_date, cast(max(n) as bigint) as peak_trips, arg_min(t, (-n, t)) as peak_at
from counts group by d
"""
