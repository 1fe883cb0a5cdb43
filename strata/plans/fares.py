"""What a trip should cost by its distance and duration, to find meter faults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import filter_valid, zone_trip_rules
from strata.plans.trips import DROPOFF, PICKUP
from strata.sources.readers import read_feed

# Jobs of this module that take (spark, base_dir).
JOBS = ("expected_fares",)

LEARN_BEFORE = dt.datetime(2024, 6, 1)
# Trips are learned from within these bounds.  Longer ones are priced as if they ended there.
MOST_MILES, MOST_MINUTES, MOST_FARE = 60.0, 180.0, 500.0
SLOWEST, FASTEST = 1.0, 80.0  # miles an hour
# A rate code with fewer trips is priced like all trips together.
LEAST_TRIPS = 100

FARE_COLUMNS = ["VendorID", PICKUP, DROPOFF, "RatecodeID", "PULocationID", "DOLocationID", "trip_distance", "fare_amount"]


def _within(value: Column, most: float) -> Column:
    return F.greatest(F.least(value, F.lit(most)), F.lit(0.0))


def fit_tariffs(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys, n, base, per_mile, per_minute``: the least-squares fit of ``fare`` to ``miles`` and ``minutes``.

    Spark's covariances of each group are all that the fit needs, so no group is gathered.  Where a
    group's trips don't tell miles from minutes, the slopes are 0 and ``base`` is the mean fare.
    """
    pairs = {"mm": ("miles", "miles"), "tt": ("minutes", "minutes"), "mt": ("miles", "minutes"),
             "mf": ("miles", "fare"), "tf": ("minutes", "fare")}
    sums = rows.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.avg(c).alias(c) for c in ("miles", "minutes", "fare")],
        *[F.covar_pop(*pair).alias(name) for name, pair in pairs.items()])
    spread = F.col("mm") * F.col("tt") - F.col("mt") * F.col("mt")

    def slope(top: str) -> Column:
        return F.when(spread > F.expr("1e-6 * mm * tt"), F.expr(top) / spread).otherwise(0.0)

    return (sums.withColumn("per_mile", slope("mf * tt - tf * mt")).withColumn("per_minute", slope("tf * mm - mf * mt"))
            .select(*keys, "n", F.expr("fare - per_mile * miles - per_minute * minutes").alias("base"), "per_mile", "per_minute"))


def with_expected_fare(trips: DataFrame, learn_from: Column) -> DataFrame:
    """``trips`` with ``expected_fare`` and ``unexplained``, the fare beyond it.

    Each rate code has its own tariff, a base with a price per mile and per minute, learned from
    the plausible ones of the trips for which ``learn_from`` holds.  Codes with few trips, new
    and missing ones share the tariff of all.  Only distance, duration and rate code count.
    The tariffs have a row for each rate code and go to the trips.  Nearly all trips have the
    same code, so dealing them out by it would bring them to one task.
    """
    micros = F.expr(f"timestampdiff(microsecond, {PICKUP}, {DROPOFF})")
    rows = trips.withColumns({"_miles": _within(F.col("trip_distance"), MOST_MILES), "_minutes": _within(micros / F.lit(60e6), MOST_MINUTES)})
    learned = rows.where(learn_from).select("RatecodeID", F.col("_miles").alias("miles"), F.col("_minutes").alias("minutes"),
                                            F.col("fare_amount").alias("fare"))
    plausible = learned.where((F.col("miles") < MOST_MILES) & (F.col("minutes") < MOST_MINUTES) & F.col("fare").between(0.0, MOST_FARE)
                              & (F.col("miles") * 60).between(F.col("minutes") * SLOWEST, F.col("minutes") * FASTEST))
    by_code = fit_tariffs(plausible, "RatecodeID").where(F.col("n") >= LEAST_TRIPS).select(
        F.col("RatecodeID").alias("_code"), *[F.col(c).alias(f"own_{c}") for c in ("base", "per_mile", "per_minute")])
    tariff = {c: F.coalesce(f"own_{c}", c, F.lit(0.0)) for c in ("base", "per_mile", "per_minute")}
    expected = tariff["base"] + tariff["per_mile"] * F.col("_miles") + tariff["per_minute"] * F.col("_minutes")
    return (rows.join(F.broadcast(by_code), F.col("RatecodeID") == F.col("_code"), "left").join(F.broadcast(fit_tariffs(plausible).drop("n")))
            .select(*trips.columns, expected.alias("expected_fare"))
            .withColumn("unexplained", F.col("fare_amount") - F.col("expected_fare")))


def expected_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid trip with what it should have cost, by the trips before June 2024."""
    valid = filter_valid(read_feed(spark, base_dir, "trip_records"), zone_trip_rules())
    return with_expected_fare(valid.select(*FARE_COLUMNS), F.col(PICKUP) < F.lit(LEARN_BEFORE).cast("timestamp_ntz"))
