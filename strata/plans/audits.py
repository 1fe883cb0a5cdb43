"""Audits of the trip feeds: reversals matched to the trips they cancel, and lasting breaks in a depot's feed."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import filter_valid, zone_trip_rules
from strata.plans.trips import PICKUP
from strata.sources.readers import read_feed
from strata.sources.schemas import TRIP_COLUMNS

# Jobs of this module that take (spark, base_dir).
JOBS = (
    "trip_reversals_matched",
    "depot_feed_breaks",
)

AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "total_amount", "congestion_surcharge", "Airport_fee"]

# Copies of one row that a task writes; more are spread over several tasks.
COPIES_PER_ROW = 100_000

# The period whose days are searched for breaks, the shortest stretch, and the price of a
# break as a multiple of the usual noise of a day's number.
BREAKS_FROM, BREAKS_TO = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
SHORTEST_STRETCH, BREAK_PRICE = 7, 20.0


def repeat_rows(df: DataFrame, times: Column, most: int = COPIES_PER_ROW) -> DataFrame:
    """Every row of ``df`` as often as ``times`` says, in place up to ``most`` copies.

    The copies of rows with more are dealt over all tasks, so one very common row isn't one task's work.
    """
    counted = df.withColumn("_times", times)
    few = counted.where(F.col("_times").between(1, most))
    parts = F.floor((F.col("_times") - 1) / most) + 1
    many = (counted.where(F.col("_times") > most)
            .withColumn("_part", F.explode(F.sequence(F.lit(1).cast("long"), parts)))
            .withColumn("_times", F.least(F.lit(most).cast("long"), F.col("_times") - (F.col("_part") - 1) * most))
            .repartition("_part").drop("_part"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_times")))
    return few.unionByName(many).withColumn("_copy", copies).drop("_times", "_copy")


def match_reversals(trips: DataFrame) -> DataFrame:
    """Every row of ``trips`` with ``settlement``: what became of the charge or reversal.

    A reversal (negative total) cancels a charge (positive total) that equals it but for
    the sign of its amounts.  Pairs are one to one and as many as possible.  A charge is
    ``cancelled`` or ``standing``, a reversal is ``reversal`` or, without a charge,
    ``unmatched reversal``; rows without an amount charged are ``standing``.

    Only rows that may pair are counted, see ``may_pair``; all others stand as they are.
    """
    pairing, others = may_pair(trips)
    return others.select(*TRIP_COLUMNS, F.lit("standing").alias("settlement")).unionByName(_settled(pairing))


def may_pair(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The reversals with the rows that look like their charges, and all other rows.

    Rows are told apart by a hash of what a charge and its reversal share.  A few rows that
    meet by chance are among the first, but no charge with a reversal is among the second.
    Only the hashes of reversals are held in memory; trips pass by.
    """
    shared = F.xxhash64(*[F.col(c) for c in TRIP_COLUMNS if c not in AMOUNTS], *[F.abs(c) for c in AMOUNTS])
    keyed = trips.withColumn("_shared", shared)
    reversals = keyed.where(F.col("total_amount") < 0).select("_shared").distinct().hint("shuffle_hash")
    return tuple(keyed.join(reversals, "_shared", how).drop("_shared") for how in ("left_semi", "left_anti"))


def _settled(trips: DataFrame) -> DataFrame:
    """``match_reversals`` by counting all of ``trips``.

    Charges and reversals that can pair differ in nothing but the sign, so they are counted
    in one group and the rows made again from the counts: copies meet before the shuffle,
    and no group is gathered, however often a row repeats.  NULLs match each other, as do
    zeros of either sign.
    """
    sign = F.when(F.col("total_amount") < 0, -1.0).otherwise(1.0)
    other = [c for c in TRIP_COLUMNS if c not in AMOUNTS]
    # A row without a charge never pairs, and is a group of its own
    none = ~F.coalesce(F.col("total_amount") != 0, F.lit(False))
    groups = trips.groupBy(*other, *[(F.col(c) * sign).alias(c) for c in AMOUNTS], none.alias("_none")).agg(
        F.count_if(sign > 0).alias("_charges"), F.count_if(sign < 0).alias("_reversals"))
    pairs = F.when(F.col("_none"), 0).otherwise(F.least("_charges", "_reversals"))
    kinds = [("cancelled", 1, pairs), ("standing", 1, F.col("_charges") - pairs),
             ("reversal", -1, pairs), ("unmatched reversal", -1, F.col("_reversals") - pairs)]
    kind = F.explode(F.array(*[
        F.struct(F.lit(name).alias("settlement"), F.lit(float(side)).alias("side"), n.cast("long").alias("n")) for name, side, n in kinds]))
    rows = groups.withColumn("_kind", kind).where("_kind.n > 0").select(
        *[(F.col(c) * F.col("_kind.side")).alias(c) if c in AMOUNTS else F.col(c) for c in TRIP_COLUMNS],
        F.col("_kind.settlement").alias("settlement"), F.col("_kind.n").alias("_n"))
    return repeat_rows(rows, F.col("_n")).drop("_n")


def trip_reversals_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw zone-coded trips with their settlement, so that revenue can be stated for the trips that stand."""
    return match_reversals(read_feed(spark, base_dir, "trip_records"))


def stretches(values: np.ndarray, shortest: int = SHORTEST_STRETCH, price: float = BREAK_PRICE) -> list[tuple[int, int]]:
    """Where the level of ``values`` changes for good: stretches ``first, end`` of the cheapest division.

    A stretch costs the squared distances from its mean.  A break costs ``price`` times the
    noise, half the mean squared step between neighbours.  The best division up to each
    value is built from those before, which finds the cheapest of all.
    """
    n = len(values)
    noise = 0.5 * float(np.mean(np.diff(values) ** 2)) if n > 1 else 0.0
    centred = values - values.mean()
    sums, squares = np.concatenate([[0.0], np.cumsum(centred)]), np.concatenate([[0.0], np.cumsum(centred**2)])
    best, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -price * noise
    for end in range(min(shortest, n), n + 1):
        first = np.arange(max(1, end - shortest + 1))
        cost = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = best[first] + np.maximum(cost, 0.0) + price * noise
        begin[end] = int(total.argmin())
        best[end] = total[begin[end]]
    found, end = [], n
    while end > 0:
        found.append((int(begin[end]), end))
        end = int(begin[end])
    return found[::-1]


def feed_breaks(daily: DataFrame, start: dt.date = BREAKS_FROM, end: dt.date = BREAKS_TO) -> DataFrame:
    """``depot, start_date, end_date, mean_trips`` of each stretch of days with one level of trips.

    ``daily`` holds ``depot, day, trips``; days without a row count 0.  A depot has one row
    per day at most, so the search runs in one small group for each depot.
    """
    days = (end - start).days + 1

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        trips = np.zeros(days)
        trips[[(day - start).days for day in rows["day"]]] = rows["trips"]
        found = stretches(trips)
        return pd.DataFrame({
            "depot": rows["depot"].iloc[0],
            "start_date": [start + dt.timedelta(a) for a, _ in found],
            "end_date": [start + dt.timedelta(b - 1) for _, b in found],
            "mean_trips": [trips[a:b].mean() for a, b in found],
        })

    within = daily.where(F.col("day").between(F.lit(start), F.lit(end)))
    return within.groupBy("depot").applyInPandas(search, "depot string, start_date date, end_date date, mean_trips double")


def depot_feed_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """When the daily trips of a depot rose or fell lastingly, to date faults in its feed.

    The depot is the name of the landed file up to its last underscore.
    """
    valid = filter_valid(read_feed(spark, base_dir, "landed_trip_records"), zone_trip_rules())
    depot = F.regexp_replace("source_file", "(?s)_[^_]*$", "").alias("depot")
    return feed_breaks(valid.groupBy(depot, F.to_date(PICKUP).alias("day")).agg(F.count("*").alias("trips")))
