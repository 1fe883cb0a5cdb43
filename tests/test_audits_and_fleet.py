"""Trip audits and fleet planning on small tables with odd rows, against brute-force versions."""

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import audits, fares, fleet
from strata.sources.readers import read_feed
from strata.sources.schemas import LANDED_TRIP_RECORDS, TRIP_COLUMNS, TRIP_RECORDS
from strata.streaming.trips import stream_distinct_trips

T0 = dt.datetime(2024, 1, 1, 23, 50)
AMOUNTS = [TRIP_COLUMNS.index(c) for c in audits.AMOUNTS]
TOTAL = TRIP_COLUMNS.index("total_amount")


def trip(start=T0, minutes=10.0, zone=1, to=2, total=20.0, fare=15.0, miles=2.0, code=1, passengers=1.0, fee=None):
    """A made-up meter record."""
    end = None if start is None or minutes is None else start + dt.timedelta(minutes=minutes)
    return (1, start, end, passengers, miles, code, "N", zone, to, 1, fare, 0.0, 0.5, 0.0, 0.0, 1.0, total, None, fee)


def plain(row):
    return tuple(None if v is None else v + 0.0 if isinstance(v, float) else v for v in row)


def negated(row):
    return tuple(-v if i in AMOUNTS and v is not None else v for i, v in enumerate(row))


def test_reversals_pair_with_charges_one_to_one(spark):
    a, b, c = trip(), trip(total=None), trip(fee=1.75)
    rows = [a, a, a, negated(a), negated(a), b, negated(b), c, trip(total=0.0), trip(total=-0.0), negated(trip(code=2)), trip(start=None)] * 2
    found = audits.match_reversals(spark.createDataFrame(rows, TRIP_RECORDS))
    assert found.columns == [*TRIP_COLUMNS, "settlement"]
    want = Counter()
    counts = Counter(map(plain, rows))
    for row, n in counts.items():
        other = counts[plain(negated(row))] if row[TOTAL] else 0
        pairs = min(n, other)
        paired, rest = ("reversal", "unmatched reversal") if (row[TOTAL] or 0) < 0 else ("cancelled", "standing")
        want += Counter({(row, paired): pairs, (row, rest): n - pairs})
    assert Counter((plain(r[:-1]), r[-1]) for r in found.collect()) == want
    assert {s for _, s in want} == {"cancelled", "standing", "reversal", "unmatched reversal"}


def test_only_rows_that_may_pair_are_counted(spark):
    """Charges without a reversal pass by, whatever the sign of their zeros; only reversals' hashes are kept for them."""
    free = [trip(zone=zone, fee=-0.0) for zone in range(3, 40)]
    paired = [trip(), trip(), negated(trip()), negated(trip(code=2)), trip(fee=0.0), negated(trip(fee=0.0))]
    pairing, others = audits.may_pair(spark.createDataFrame(free + paired, TRIP_RECORDS))
    assert Counter(map(tuple, pairing.collect())) == Counter(paired)
    assert Counter(map(tuple, others.collect())) == Counter(free)


def test_rows_repeat_in_several_parts(spark):
    df = spark.createDataFrame([("a", 7), ("b", 3), ("c", 0), ("d", 1), ("e", 6)], "x string, n long")
    assert Counter(r.x for r in audits.repeat_rows(df, F.col("n"), most=3).collect()) == {"a": 7, "b": 3, "d": 1, "e": 6}


@pytest.mark.parametrize("seed", range(6))
def test_stretches_are_the_cheapest_division(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(0, 1, 12) + np.where(np.arange(12) < 5, 0, 6 * (seed % 3))
    noise = 0.5 * np.mean(np.diff(values) ** 2)

    def cost(cuts):
        return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(cuts)) + 2.0 * noise * (len(cuts) - 2)

    divisions = [(0, *cuts, 12) for n in range(5) for cuts in itertools.combinations(range(1, 12), n)]
    best = min(cost(d) for d in divisions if min(b - a for a, b in itertools.pairwise(d)) >= 3)
    found = audits.stretches(values, 3, 2.0)
    assert min(b - a for a, b in found) >= 3
    assert math.isclose(cost((0, *(b for _, b in found))), best)


def test_feed_breaks_cover_every_day(spark):
    start = audits.BREAKS_FROM
    days = [("d", start + dt.timedelta(i), 100 + i % 3 if i < 90 else 40 + i % 3) for i in range(182)]
    days += [("flat", start + dt.timedelta(i), 5) for i in range(182)] + [("once", start + dt.timedelta(50), 9), ("old", dt.date(2023, 1, 1), 4)]
    found = defaultdict(list)
    for r in audits.feed_breaks(spark.createDataFrame(days, "depot string, day date, trips long")).orderBy("depot", "start_date").collect():
        found[r.depot].append((r.start_date, r.end_date, r.mean_trips))
    assert [f[0] for f in found["d"]] == [start, start + dt.timedelta(90)]
    assert found["flat"] == [(start, audits.BREAKS_TO, 5.0)] and set(found) == {"d", "flat", "once"}


@pytest.fixture(scope="module")
def day_trips():
    """Trips between few zones with ties in time, repeats and trips across midnight."""
    rng = random.Random(3)
    rows = [trip(T0 + dt.timedelta(seconds=30 * rng.randint(0, 400)), rng.choice([0.5, 7, 15, 90, 2000]), rng.randint(1, 3), rng.randint(1, 3))
            for _ in range(400)]
    return rows + rows[:20]


def test_cars_needed(spark, day_trips):
    events = defaultdict(list)
    for r in day_trips:
        events[r[7], r[1].date()].append((r[1], 1))
        events[r[8], r[2].date()].append((r[2], 0))
    want = set()
    for (zone, day), moves in events.items():
        standing = needed = 0
        for _, leaves in sorted(moves):  # dropoffs first
            standing += -1 if leaves else 1
            needed = max(needed, -standing)
        want.add((zone, day, sum(m[1] for m in moves), sum(1 - m[1] for m in moves), needed, needed + standing))
    assert {tuple(r) for r in fleet.cars_needed(spark.createDataFrame(day_trips, TRIP_RECORDS)).collect()} == want


def test_shared_rides(spark, day_trips):
    routes = defaultdict(list)
    for r in set(day_trips):
        routes[r[7], r[8]].append(r[1])
    want = set()
    for route, starts in routes.items():
        starts, pairs, i = sorted(starts), 0, 0
        while i + 1 < len(starts):
            together = starts[i + 1] - starts[i] <= dt.timedelta(minutes=5)
            pairs, i = pairs + together, i + 1 + together
        want.add((*route, len(starts), pairs))
    assert {tuple(r) for r in fleet.shared_rides(spark.createDataFrame(day_trips, TRIP_RECORDS)).collect()} == want


def test_hot_spots(spark):
    rng = random.Random(4)
    centres = [(-74.0, 40.7), (-73.97, 40.72), (-73.9, 40.65)]
    points = [(round(x + rng.gauss(0, 0.006), 6), round(y + rng.gauss(0, 0.006), 6)) for x, y in centres for _ in range(300)]
    points += points[:10] + [(-74.05, 40.58), (-74.06, 40.57)]
    cells = defaultdict(list)
    for x, y in points:
        cells[(round(x * 1e6) - fleet.CORNER_X) // fleet.CELL, (round(y * 1e6) - fleet.CORNER_Y) // fleet.CELL].append((x, y))
    heat = Counter()
    for (x, y), inside in cells.items():
        for dx, dy in itertools.product(range(-2, 3), repeat=2):
            heat[x + dx, y + dy] += len(inside)

    def end(cell):
        around = [(cell[0] + dx, cell[1] + dy) for dx, dy in itertools.product(range(-1, 2), repeat=2)]
        best = min(around, key=lambda c: (-heat[c], c))
        return cell if best == cell else end(best)

    want = defaultdict(list)
    for cell, inside in cells.items():
        want[end(cell)] += inside
    found = fleet.hot_spots(spark.createDataFrame(points, "x double, y double"), "x", "y").collect()
    assert {(r.peak_x, r.peak_y): r.pickups for r in found} == {c: len(p) for c, p in want.items()}
    for r in found:
        assert np.allclose([r.longitude, r.latitude], np.mean(want[r.peak_x, r.peak_y], axis=0), atol=1e-9)
    assert fleet.hot_spots(spark.createDataFrame([], "x double, y double"), "x", "y").count() == 0


def test_expected_fares(spark, data_root):
    found = fares.expected_fares(spark, os.path.join(data_root, "sf0.01")).toPandas()
    later = found[found.tpep_pickup_datetime >= "2024-06-01"]
    usual = found[found.tpep_pickup_datetime < "2024-06-01"].fare_amount.median()
    assert np.isfinite(found.expected_fare).all()
    assert later.unexplained.abs().median() < 0.25 * (later.fare_amount - usual).abs().median()


def test_trips_are_not_dealt_out_by_rate_code(spark):
    """Most trips share a code, so one task would read them; tariffs go to the trips, large tables or not."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        trips = spark.createDataFrame([trip()] * 5, TRIP_RECORDS).select(*fares.FARE_COLUMNS)
        plan = fares.with_expected_fare(trips, F.lit(True))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_expected_fares_of_odd_trips(spark):
    learned = [trip(T0 + dt.timedelta(hours=i), 5 + i % 17, miles=1.0 + i % 5, fare=3 + 2.0 * (1 + i % 5) + 0.5 * (5 + i % 17)) for i in range(200)]
    odd = [trip(dt.datetime(2024, 6, 2), m, miles=d, code=c, fare=f) for m, d, c, f in
           [(10, 2.0, 1, 12.0), (10, 2.0, None, 12.0), (10, 2.0, 77, 12.0), (10**6, 1e300, 1, 1e9), (10, float("inf"), 1, 5.0)]]
    learn = F.col("tpep_pickup_datetime") < F.lit(fares.LEARN_BEFORE).cast("timestamp_ntz")
    rows = fares.with_expected_fare(spark.createDataFrame(learned + odd, TRIP_RECORDS), learn).where(~learn).collect()
    assert all(math.isclose(r.expected_fare, 12.0, abs_tol=1e-6) for r in rows if r.trip_distance == 2.0)
    assert len(rows) == 5 and all(math.isfinite(r.expected_fare) for r in rows)
    alone = fares.with_expected_fare(spark.createDataFrame(odd, TRIP_RECORDS), learn).collect()  # nothing to learn from
    assert {r.expected_fare for r in alone} == {0.0}


def test_distinct_trips_of_a_stream(spark, data_root, scratch):
    rows = read_feed(spark, os.path.join(data_root, "sf0.001"), "landed_trip_records").limit(60).collect()
    rows += [r for r in rows[:15]]
    halves = [rows[:40], rows[40:]]
    first = {c: rows[0][c] for c in LANDED_TRIP_RECORDS.fieldNames()}
    # rows that differ only in which of two columns is missing, and in the sign of a zero
    halves[1] += [tuple((first | change).values()) for change in (
        {"RatecodeID": 5, "payment_type": None}, {"RatecodeID": None, "payment_type": 5}, {"extra": 0.0}, {"extra": -0.0})]
    for half in halves:  # the second lands after the first run
        spark.createDataFrame(half, LANDED_TRIP_RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        found = stream_distinct_trips(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint").collect()
    want = {plain(r[2:]) for half in halves for r in half}
    assert len(found) == len(want) and {plain(r[2:]) for r in found} == want
