"""Streaming jobs and merges over small landed files: exactly once, late rows counted, replays harmless."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from strata.operators.cleaning import zone_trip_rules
from strata.plans.gold import fact_from_trips
from strata.plans.merges import MERGED_FACT_COLUMNS, merge_landed_trips, merge_rate_rows, merge_trip_batch, merge_trip_files
from strata.plans.trips import valid_trips
from strata.sources.schemas import LANDED_TRIP_RECORDS, RATE_OBSERVATIONS, TRIP_COLUMNS, TRIP_RECORDS
from strata.sources.tables import TableStore
from strata.streaming.ingest import land_new_files
from strata.streaming.trips import stream_clean_trips, stream_daily_fact, stream_hourly_zone_counts


def trip(pickup, minutes, code, total, zone=161, passengers=1.0):
    p = dt.datetime.fromisoformat(pickup)
    return (2, p, p + dt.timedelta(minutes=minutes), passengers, 1.5, 1, "N", zone, 236, code,
            total - 3.0, 1.0, 0.5, 1.5, 0.0, 1.0, total, 2.5, 0.0)


DAY1 = [trip("2024-02-01 08:00:00", 12, 1, 20.0), trip("2024-02-01 08:30:00", 30, 2, 35.5, zone=132),
        trip("2024-02-01 09:10:00", 5, None, 9.25), trip("2024-02-01 09:10:00", 5, None, 9.25)]
DAY2 = [trip("2024-02-02 23:50:00", 20, 1, 44.0), trip("2024-02-02 10:00:00", 0, 1, 10.0),
        trip("2024-02-02 11:00:00", 8, 1, 12.0, passengers=0.0)]
LATE = [trip("2024-02-01 08:59:59", 3, 1, 7.5), trip("2024-02-01 12:00:00", 50, 3, 60.0, zone=132)]


def land_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TRIP_RECORDS).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def multiset(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_incremental_landing_lands_each_file_once(spark, scratch):
    source = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt")
    land_files(spark, source, [DAY1, DAY2])
    first = land_new_files(spark, f"{source}/*", table, ckpt)
    assert first.count() == len(DAY1) + len(DAY2)
    again = land_new_files(spark, f"{source}/*", table, ckpt)
    assert again.count() == len(DAY1) + len(DAY2)
    spark.createDataFrame(LATE, TRIP_RECORDS).coalesce(1).write.parquet(os.path.join(source, "part999"))
    final = land_new_files(spark, f"{source}/*", table, ckpt)
    everything = spark.createDataFrame(DAY1 + DAY2 + LATE, TRIP_RECORDS)
    assert multiset(final, TRIP_COLUMNS) == multiset(everything, TRIP_COLUMNS)
    assert final.filter(F.col("ingestion_timestamp").isNull()).count() == 0


def test_stream_cleaning_partitions_the_input(spark, scratch):
    source = os.path.join(scratch, "landing")
    land_files(spark, source, [DAY1, DAY2, LATE])
    silver, bad = stream_clean_trips(spark, f"{source}/*", f"{scratch}/out", f"{scratch}/ckpt", 1)
    everything = spark.createDataFrame(DAY1 + DAY2 + LATE, TRIP_RECORDS)
    assert silver.count() == valid_trips(everything).count() == 7
    assert bad.count() == 2
    assert {tuple(r.failed_rules) for r in bad.collect()} == {("not_after_pickup",), ("passengers_not_positive",)}


def test_streamed_fact_counts_late_rows_like_a_rebuild(spark, scratch):
    source = os.path.join(scratch, "landing")
    land_files(spark, source, [DAY1, DAY2, LATE])
    store = TableStore(spark, f"{scratch}/tables")
    streamed = stream_daily_fact(spark, f"{source}/*", store, f"{scratch}/ckpt", max_files_per_trigger=1)
    rebuilt = fact_from_trips(valid_trips(spark.createDataFrame(DAY1 + DAY2 + LATE, TRIP_RECORDS)))
    cols = ["pickup_date", "payment_type", "trip_count", "total_passengers", "total_revenue",
            "avg_trip_duration_min", "first_trip_time", "last_trip_time"]
    assert multiset(streamed, cols) == multiset(rebuilt, cols)
    assert len(store.committed_versions("fact_taxi_daily_stream")) == 3


def test_streamed_hourly_zone_counts(spark, scratch):
    source = os.path.join(scratch, "landing")
    land_files(spark, source, [DAY1, DAY2, LATE])
    got = stream_hourly_zone_counts(spark, f"{source}/*", TableStore(spark, f"{scratch}/t"), f"{scratch}/c",
                                    max_files_per_trigger=1)
    rows = {(r.PULocationID, r.window_start): (r.window_end - r.window_start, r.trip_count, r.total_revenue)
            for r in got.collect()}
    hour = dt.timedelta(hours=1)
    assert rows[(161, dt.datetime(2024, 2, 1, 8))] == (hour, 2, 27.5)
    assert rows[(161, dt.datetime(2024, 2, 1, 9))] == (hour, 2, 18.5)
    assert rows[(132, dt.datetime(2024, 2, 1, 12))] == (hour, 1, 60.0)
    assert sum(v[1] for v in rows.values()) == 7


def test_merged_fact_equals_rebuild_and_replay_changes_nothing(spark, scratch):
    batches = [DAY1, DAY2, LATE]
    fact = None
    for i, rows in enumerate(batches):
        fact = merge_trip_batch(spark, TableStore(spark, scratch), spark.createDataFrame(rows, TRIP_RECORDS), f"b{i:04d}")
    rebuilt = fact_from_trips(valid_trips(spark.createDataFrame(DAY1 + DAY2 + LATE, TRIP_RECORDS)))
    cols = [c for c in MERGED_FACT_COLUMNS]
    assert multiset(fact, cols) == multiset(rebuilt, cols)
    replayed = merge_trip_batch(spark, TableStore(spark, scratch), spark.createDataFrame(DAY2, TRIP_RECORDS), "b0001")
    assert multiset(replayed, cols) == multiset(fact, cols)


def rate_row(file, at, line, cur, day, value):
    return (file, at, line, f"EXR.D.{cur}.EUR.SP00.A", "D", cur, "EUR", "SP00", "A", day, value, "A", None)


def test_rate_merge_later_file_wins_and_replay_is_harmless(spark, scratch):
    t1, t2 = dt.datetime(2024, 4, 2, 16, 5), dt.datetime(2024, 7, 1, 16, 5)
    first = [rate_row("a.csv", t1, 2, "USD", "2024-03-01", "1.0800"), rate_row("a.csv", t1, 3, "USD", "2024-03-04", "1.0850"),
             rate_row("a.csv", t1, 4, "USD", "2024/03/05", "1.0900"), rate_row("a.csv", t1, 5, "USD", "2024-03-05", " 1.0870 ")]
    second = [rate_row("b.csv", t2, 2, "USD", "2024-03-04", "1.0860"), rate_row("b.csv", t2, 3, "USD", "2024-03-05", "NaN")]
    store = TableStore(spark, scratch)
    merge_rate_rows(spark, store, spark.createDataFrame(first, RATE_OBSERVATIONS), "d1")
    after = merge_rate_rows(spark, store, spark.createDataFrame(second, RATE_OBSERVATIONS), "d2")
    replay = merge_rate_rows(spark, store, spark.createDataFrame(first, RATE_OBSERVATIONS), "d3")
    want = {(dt.date(2024, 3, 1), 1.08, "a.csv"), (dt.date(2024, 3, 4), 1.086, "b.csv"),
            (dt.date(2024, 3, 5), None, "b.csv")}
    assert {(r.date, r.exchange_rate, r.source_file) for r in after.collect()} == want
    assert {(r.date, r.exchange_rate, r.source_file) for r in replay.collect()} == want


def test_zone_rules_are_never_null(spark):
    rows = [(None,) * 19]
    df = spark.createDataFrame(rows, TRIP_RECORDS)
    flags = df.select(*[r.passes.alias(r.name) for r in zone_trip_rules()]).first()
    assert all(v is not None for v in flags)


def test_landing_resumes_after_a_stop_without_losing_or_doubling_a_file(spark, scratch):
    source = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt")
    land_files(spark, source, [DAY1, DAY2, LATE])
    # A first run that stops after landing one file: same stream, sink and checkpoint, one file per batch.
    from strata.streaming.trips import trip_stream

    first = (trip_stream(spark, f"{source}/*", max_files_per_trigger=1)
             .withColumn("ingestion_timestamp", F.current_timestamp())
             .writeStream.format("parquet").option("checkpointLocation", ckpt)
             .trigger(processingTime="10 minutes").start(table))
    deadline = time.monotonic() + 120
    while not any(p["numInputRows"] > 0 for p in first.recentProgress) and time.monotonic() < deadline:
        time.sleep(0.5)
    first.stop()
    assert spark.read.parquet(table).count() in (len(DAY1), len(DAY2), len(LATE))
    final = land_new_files(spark, f"{source}/*", table, ckpt)
    everything = spark.createDataFrame(DAY1 + DAY2 + LATE, TRIP_RECORDS)
    assert multiset(final, TRIP_COLUMNS) == multiset(everything, TRIP_COLUMNS)


def test_streamed_fact_continues_from_its_checkpoint(spark, scratch):
    source = os.path.join(scratch, "landing")
    land_files(spark, source, [DAY1, DAY2])
    store = TableStore(spark, f"{scratch}/tables")
    stream_daily_fact(spark, f"{source}/*", store, f"{scratch}/ckpt", max_files_per_trigger=1)
    spark.createDataFrame(LATE, TRIP_RECORDS).coalesce(1).write.parquet(os.path.join(source, "part999"))
    resumed = stream_daily_fact(spark, f"{source}/*", store, f"{scratch}/ckpt", max_files_per_trigger=1)
    rebuilt = fact_from_trips(valid_trips(spark.createDataFrame(DAY1 + DAY2 + LATE, TRIP_RECORDS)))
    cols = ["pickup_date", "payment_type", "trip_count", "total_passengers", "total_revenue",
            "avg_trip_duration_min", "first_trip_time", "last_trip_time"]
    assert multiset(resumed, cols) == multiset(rebuilt, cols)


def test_backfilled_file_with_an_old_time_is_read(spark, scratch):
    source = os.path.join(scratch, "landing")
    land_files(spark, source, [DAY1, DAY2])
    store = TableStore(spark, f"{scratch}/tables")
    stream_daily_fact(spark, f"{source}/*", store, f"{scratch}/ckpt")
    late = os.path.join(source, "part999")
    spark.createDataFrame(LATE, TRIP_RECORDS).coalesce(1).write.parquet(late)
    month_ago = time.time() - 30 * 86400
    for name in os.listdir(late):
        os.utime(os.path.join(late, name), (month_ago, month_ago))
    after = stream_daily_fact(spark, f"{source}/*", store, f"{scratch}/ckpt")
    rebuilt = fact_from_trips(valid_trips(spark.createDataFrame(DAY1 + DAY2 + LATE, TRIP_RECORDS)))
    cols = ["pickup_date", "payment_type", "trip_count", "total_revenue"]
    assert multiset(after, cols) == multiset(rebuilt, cols)


def test_rate_files_merge_in_any_order(spark, scratch):
    def row(file, month, value):
        return (file, dt.datetime(2024, month, 1), 2, "EXR.D.USD.EUR.SP00.A", "D", "USD", "EUR", "SP00", "A",
                "2024-03-01", value, "A", None)

    store = TableStore(spark, f"{scratch}/tables")
    merge_rate_rows(spark, store, spark.createDataFrame([row("july.csv", 7, "1.10")], RATE_OBSERVATIONS), "b")
    older = spark.createDataFrame([row("april.csv", 4, "1.00")], RATE_OBSERVATIONS)
    assert [(r.exchange_rate, r.source_file) for r in merge_rate_rows(spark, store, older, "a").collect()] == [(1.1, "july.csv")]


def test_hourly_windows_follow_the_wall_clock_across_daylight_saving(spark, scratch):
    source = os.path.join(scratch, "landing")
    # 02:00-03:00 does not exist on this day in New York; the pickup still belongs to the 02:00 window.
    land_files(spark, source, [[trip("2024-03-10 02:30:00", 10, 1, 15.0)]])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = stream_hourly_zone_counts(spark, f"{source}/*", TableStore(spark, f"{scratch}/t"), f"{scratch}/c")
        rows = [(r.window_start, r.window_end) for r in got.collect()]
        types = [f.dataType.simpleString() for f in got.schema.fields[1:3]]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows == [(dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10, 3))]
    assert types == ["timestamp_ntz", "timestamp_ntz"]


def test_batch_without_a_valid_trip_merges(spark, scratch):
    merge_trip_batch(spark, TableStore(spark, scratch), spark.createDataFrame(DAY1, TRIP_RECORDS), "b0")
    before = merge_trip_batch(spark, TableStore(spark, scratch), spark.createDataFrame(DAY2, TRIP_RECORDS), "b1")
    after = merge_trip_batch(spark, TableStore(spark, scratch), spark.createDataFrame([], TRIP_RECORDS), "b2")
    assert multiset(after, MERGED_FACT_COLUMNS) == multiset(before, MERGED_FACT_COLUMNS)


def test_merged_fact_follows_a_growing_feed(spark, scratch):
    source, store = os.path.join(scratch, "landing"), TableStore(spark, f"{scratch}/tables")
    land_files(spark, source, [DAY1, DAY2])
    first = merge_landed_trips(spark, f"{source}/*", store, f"{scratch}/ckpt", files_per_batch=1)
    assert first.agg(F.sum("trip_count")).first()[0] == 5
    spark.createDataFrame(LATE, TRIP_RECORDS).coalesce(1).write.parquet(os.path.join(source, "part999"))
    merged = merge_landed_trips(spark, f"{source}/*", store, f"{scratch}/ckpt")
    rebuilt = fact_from_trips(valid_trips(spark.createDataFrame(DAY1 + DAY2 + LATE, TRIP_RECORDS)))
    assert multiset(merged, MERGED_FACT_COLUMNS) == multiset(rebuilt, MERGED_FACT_COLUMNS)
    cards = {r.pickup_date.day: (r.trip_count, r.total_revenue) for r in merged.where("payment_type = 1").collect()}
    assert cards == {1: (2, 27.5), 2: (1, 44.0)}


def test_restatements_count_files_in_landing_order(spark, scratch):
    def landed(name, day, rows):
        return spark.createDataFrame([(name, dt.datetime(2024, 2, day), *r) for r in rows], LANDED_TRIP_RECORDS)

    store = TableStore(spark, scratch)
    merge_trip_files(store, landed("b", 9, LATE))
    log = merge_trip_files(store, landed("a", 3, DAY1 + DAY2))
    again = merge_trip_files(store, landed("b", 9, LATE))
    want = [("a", 1, 4, 74.0, 4, 74.0, False), ("a", 2, 1, 44.0, 1, 44.0, False), ("b", 1, 2, 67.5, 6, 141.5, True)]
    for got in (log, again):
        assert sorted((r.source_file, r.pickup_date.day, r.added_trips, r.added_revenue, r.trips_so_far,
                       r.revenue_so_far, r.restated) for r in got.collect()) == want
    totals = {r.pickup_date.day: (r.trip_count, r.total_revenue) for r in store.read("daily_trip_totals").collect()}
    assert totals == {1: (6, 141.5), 2: (1, 44.0)}
