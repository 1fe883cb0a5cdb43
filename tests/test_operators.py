"""Generic operators on small frames built here, including odd rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.operators import (
    cast_columns,
    catalog_row_counts,
    date_hour,
    dedupe_by_key,
    dedupe_latest,
    densify_dates,
    filter_bbox,
    filter_recent,
    filter_series_range,
    forward_fill,
    gap_profile,
    lookup_date_key,
    moving_average,
    rejection_rate,
    select_rename,
    tag_constants,
    upsert,
)
from strata.operators.calendar import attach_date_key
from strata.operators.cleaning import stamp_audit
from strata.operators.ranking import sort_rows
from strata.operators.timeseries import growth_pct, lag_value
from strata.plans.gold import dim_date
from strata.plans.indicator import ingest_indicator_json
from strata.sources.tables import read_table, write_table


def test_cast_columns_gives_null_for_bad_text_and_nan(spark):
    df = spark.createDataFrame([("2024", "1.5", "2024-01-02"), ("x", "NaN", "02.01.2024"), (None, "", None)],
                               "year string, value string, d string")
    got = cast_columns(df, {"year": "int", "value": "double", "d": "date"}).collect()
    assert [(r.year, r.value, r.d) for r in got] == [(2024, 1.5, dt.date(2024, 1, 2)), (None, None, None),
                                                      (None, None, None)]


def test_filter_bbox_and_projection(spark):
    df = spark.createDataFrame([(-74.0, 40.7, -73.9, 40.8), (-74.0, 40.7, None, 40.8), (0.0, 0.0, -73.9, 40.8)],
                               "pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
                               "dropoff_latitude double")
    kept = filter_bbox(df)
    assert kept.count() == 1
    renamed = select_rename(kept, {"pickup_latitude": "lat", "pickup_longitude": "lon"})
    assert renamed.columns == ["lat", "lon"]
    assert tag_constants(renamed, {"base_currency": "USD"}).first().base_currency == "USD"


def test_dedupe_first_and_latest(spark):
    rows = [("a", 3, "x"), ("a", 1, None), ("a", 1, "y"), ("b", None, "z"), ("b", 2, "w")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    first = {r.k: (r.o, r.v) for r in dedupe_by_key(df, ["k"], ["o", "v"]).collect()}
    assert first == {"a": (1, "y"), "b": (2, "w")}
    latest = {r.k: (r.o, r.v) for r in dedupe_latest(df, ["k"], ["o"]).collect()}
    assert latest == {"a": (3, "x"), "b": (2, "w")}


def test_recent_and_series_filters(spark):
    df = spark.createDataFrame([("USA", 2018), ("USA", 2019), ("USA", 2024), ("USA", 2025), ("usa", 2020),
                                ("FRA", 2020)], "c string, y int")
    assert filter_series_range(df, "c", ["USA"], "y", 2019, 2024).count() == 2
    dates = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 1, 1),), (None,)], "d date")
    assert filter_recent(dates, "d", 365, dt.date(2024, 12, 31)).count() == 1


def test_densify_fill_and_average_with_keys(spark):
    rows = [("A", dt.date(2024, 1, 1), 1.0), ("A", dt.date(2024, 1, 4), None), ("A", dt.date(2024, 1, 5), 3.0)]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    dense = densify_dates(df, "d", ["k"], flag="added")
    assert dense.count() == 5 and dense.filter("added").count() == 2
    filled = forward_fill(dense, "v", "d", ["k"])
    avg = moving_average(filled, "v_filled", "d", ["k"], n=2, scale=2)
    got = [(r.v_filled, r.v_filled_2d_avg) for r in avg.orderBy("d").collect()]
    assert got == [(1.0, 1.0), (1.0, 1.0), (1.0, 1.0), (1.0, 1.0), (3.0, 2.0)]
    profile = gap_profile(dense, "d", "v", ["k"]).first()
    assert (profile.total_days, profile.missing_original) == (5, 3)
    assert gap_profile(dense.filter("false"), "d", "v").first().total_days == 0


def test_upsert_matches_null_keys(spark):
    old = spark.createDataFrame([(1, None, 10), (1, 2, 20), (2, 2, 30)], "a int, b int, v int")
    new = spark.createDataFrame([(1, None, 11), (3, 3, 40)], "a int, b int, v int")
    got = sorted(map(tuple, upsert(old, new, ["a", "b"]).collect()), key=repr)
    assert got == sorted([(1, None, 11), (1, 2, 20), (2, 2, 30), (3, 3, 40)], key=repr)


def test_date_hour_and_calendar_lookup(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),), (dt.datetime(2027, 1, 1, 0, 5),)],
                               "t timestamp_ntz")
    with_parts = date_hour(df, "t", "pickup")
    assert [(r.pickup_date, r.pickup_hour) for r in with_parts.collect()] == [
        (dt.date(2024, 3, 10), 2), (dt.date(2027, 1, 1), 0)]
    keyed = lookup_date_key(with_parts, dim_date(spark), "pickup_date")
    assert sorted(r.date_id or 0 for r in keyed.collect()) == [0, 20240310]


def test_rejection_rate_of_empty_input(spark):
    empty = spark.createDataFrame([], "x int")
    r = rejection_rate(empty, empty).first()
    assert (r.raw_count, r.clean_count, r.removed, r.removed_pct) == (0, 0, 0, None)
    raw = spark.range(12)
    r = rejection_rate(raw, raw.filter("id % 4 = 0")).first()
    assert (r.raw_count, r.clean_count, r.removed, r.removed_pct) == (12, 3, 9, 75.0)


def test_catalog_row_counts_reports_missing_tables(spark):
    spark.range(4).createOrReplaceTempView("strata_probe_table")
    got = {r.table_name: r.row_count for r in
           catalog_row_counts(spark, names=["strata_probe_table", "strata_missing_table"]).collect()}
    assert got == {"strata_probe_table": 4, "strata_missing_table": None}


def test_json_response_files(spark, scratch):
    # Made-up service answers for the test: one good page, one error object, one cut-off body.
    bodies = {
        "good.json": '[{"page":1},[{"countryiso3code":"AAA","date":"2020","value":1.5e12,"indicator":{"id":"G"}},'
                     '{"countryiso3code":"AAA","date":"2021","value":null,"indicator":{"id":"G"}}]]',
        "error.json": '[{"message":[{"id":"120","key":"Invalid value"}]}]',
        "cut.json": '[{"page":1},[{"countryiso3code":"AA',
    }
    for name, body in bodies.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(body)
    got = ingest_indicator_json(spark, scratch).select("country_code", "year", "gdp_usd", "indicator_id").collect()
    assert sorted(map(tuple, got), key=repr) == [("AAA", 2020, 1.5e12, "G"), ("AAA", 2021, None, "G")]


def test_dedupe_does_not_depend_on_partitioning(spark):
    rows = [(k % 7, k % 5, float(k), None if k % 11 == 0 else f"s{k}") for k in range(500)]
    df = spark.createDataFrame(rows, "k int, o int, v double, s string")
    a = sorted(map(tuple, dedupe_latest(df.coalesce(1), ["k"], ["o", "v"]).collect()))
    b = sorted(map(tuple, dedupe_latest(df.repartition(13, "o"), ["k"], ["o", "v"]).collect()))
    c = sorted(map(tuple, dedupe_by_key(df.repartition(5), ["k"], ["s", "v"]).collect()), key=repr)
    d = sorted(map(tuple, dedupe_by_key(df.coalesce(1), ["k"], ["s", "v"]).collect()), key=repr)
    assert a == b and c == d


def test_spine_between_covers_every_day_across_months(spark):
    from strata.operators.calendar import spine_between

    spans = [(dt.date(2024, 1, 31), dt.date(2024, 1, 31)), (dt.date(2023, 12, 30), dt.date(2024, 3, 2)),
             (dt.date(2002, 12, 31), dt.date(2027, 1, 1))]
    for lo, hi in spans:
        bounds = spark.createDataFrame([(lo, hi)], "min_date date, max_date date")
        got = sorted(r[0] for r in spine_between(bounds).collect())
        assert got == [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    empty = spark.createDataFrame([(None, None)], "min_date date, max_date date")
    assert spine_between(empty).count() == 0


def test_strict_cast_raises_on_bad_text(spark):
    import pytest

    df = spark.createDataFrame([("2024",), ("x",)], "year string")
    with pytest.raises(Exception):
        cast_columns(df, {"year": "int"}, strict=True).collect()


def test_hot_key_holding_a_third_of_rows_is_combined_before_the_shuffle(spark):
    from strata.operators.aggregates import daily_aggregate

    base = dt.datetime(2024, 1, 1, 8)
    rows = [(161 if i % 3 == 0 else i % 50, base + dt.timedelta(minutes=i), 10.0 + i % 7, 1.0 + i % 3)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "zone int, tpep_pickup_datetime timestamp_ntz, total_amount double, "
                                     "passenger_count double").repartition(8)
    agg = daily_aggregate(df, ["zone"], ["trip_count", "total_revenue", "total_passengers"])
    hot = [r for r in agg.collect() if r.zone == 161]
    assert sum(r.trip_count for r in hot) == 1000
    assert sum(r.total_revenue for r in hot) == sum(r[2] for r in rows if r[0] == 161)
    plan = agg._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan
    latest = dedupe_latest(df, ["zone"], ["tpep_pickup_datetime"])
    assert "partial_max_by" in latest._jdf.queryExecution().executedPlan().toString()
    assert {r.zone: r.tpep_pickup_datetime for r in latest.collect()}[161] == base + dt.timedelta(minutes=2997)


def test_previous_values_and_growth(spark):
    df = spark.createDataFrame([("a", 1, 100.0), ("a", 2, 150.0), ("a", 4, None), ("b", 1, 0.0), ("b", 2, 5.0)], "k string, t int, v double")
    rows = growth_pct(lag_value(df, "v", "t", ["k"]), "v", "t", ["k"]).orderBy("k", "t").collect()
    assert [(r.prev_v, r.growth_pct) for r in rows] == [(None, None), (100.0, 50.0), (150.0, None), (None, None), (0.0, None)]
    assert [r.prev_v for r in lag_value(df, "v", "t", ["k"], offset=2).orderBy("k", "t").collect()] == [None, None, 100.0, None, None]


def test_calendar_keys_stamps_and_order(spark):
    days = [dt.date(2024, 1, 1), None, dt.date(2023, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    at = dt.datetime(2024, 5, 6, 7, 8)
    rows = sort_rows(stamp_audit(attach_date_key(df, "day", "2024-01-01", "2024-12-31"), "at", at), ["day"]).collect()
    assert [(r.day, r.date_id) for r in rows] == [(None, None), (days[2], None), (days[0], 20240101)]
    assert len({r["at"] for r in rows}) == 1
    assert sort_rows(df, [F.desc("day")]).first().day == days[0]


def test_tables_are_replaced_and_read_by_name(spark, scratch):
    for n in (3, 2):
        write_table(spark.range(n), "counted_rows", scratch)
        assert read_table(spark, "counted_rows").count() == read_table(spark, "counted_rows", scratch).count() == n
