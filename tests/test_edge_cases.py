"""Edge cases on small tables built here: boundary trips, growth, gap filling, the calendar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.calendar import dim_date_from, date_spine
from strata.operators.cleaning import quarantine, zone_trip_rules
from strata.plans.gold import dim_date, enrich_fact, fact_from_trips
from strata.plans.indicator import with_growth
from strata.plans.rates import silver_rates_from
from strata.plans.trips import valid_trips
from strata.sources.schemas import TRIP_RECORDS

AT = dt.datetime(2025, 1, 1, 12, 0, 0)


def trip(pickup, dropoff, passengers, distance, code, total):
    p = dt.datetime.fromisoformat(pickup) if pickup else None
    d = dt.datetime.fromisoformat(dropoff) if dropoff else None
    return (1, p, d, passengers, distance, 1, "N", 161, 236, code, total - 2.0, 0.5, 0.5, 1.0, 0.0, 1.0, total,
            2.5, 0.0)


BOUNDARY_TRIPS = [
    trip("2024-01-01 08:00:00", "2024-01-01 08:14:59", 1.0, 2.0, 1, 12.0),
    trip("2024-01-01 09:00:00", "2024-01-01 09:15:00", 2.0, 0.0, 1, 30.0),
    trip("2024-01-01 23:30:00", "2024-01-02 00:15:00", 1.0, 9.0, 2, 40.0),
    trip("2024-01-02 10:00:00", "2024-01-02 10:45:01", 3.0, 12.0, 6, 50.0),
    trip("2018-12-31 12:00:00", "2018-12-31 12:05:00", 1.0, 1.0, None, 5.0),
    trip("2024-01-03 08:00:00", "2024-01-03 08:00:00", 1.0, 1.0, 1, 9.0),
    trip("2024-01-03 08:00:00", None, 1.0, 1.0, 1, 9.0),
    trip("2024-01-03 08:00:00", "2024-01-03 08:10:00", 1.0, 1.0, 1, 0.0),
    trip("2024-01-03 08:00:00", "2024-01-03 08:10:00", None, 1.0, 1, 9.0),
    trip("2024-01-03 08:00:00", "2024-01-03 08:10:00", 1.0, -0.1, 1, 9.0),
]


@pytest.fixture()
def boundary(spark):
    return spark.createDataFrame(BOUNDARY_TRIPS, TRIP_RECORDS)


def test_boundary_trips_are_classified(boundary):
    kept = valid_trips(boundary).orderBy("tpep_pickup_datetime").collect()
    assert [(r.trip_duration_minutes, r.trip_type) for r in kept] == [
        (5.0, "short"), (14.98, "short"), (15.0, "medium"), (45.0, "medium"), (45.02, "long")]
    assert [r.payment_type_desc for r in kept] == ["Unknown", "Credit card", "Credit card", "Cash", "Unknown"]


def test_quarantine_names_rules_and_partitions_input(boundary):
    bad = quarantine(boundary, zone_trip_rules()).orderBy("total_amount", "passenger_count").collect()
    assert len(bad) == 5
    assert sorted(tuple(r.failed_rules) for r in bad) == sorted([
        ("not_after_pickup",), ("dropoff_missing",), ("total_not_positive",),
        ("passengers_not_positive",), ("distance_negative",)])
    assert valid_trips(boundary).count() + len(bad) == boundary.count()


def test_enriched_fact_of_boundary_trips(boundary):
    fact = enrich_fact(fact_from_trips(valid_trips(boundary), AT)).orderBy("pickup_date", "payment_type")
    got = [(r.pickup_date, r.payment_type, r.trip_count, r.total_passengers, r.total_revenue,
            r.avg_trip_duration_min, r.date_id, r.payment_type_name) for r in fact.collect()]
    assert got == [
        (dt.date(2018, 12, 31), None, 1, 1.0, 5.0, 5.0, None, "Other"),
        (dt.date(2024, 1, 1), 1, 2, 3.0, 42.0, 14.99, 20240101, "Credit Card"),
        (dt.date(2024, 1, 1), 2, 1, 1.0, 40.0, 45.0, 20240101, "Cash"),
        (dt.date(2024, 1, 2), 6, 1, 3.0, 50.0, 45.02, 20240102, "Voided Trip"),
    ]
    keys = [r.taxi_fact_key for r in fact.collect()]
    assert len(set(keys)) == 4
    assert {r.fact_ingestion_timestamp for r in fact.collect()} == {AT}


def test_growth_against_previous_row_present(spark):
    rows = [("AAA", 2019, 1.0e12), ("AAA", 2020, 1.1e12), ("AAA", 2021, None), ("AAA", 2022, 1.2e12),
            ("AAA", 2024, 1.5e12), ("BBB", 2019, 0.0), ("BBB", 2020, 5.0e9), ("BBB", 2021, 4.0e9)]
    bronze = spark.createDataFrame(rows, "country_code string, year int, gdp_usd double").withColumn(
        "ingestion_timestamp", F.lit(AT).cast("timestamp"))
    got = {(r.country_code, r.year): (r.gdp_usd_billions, r.yoy_growth_pct)
           for r in with_growth(bronze, AT).collect()}
    assert got == {
        ("AAA", 2019): (1000.0, None), ("AAA", 2020): (1100.0, 10.0), ("AAA", 2021): (None, None),
        ("AAA", 2022): (1200.0, None), ("AAA", 2024): (1500.0, 25.0), ("BBB", 2019): (0.0, None),
        ("BBB", 2020): (5.0, None), ("BBB", 2021): (4.0, -20.0),
    }


def fx_bronze(spark, rows):
    schema = "date date, exchange_rate double, ingestion_timestamp timestamp, base_currency string, target_currency string"
    return spark.createDataFrame([(d, v, AT, b, t) for d, v, b, t in rows], schema)


def test_gap_filled_series_and_moving_average(spark):
    d = dt.date
    obs = [(d(2024, 1, 3), None), (d(2024, 1, 4), 1.10), (d(2024, 1, 5), 1.12), (d(2024, 1, 8), 1.08),
           (d(2024, 1, 9), None), (d(2024, 1, 10), 1.14), (d(2024, 1, 11), 1.17)]
    bronze = fx_bronze(spark, [(day, v, "USD", "EUR") for day, v in obs])
    got = silver_rates_from(bronze, AT).orderBy("date").collect()
    assert [r.date.day for r in got] == list(range(3, 12))
    assert [r.exchange_rate_filled for r in got] == [None, 1.10, 1.12, 1.12, 1.12, 1.08, 1.08, 1.14, 1.17]
    assert [r.exchange_rate_7d_avg for r in got] == [None, 1.1, 1.11, 1.1133, 1.115, 1.108, 1.1033, 1.1086, 1.1186]
    assert {(r.base_currency, r.target_currency) for r in got} == {("USD", "EUR")}
    assert [r.ingestion_timestamp is None for r in got] == [False] * 3 + [True] * 2 + [False] * 4


def test_series_never_mix_and_empty_input(spark):
    d = dt.date
    rows = [(d(2024, 1, 1), 1.0, "USD", "EUR"), (d(2024, 1, 3), 3.0, "USD", "EUR"),
            (d(2024, 1, 2), 10.0, "GBP", "EUR"), (d(2024, 1, 5), 20.0, "GBP", "EUR")]
    got = silver_rates_from(fx_bronze(spark, rows), AT).orderBy("base_currency", "date").collect()
    gbp = [(r.date.day, r.exchange_rate_filled, r.exchange_rate_7d_avg) for r in got if r.base_currency == "GBP"]
    usd = [(r.date.day, r.exchange_rate_filled, r.exchange_rate_7d_avg) for r in got if r.base_currency == "USD"]
    assert gbp == [(2, 10.0, 10.0), (3, 10.0, 10.0), (4, 10.0, 10.0), (5, 20.0, 12.5)]
    assert usd == [(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 3.0, 1.6667)]
    assert silver_rates_from(fx_bronze(spark, []), AT).count() == 0


def test_calendar_dimension(spark):
    cal = dim_date(spark)
    assert cal.count() == 2922
    assert cal.filter("is_weekend = 1").count() == 834
    rows = {r.calendar_date: r for r in cal.filter(F.col("calendar_date").isin(
        dt.date(2019, 1, 1), dt.date(2020, 2, 29), dt.date(2021, 1, 3), dt.date(2024, 12, 30))).collect()}
    got = [(r.date_id, r.quarter, r.day_of_week, r.week_of_year, r.day_of_year, r.day_name, r.is_weekend)
           for _, r in sorted(rows.items())]
    assert got == [
        (20190101, 1, 3, 1, 1, "Tuesday", 0),
        (20200229, 1, 7, 9, 60, "Saturday", 1),
        (20210103, 1, 1, 53, 3, "Sunday", 1),
        (20241230, 4, 2, 1, 365, "Monday", 0),
    ]
    assert rows[dt.date(2020, 2, 29)].month_name == "February"


def test_spine_handles_a_single_day_and_reversed_range(spark):
    assert dim_date_from(date_spine(spark, "2024-02-29", "2024-02-29")).count() == 1
    assert date_spine(spark, "2024-03-01", "2024-02-01").count() == 0


def test_text_around_json_makes_a_response_unusable(spark):
    from strata.plans.indicator import classify_responses

    bodies = ['[{"page": 1}, []]', "502 Bad Gateway", '[{"page": 1}, []]<html></html>', '[{"page": 1}, []], 2', '{"message": "x"}', ""]
    got = classify_responses(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert [r.reason for r in got] == [None, "not_json", "not_json", "not_json", "no_record_list", "not_json"]
