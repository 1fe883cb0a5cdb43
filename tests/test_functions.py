import datetime as dt
import math

from pyspark.sql import functions as F

from strata.functions import (
    CLEAN_PAYMENT_DEFAULT,
    CLEAN_PAYMENT_LABELS,
    REPORT_PAYMENT_DESCRIPTION_DEFAULT,
    REPORT_PAYMENT_DESCRIPTIONS,
    REPORT_PAYMENT_NAME_DEFAULT,
    REPORT_PAYMENT_NAMES,
    bucketize,
    date_key,
    decimal_text,
    decode_codes,
    duration_minutes,
    exact_mean,
    exact_sum,
    in_box,
    strict_date,
    weekend_flag,
)
from strata.functions.keys import surrogate_key
from strata.functions.parse import is_decimal_text, is_no_figure
from strata.operators.aggregates import daily_aggregate


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_duration_truncates_each_end_and_ignores_daylight_saving(spark):
    rows = [
        (ts("2024-01-01 08:00:00"), ts("2024-01-01 08:14:59"), 14.98),
        (ts("2024-01-01 09:00:00.900"), ts("2024-01-01 09:15:00.100"), 15.0),
        (ts("2024-01-02 10:00:00"), ts("2024-01-02 10:45:01"), 45.02),
        # 02:00-03:00 does not exist on this day in New York; the wall clock still gives 80 minutes.
        (ts("2024-03-10 01:30:00"), ts("2024-03-10 02:50:00"), 80.0),
        (ts("2024-01-01 08:00:00"), None, None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want double")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(duration_minutes(F.col("a"), F.col("b")).alias("d"), "want").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.d for r in got] == [r.want for r in got]


def test_trip_length_bounds(spark):
    df = spark.createDataFrame([(14.99,), (15.0,), (30.0,), (45.0,), (45.01,), (None,)], "m double")
    got = [r.t for r in df.select(bucketize(F.col("m")).alias("t")).collect()]
    assert got == ["short", "medium", "medium", "medium", "long", "long"]


def test_payment_vocabularies(spark):
    df = spark.createDataFrame([(c,) for c in [1, 2, 3, 4, 5, 6, 0, 99, None]], "c bigint")
    got = df.select(
        decode_codes(F.col("c"), CLEAN_PAYMENT_LABELS, CLEAN_PAYMENT_DEFAULT).alias("clean"),
        decode_codes(F.col("c"), REPORT_PAYMENT_NAMES, REPORT_PAYMENT_NAME_DEFAULT).alias("name"),
        decode_codes(F.col("c"), REPORT_PAYMENT_DESCRIPTIONS, REPORT_PAYMENT_DESCRIPTION_DEFAULT).alias("desc"),
    ).collect()
    assert [r.clean for r in got] == ["Credit card", "Cash", "No charge", "Dispute"] + ["Unknown"] * 5
    assert [r.name for r in got] == ["Credit Card", "Cash", "No Charge", "Dispute", "Unknown", "Voided Trip",
                                     "Other", "Other", "Other"]
    assert got[5].desc == "Trip was voided" and got[8].desc == "Unknown payment type"


def test_strict_date_and_decimal_text(spark):
    rows = [("2024-01-05", " 1.0950 "), ("2024/01/05", "NaN"), ("05.01.2024", ""), ("2024-02-30", "1,0950"),
            ("2024-1-5", "abc"), (None, None), ("2024-12-31", "173.13")]
    df = spark.createDataFrame(rows, "d string, v string")
    got = df.select(strict_date(F.col("d")).alias("d"), decimal_text(F.col("v")).alias("v"),
                    is_decimal_text(F.col("v")).alias("ok"), is_no_figure(F.col("v")).alias("none")).collect()
    assert [r.d for r in got] == [dt.date(2024, 1, 5), None, None, None, None, None, dt.date(2024, 12, 31)]
    assert [r.v for r in got] == [1.095, None, None, None, None, None, 173.13]
    assert [r.ok for r in got] == [True, False, False, False, False, False, True]
    assert [r.none for r in got][:3] == [False, True, True]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29),), (dt.date(2021, 1, 4),), (None,)], "d date")
    got = df.select(date_key(F.col("d")).alias("k"), weekend_flag(F.col("d")).alias("w")).collect()
    assert [(r.k, r.w) for r in got] == [(20200229, 1), (20210104, 0), (None, None)]


def test_box_edges_are_inside_and_null_is_outside(spark):
    rows = [(-74.05, 40.58), (-73.75, 40.90), (-74.06, 40.70), (None, 40.70), (0.0, 0.0)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    got = [r.i for r in df.select(in_box(F.col("lon"), F.col("lat")).alias("i")).collect()]
    assert got == [True, True, False, False, False]


def test_exact_sums_do_not_depend_on_partitioning(spark):
    values = [(0.1,), (0.2,), (0.3,), (1234.56,), (-0.07,), (None,)] * 500
    df = spark.createDataFrame(values, "x double")
    one = df.coalesce(1).agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).first()
    many = df.repartition(16).agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).first()
    assert one == many
    assert one.s == 617545.0
    assert one.m == 247.018


def test_surrogate_key_is_stable_and_null_aware(spark):
    rows = [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 1), None), (dt.date(2024, 1, 2), 1)]
    df = spark.createDataFrame(rows, "d date, p bigint")
    a = [r.k for r in df.select(surrogate_key("d", "p").alias("k")).collect()]
    b = [r.k for r in df.repartition(3).orderBy("d", "p").select(surrogate_key("d", "p").alias("k")).collect()]
    assert len(set(a)) == 3 and set(a) == set(b)
    assert all(0 <= k < 2 ** 60 for k in a)


def test_sums_keep_finer_decimals_and_means_skip_nan(spark):
    df = spark.createDataFrame([(0.004, 1.0), (0.004, float("nan")), (0.004, 3.0)], "fine double, gap double")
    fine, gap = df.agg(exact_sum("fine"), exact_mean("gap")).first()
    assert abs(fine - 0.012) < 1e-12 and gap == 2.0


def test_sums_take_any_amount(spark):
    inf = float("inf")
    groups = {"large": [1e18, 2.5, 0.1], "infinite": [inf, 1.0], "both": [inf, -inf], "fine": [0.1, 0.2, 0.005], "none": [None, float("nan")]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    rows = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(exact_sum("v").alias("s"), exact_mean("v").alias("m")).collect()}
    assert rows["large"][0] == 1e18 and rows["infinite"] == (inf, inf) and math.isnan(rows["both"][0])
    assert math.isclose(rows["fine"][0], 0.305) and rows["none"] == (None, None)


def test_daily_fact_takes_any_amount(spark):
    at = dt.datetime(2024, 1, 2, 8)
    row = {"tpep_pickup_datetime": at, "payment_type": 1, "passenger_count": 1.0, "trip_distance": 1.0, "fare_amount": 1e18,
           "tip_amount": float("inf"), "tolls_amount": 0.1, "total_amount": 1e300, "trip_duration_minutes": 5.0}
    df = spark.createDataFrame([row, row])
    fact = daily_aggregate(df, ["payment_type"]).first()
    assert (fact.total_fare_amount, fact.total_tip_amount, fact.total_tolls_amount, fact.total_revenue) == (2e18, float("inf"), 0.2, 2e300)
