"""Laws over the test tables: landing keeps every row, cleaning partitions the input, estimates stay in bounds."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.cleaning import gps_trip_rules, quarantine, zone_trip_rules
from strata.plans import gold, indicator, rates, trips
from strata.plans.gold import fact_from_trips
from strata.plans.trips import land, valid_gps_trips, valid_trips
from strata.sources.readers import read_feed
from strata.sources.schemas import GPS_TRIP_COLUMNS, TRIP_COLUMNS


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_keeps_every_row(spark, sf001):
    raw = read_feed(spark, sf001, "trip_records")
    landed = land(raw)
    assert landed.columns == TRIP_COLUMNS + ["ingestion_timestamp"]
    assert same_multiset(landed.drop("ingestion_timestamp"), raw)
    assert landed.select("ingestion_timestamp").distinct().count() == 1


def test_cleaning_and_quarantine_partition_the_input(spark, sf001):
    raw = read_feed(spark, sf001, "trip_records")
    kept = valid_trips(raw).select(*TRIP_COLUMNS)
    bad = quarantine(raw, zone_trip_rules())
    assert same_multiset(kept.unionByName(bad.drop("failed_rules")), raw)
    assert bad.filter(F.size("failed_rules") == 0).count() == 0
    gps = read_feed(spark, sf001, "gps_trip_records")
    gps_bad = quarantine(gps, gps_trip_rules())
    assert same_multiset(valid_gps_trips(gps).select(*GPS_TRIP_COLUMNS).unionByName(gps_bad.drop("failed_rules")), gps)


def test_fact_counts_add_up_and_keys_are_unique(spark, sf01):
    valid = valid_trips(read_feed(spark, sf01, "trip_records"))
    fact = fact_from_trips(valid)
    assert fact.agg(F.sum("trip_count")).first()[0] == valid.count()
    assert fact.select("taxi_fact_key").distinct().count() == fact.count()
    summary = gold.payment_summary_report(spark, sf01)
    assert summary.agg(F.sum("total_trips")).first()[0] == valid.count()
    revenue = [r.total_revenue for r in summary.collect()]
    assert revenue == sorted(revenue, reverse=True)


def test_zone_fact_and_geo_fact_add_up(spark, sf01):
    valid = valid_trips(read_feed(spark, sf01, "trip_records"))
    assert trips.zone_daily_fact(spark, sf01).agg(F.sum("trip_count")).first()[0] == valid.count()
    geo = gold.fact_daily_geo(spark, sf01)
    assert geo.agg(F.sum("trip_count")).first()[0] == valid_gps_trips(read_feed(spark, sf01, "gps_trip_records")).count()


def test_approximate_distinct_counts_within_five_percent(spark, sf01):
    valid = valid_trips(read_feed(spark, sf01, "trip_records"))
    exact = valid.groupBy("pickup_date").agg(
        F.countDistinct("PULocationID").alias("zones"),
        F.countDistinct("PULocationID", "DOLocationID").alias("routes"))
    est = trips.approx_daily_zone_coverage(spark, sf01).join(trips.approx_distinct_routes(spark, sf01), "pickup_date")
    joined = exact.join(est, "pickup_date", "full")
    assert joined.count() == exact.count()
    bad = joined.filter((F.abs(F.col("approx_pickup_zones") - F.col("zones")) > 0.05 * F.col("zones"))
                        | (F.abs(F.col("approx_routes") - F.col("routes")) > 0.05 * F.col("routes")))
    assert bad.count() == 0


def _rank_ok(values, sample, q, slack=0.01):
    n = len(values)
    below = sum(1 for v in values if v < sample)
    at_most = sum(1 for v in values if v <= sample)
    return below - slack * n <= q * n <= at_most + slack * n


def test_approximate_quantiles_within_rank_bounds(spark, sf001):
    valid = valid_trips(read_feed(spark, sf001, "trip_records"))
    per_day = {r.pickup_date: sorted(r.d) for r in
               valid.groupBy("pickup_date").agg(F.collect_list("trip_duration_minutes").alias("d")).collect()}
    for r in trips.approx_duration_quantiles(spark, sf001).collect():
        assert _rank_ok(per_day[r.pickup_date], r.p50_minutes, 0.5)
        assert _rank_ok(per_day[r.pickup_date], r.p90_minutes, 0.9)
    per_code = {r.payment_type: sorted(r.t) for r in
                valid.groupBy("payment_type").agg(F.collect_list("total_amount").alias("t")).collect()}
    for r in trips.approx_fare_quantiles_by_payment(spark, sf001).collect():
        assert _rank_ok(per_code[r.payment_type], r.p50_total, 0.5)
        assert _rank_ok(per_code[r.payment_type], r.p95_total, 0.95)


def test_dense_series_have_one_row_per_day(spark, sf001):
    series = rates.all_series(spark, sf001)
    profile = rates.fx_gap_profile_by_series(spark, sf001)
    bad = profile.filter(F.col("total_days") != F.datediff("date_to", "date_from") + 1)
    assert bad.count() == 0
    assert series.groupBy("base_currency", "target_currency", "date").count().filter("count > 1").count() == 0
    w = Window.partitionBy("base_currency", "target_currency").orderBy("date")
    filled_again = series.withColumn("again", F.last("exchange_rate_filled", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    assert filled_again.filter(~F.col("again").eqNullSafe(F.col("exchange_rate_filled"))).count() == 0
    observed = series.filter(F.col("exchange_rate").isNotNull())
    assert observed.filter(F.col("exchange_rate") != F.col("exchange_rate_filled")).count() == 0


def test_landed_gdp_has_one_row_per_country_year(spark, sf001):
    landed = indicator.bronze_indicator_all_rows(spark, sf001)
    assert landed.groupBy("country_code", "year").count().filter("count > 1").count() == 0
    usa = indicator.bronze_indicator_rows(spark, sf001)
    assert {r.country_code for r in usa.collect()} <= {"USA"}
    assert usa.filter(~F.col("year").between(2019, 2024)).count() == 0
    usable = indicator.indicator_records(spark, sf001).select("response_id").distinct().count()
    unusable = indicator.indicator_response_quarantine(spark, sf001).count()
    responses = read_feed(spark, sf001, "indicator_responses")
    empty_lists = responses.count() - usable - unusable
    assert empty_lists >= 0


def test_bronze_rates_keep_the_lookback_window(spark, sf001):
    landed = rates.bronze_rates_rows(spark, sf001)
    assert landed.filter(F.col("date") < F.lit("2024-01-01").cast("date")).count() == 0
    assert landed.groupBy("date").count().filter("count > 1").count() == 0
    assert {(r.base_currency, r.target_currency) for r in landed.select("base_currency", "target_currency").distinct().collect()} == {("USD", "EUR")}
