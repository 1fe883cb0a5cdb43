"""Plan shape: no Python in the hot path, filters and columns pushed into the scan, keyed windows."""

import pytest

from strata.plans import cross, demand, gold, indicator, rates, trips

JOBS = [
    trips.hourly_demand, trips.zone_daily_fact, trips.trip_exact_repeats, trips.rejection_by_rule,
    trips.trip_type_mix, trips.top_pickup_zones, trips.approx_distinct_routes,
    gold.monthly_payment_revenue, gold.dim_date_trip_span, gold.fact_daily_geo,
    indicator.gdp_growth_leaders, indicator.gdp_revision_log,
    rates.silver_rates_all_series, rates.fx_revision_conflicts, rates.stale_fx_fills,
    demand.peak_trips_in_progress, demand.zone_demand_forecast, rates.fx_cross_rates, rates.rates_as_of_download,
    cross.daily_revenue_eur, cross.gdp_eur_by_year,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_trip_filters_and_columns_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(trips.hourly_demand(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), IsNotNull(tpep_dropoff_datetime)" in text
    assert "GreaterThan(total_amount,0.0)" in text and "GreaterThan(passenger_count,0.0)" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "fare_amount" not in read_schema and "Airport_fee" not in read_schema


def test_series_windows_share_one_shuffle_by_series(spark, sf001):
    text = plan_text(rates.silver_rates_all_series(spark, sf001))
    assert "SinglePartition" not in text
    exchanges = [line for line in text.splitlines() if "Exchange " in line]
    assert len(exchanges) == 1 and "hashpartitioning(currency" in exchanges[0]


def test_length_mix_needs_one_shuffle(spark, sf001):
    text = plan_text(trips.trip_type_mix(spark, sf001))
    assert len([line for line in text.splitlines() if "Exchange " in line]) == 1


def test_hot_groups_are_aggregated_before_the_shuffle(spark, sf001):
    text = plan_text(trips.zone_daily_fact(spark, sf001))
    assert "partial_count" in text and "partial_sum" in text


def test_gps_fact_keeps_its_rows_when_labelled(spark, sf001):
    from strata.plans.gold import fact_daily_geo, fact_daily_geo_enriched

    fact, labelled = fact_daily_geo(spark, sf001), fact_daily_geo_enriched(spark, sf001)
    assert labelled.columns == [*fact.columns, "payment_type_name", "payment_description"]
    assert sorted(map(str, labelled.select(*fact.columns).collect())) == sorted(map(str, fact.collect()))
    cards = labelled.where("payment_type = 1").select("payment_type_name").distinct().collect()
    assert [r[0] for r in cards] == ["Credit Card"]


def test_the_city_box_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(gold.fact_daily_geo(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = text.split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(pickup_longitude,-74.05)" in pushed and "LessThanOrEqual(dropoff_latitude,40.9)" in pushed
