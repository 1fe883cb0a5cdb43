"""The versioned table store and the full refresh: replace whole, survive failures, resume, repeat."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import refresh
from strata.plans.refresh import TABLE_ORDER, run_full_refresh
from strata.plans.trips import valid_trips
from strata.sources.readers import read_feed
from strata.sources.tables import TableStore

AT = dt.datetime(2025, 1, 2, 3, 4, 5)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_failed_write_leaves_previous_table_readable(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(3), "t")
    broken = spark.range(5).withColumn("x", F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(1))
    with pytest.raises(Exception):
        store.write(broken, "t")
    assert store.read("t").count() == 3
    store.write(spark.range(7), "t")
    assert store.read("t").count() == 7


def test_full_refresh_writes_nine_tables_in_order(spark, scratch, sf001):
    counts = {r.table_name: r.row_count for r in run_full_refresh(spark, sf001, TableStore(spark, scratch), AT).collect()}
    assert list(counts) == TABLE_ORDER
    raw = read_feed(spark, sf001, "trip_records")
    assert counts["bronze_nyc_taxi_yellow"] == raw.count()
    assert counts["silver_nyc_taxi"] == valid_trips(raw).count()
    assert counts["dim_date"] == 2922
    assert counts["bronze_worldbank_gdp"] == counts["silver_worldbank_gdp"] == 6
    assert counts["fact_taxi_daily"] == counts["fact_taxi_daily_enriched"]
    fact = TableStore(spark, scratch).read("fact_taxi_daily")
    assert fact.agg(F.sum("trip_count")).first()[0] == counts["silver_nyc_taxi"]


def test_rerun_with_pinned_clock_gives_identical_tables(spark, scratch, sf001):
    first, second = TableStore(spark, f"{scratch}/a"), TableStore(spark, f"{scratch}/b")
    run_full_refresh(spark, sf001, first, AT)
    run_full_refresh(spark, sf001, second, AT)
    for name in TABLE_ORDER:
        assert _rows(first.read(name)) == _rows(second.read(name)), name


def test_restart_after_a_stop_completes_the_run(spark, scratch, sf001, monkeypatch):
    store = TableStore(spark, scratch)
    real = refresh.fact_from_trips

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "fact_from_trips", stop)
    with pytest.raises(RuntimeError):
        run_full_refresh(spark, sf001, store, AT)
    assert store.read("silver_nyc_taxi") is not None
    assert store.read("fact_taxi_daily") is None
    monkeypatch.setattr(refresh, "fact_from_trips", real)
    counts = {r.table_name: r.row_count for r in run_full_refresh(spark, sf001, store, AT).collect()}
    assert all(v is not None for v in counts.values())
    assert len(store.committed_versions("bronze_nyc_taxi_yellow")) == 1


def test_catalog_table_follows_the_newest_version(spark, scratch):
    store = TableStore(spark, scratch, catalog=True)
    store.write(spark.range(3), "strata_catalog_probe")
    assert spark.read.table("strata_catalog_probe").count() == 3
    store.write(spark.range(8), "strata_catalog_probe")
    assert spark.read.table("strata_catalog_probe").count() == 8
    assert spark.catalog.getTable("strata_catalog_probe").tableType.upper() == "EXTERNAL"
    spark.sql("DROP TABLE strata_catalog_probe")
    assert store.read("strata_catalog_probe").count() == 8


def test_stale_versions_lists_all_but_the_newest(spark, scratch):
    store = TableStore(spark, scratch)
    paths = [store.write(spark.range(n), "t").path for n in (1, 2, 3, 4)]
    assert store.stale_versions("t", keep=2) == paths[:2]
    assert store.stale_versions("t", keep=10) == []
    assert store.read("t").count() == 4


def test_newest_write_is_current_whatever_its_run(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(1), "t", "20250101")
    store.write(spark.range(2), "t", "20240101-a")
    assert store.read("t").count() == 2
    assert store.read("t", "20250101").count() == 1 and store.read("t", "20240101-a").count() == 2


def test_published_tables_agree_when_read_by_name(spark, sf001):
    from strata.plans.refresh import published_tables_check
    from strata.plans.trips import bronze_trips

    bronze_trips(spark, sf001)  # leaves a temporary view that must not hide the published table
    checks = published_tables_check(spark, sf001).collect()
    assert len(checks) == 7 and all(r.passed for r in checks)


def test_rates_land_for_a_chosen_run_date(spark, sf001):
    import datetime as dt

    from strata.plans.rates import bronze_rates

    days = [r.date for r in bronze_rates(spark, sf001, as_of=dt.date(2024, 6, 30)).select("date").collect()]
    assert min(days) == dt.date(2023, 7, 3)  # the first working day within 365 days
