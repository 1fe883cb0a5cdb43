"""Jobs whose rows carry run-time stamps: every other column is compared with a DuckDB statement."""

import datetime as dt
import math
import os

import duckdb
import pytest

from strata.plans import gold, indicator, rates, trips
from strata.streaming import ingest

STAMPS = {"ingestion_timestamp", "silver_processed_timestamp", "fact_ingestion_timestamp"}

CASES = {
    "bronze_trips": (trips.bronze_trips, trips.LANDED_TRIPS_UNSTAMPED_SQL),
    "bronze_gps_trips": (trips.bronze_gps_trips, trips.LANDED_GPS_TRIPS_UNSTAMPED_SQL),
    "silver_trips": (trips.silver_trips, trips.CLEANED_TRIPS_UNSTAMPED_SQL),
    "silver_trips_geo": (trips.silver_trips_geo, trips.CLEANED_GPS_TRIPS_UNSTAMPED_SQL),
    "bronze_indicator": (indicator.bronze_indicator, indicator.LANDED_GDP_REQUEST_UNSTAMPED_SQL),
    "bronze_indicator_all": (indicator.bronze_indicator_all, indicator.LANDED_GDP_ALL_UNSTAMPED_SQL),
    "silver_indicator": (indicator.silver_indicator, indicator.GDP_GROWTH_UNSTAMPED_SQL),
    "bronze_rates": (rates.bronze_rates, rates.LANDED_RATES_UNSTAMPED_SQL),
    "silver_rates": (rates.silver_rates, rates.DENSE_LANDED_RATES_UNSTAMPED_SQL),
    "fact_daily": (gold.fact_daily, gold.FACT_DAILY_UNSTAMPED_SQL),
    "fact_daily_enriched": (gold.fact_daily_enriched, gold.FACT_DAILY_ENRICHED_UNSTAMPED_SQL),
    "incremental_trip_ingest": (ingest.incremental_trip_ingest, trips.LANDED_TRIPS_UNSTAMPED_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_unstamped_columns_match_statement(spark, sf01, name):
    job, sql = CASES[name]
    df = job(spark, sf01)
    stamps = [c for c in df.columns if c in STAMPS]
    assert stamps, "a stamped job carries at least one stamp"
    for stamp in stamps:
        assert df.select(stamp).dropna().distinct().count() <= 1
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in ("trip_records", "gps_trip_records", "indicator_responses", "rate_observations"):
        con.execute(f"create view {t} as select * from '{os.path.join(sf01, t)}.parquet'")
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in df.drop(*stamps).collect()), key=repr)
    assert got == want
