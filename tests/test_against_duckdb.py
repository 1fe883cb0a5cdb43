"""Each job with an exact result is compared with a DuckDB statement of that result."""

import datetime as dt
import math
import os

import duckdb
import pytest

from strata.plans import cross, demand, gold, indicator, merges, rates, trips
from strata.streaming import trips as streams

FEEDS = ["trip_records", "landed_trip_records", "gps_trip_records", "indicator_responses", "rate_observations"]

CASES = {
    "rejection_rate": (trips.rejection_rate_report, trips.REJECTION_RATE_SQL),
    "rejection_by_rule": (trips.rejection_by_rule, trips.REJECTION_BY_RULE_SQL),
    "daily_rejection_rate": (trips.daily_rejection_rate, trips.DAILY_REJECTION_RATE_SQL),
    "gps_box_rejections": (trips.gps_box_rejections, trips.GPS_BOX_REJECTIONS_SQL),
    "trip_exact_repeats": (trips.trip_exact_repeats, trips.TRIP_EXACT_REPEATS_SQL),
    "hourly_demand": (trips.hourly_demand, trips.HOURLY_DEMAND_SQL),
    "zone_hour_profile": (trips.zone_hour_profile, trips.ZONE_HOUR_PROFILE_SQL),
    "zone_pair_flows": (trips.zone_pair_flows, trips.ZONE_PAIR_FLOWS_SQL),
    "zone_daily_fact": (trips.zone_daily_fact, trips.ZONE_DAILY_FACT_SQL),
    "top_pickup_zones": (trips.top_pickup_zones, trips.TOP_PICKUP_ZONES_SQL),
    "vendor_daily_summary": (trips.vendor_daily_summary, trips.VENDOR_DAILY_SUMMARY_SQL),
    "trip_type_mix": (trips.trip_type_mix, trips.TRIP_TYPE_MIX_SQL),
    "tip_share_by_payment": (trips.tip_share_by_payment, trips.TIP_SHARE_BY_PAYMENT_SQL),
    "airport_fee_audit": (trips.airport_fee_audit, trips.AIRPORT_FEE_AUDIT_SQL),
    "fare_component_check": (trips.fare_component_check, trips.FARE_COMPONENT_CHECK_SQL),
    "daily_net_revenue": (trips.daily_net_revenue, trips.DAILY_NET_REVENUE_SQL),
    "dim_date_trip_span": (gold.dim_date_trip_span, gold.DIM_DATE_TRIP_SPAN_SQL),
    "fact_daily_geo": (gold.fact_daily_geo, gold.FACT_DAILY_GEO_SQL),
    "trip_quarantine": (trips.trip_quarantine, trips.TRIP_QUARANTINE_SQL),
    "gps_trip_quarantine": (trips.gps_trip_quarantine, trips.GPS_TRIP_QUARANTINE_SQL),
    "streaming_silver_trips": (streams.streaming_silver_trips, streams.STREAMING_SILVER_TRIPS_SQL),
    "streaming_daily_fact": (streams.streaming_daily_fact, streams.STREAMING_DAILY_FACT_SQL),
    "streaming_hourly_zone_counts": (streams.streaming_hourly_zone_counts, streams.STREAMING_HOURLY_ZONE_COUNTS_SQL),
    "fx_rates_merge": (merges.fx_rates_merge, merges.FX_RATES_MERGE_SQL),
    "fact_daily_merge": (merges.fact_daily_merge, gold.MERGED_FACT_SQL),
    "daily_restatement_log": (merges.daily_restatement_log, merges.DAILY_RESTATEMENT_LOG_SQL),
    "streaming_trip_quarantine_summary": (streams.streaming_trip_quarantine_summary,
                                          streams.STREAMING_TRIP_QUARANTINE_SUMMARY_SQL),
    "peak_trips_in_progress": (demand.peak_trips_in_progress, demand.PEAK_TRIPS_IN_PROGRESS_SQL),
    "fx_cross_rates": (rates.fx_cross_rates, rates.FX_CROSS_RATES_SQL),
    "rates_as_of_download": (rates.rates_as_of_download, rates.RATES_AS_OF_DOWNLOAD_SQL),
    "dim_gdp_country": (indicator.dim_gdp_country, indicator.DIM_GDP_COUNTRY_SQL),
    "payment_summary": (gold.payment_summary_report, gold.PAYMENT_SUMMARY_SQL),
    "monthly_payment_revenue": (gold.monthly_payment_revenue, gold.MONTHLY_PAYMENT_REVENUE_SQL),
    "weekday_profile": (gold.weekday_profile, gold.WEEKDAY_PROFILE_SQL),
    "fact_calendar_misses": (gold.fact_calendar_misses, gold.FACT_CALENDAR_MISSES_SQL),
    "indicator_records": (indicator.indicator_records, indicator.INDICATOR_RECORDS_SQL),
    "indicator_response_quarantine": (indicator.indicator_response_quarantine,
                                      indicator.INDICATOR_RESPONSE_QUARANTINE_SQL),
    "latest_growth": (indicator.latest_growth, indicator.LATEST_GROWTH_SQL),
    "gdp_latest_growth_by_country": (indicator.gdp_latest_growth_by_country,
                                     indicator.GDP_LATEST_GROWTH_BY_COUNTRY_SQL),
    "gdp_growth_leaders": (indicator.gdp_growth_leaders, indicator.GDP_GROWTH_LEADERS_SQL),
    "gdp_coverage": (indicator.gdp_coverage, indicator.GDP_COVERAGE_SQL),
    "gdp_history": (indicator.gdp_history, indicator.GDP_HISTORY_SQL),
    "gdp_revision_log": (indicator.gdp_revision_log, indicator.GDP_REVISION_LOG_SQL),
    "rate_rows_typed": (rates.rate_rows_typed, rates.RATE_ROWS_TYPED_SQL),
    "rate_quarantine": (rates.rate_quarantine, rates.RATE_QUARANTINE_SQL),
    "rates_deduplicated": (rates.rates_deduplicated, rates.RATES_DEDUPLICATED_SQL),
    "silver_rates_all_series": (rates.silver_rates_all_series, rates.SILVER_RATES_ALL_SERIES_SQL),
    "fx_gap_profile": (rates.fx_gap_profile, rates.FX_GAP_PROFILE_SQL),
    "fx_gap_profile_by_series": (rates.fx_gap_profile_by_series, rates.FX_GAP_PROFILE_BY_SERIES_SQL),
    "latest_fx_rates": (rates.latest_fx_rates, rates.LATEST_FX_RATES_SQL),
    "fx_monthly_average": (rates.fx_monthly_average, rates.FX_MONTHLY_AVERAGE_SQL),
    "fx_revision_conflicts": (rates.fx_revision_conflicts, rates.FX_REVISION_CONFLICTS_SQL),
    "stale_fx_fills": (rates.stale_fx_fills, rates.STALE_FX_FILLS_SQL),
    "daily_revenue_eur": (cross.daily_revenue_eur, cross.DAILY_REVENUE_EUR_SQL),
    "gdp_eur_by_year": (cross.gdp_eur_by_year, cross.GDP_EUR_BY_YEAR_SQL),
}

ORDERED = {"rejection_by_rule", "payment_summary", "latest_growth", "latest_fx_rates", "top_pickup_zones"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duck(folder):
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in FEEDS:
        con.execute(f"create view {t} as select * from '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, folder, name):
    job, sql = CASES[name]
    got = [tuple(_norm(x) for x in r) for r in job(spark, folder).collect()]
    want = [tuple(_norm(x) for x in r) for r in _duck(folder).execute(sql).fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
