"""The jobs, each a function ``job(spark, base_dir) -> DataFrame`` over the feeds landed in ``base_dir``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name, for the command line."""
    from strata.plans import audits, cross, demand, drift, fares, fleet, gold, indicator, merges, rates, refresh, trips
    from strata.streaming import ingest
    from strata.streaming import trips as stream_trips

    modules = [trips, gold, indicator, rates, cross, demand, audits, drift, fleet, fares, merges, refresh]
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    found["incremental_trip_ingest"] = ingest.incremental_trip_ingest
    for name in ("streaming_silver_trips", "streaming_daily_fact", "streaming_hourly_zone_counts",
                 "streaming_trip_quarantine_summary", "streaming_distinct_trips"):
        found[name] = getattr(stream_trips, name)
    return found
