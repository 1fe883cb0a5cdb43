import os

from strata.__main__ import main
from strata.plans import jobs


def test_jobs_are_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "full_refresh" in listed and "hourly_demand" in listed and listed == sorted(listed)
    assert set(listed) == set(jobs())


def test_a_job_writes_its_result(spark, sf001, scratch):
    out = os.path.join(scratch, "gps_box")
    assert main(["gps_box_rejections", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).agg({"trip_count": "sum"}).first()[0] == spark.read.parquet(
        os.path.join(sf001, "gps_trip_records.parquet")).count()


def test_pinned_clock_is_passed_to_stamping_jobs(spark, sf001, scratch):
    import datetime as dt

    out = os.path.join(scratch, "rates")
    assert main(["bronze_rates", sf001, "--at", "2025-01-02T03:04:05", "--out", out]) == 0
    stamps = {r[0] for r in spark.read.parquet(out).select("ingestion_timestamp").distinct().collect()}
    assert stamps == {dt.datetime(2025, 1, 2, 3, 4, 5)}
