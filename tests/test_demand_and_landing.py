"""Fleet size, zone forecasts and landed rate files on small rows with results worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata.plans.demand import forecast_zone_trips, peak_in_progress, zone_demand_forecast
from strata.plans.rates import rate_rows_typed
from strata.sources.readers import ingest_csv, read_feed
from strata.sources.rate_files import land_rate_files, read_rate_files

HEADER = "KEY,FREQ,CURRENCY,CURRENCY_DENOM,EXR_TYPE,EXR_SUFFIX,TIME_PERIOD,OBS_VALUE,OBS_STATUS,OBS_COMMENT"


def peaks(spark, *spans):
    rows = [tuple(dt.datetime.fromisoformat(f"2024-03-{t}") for t in span) for span in spans]
    found = peak_in_progress(spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz"), "s", "e")
    return {r.trip_date.day: (r.peak_trips, r.peak_at.strftime("%d %H:%M:%S")) for r in found.collect()}


def test_peak_is_the_first_moment_with_most_trips(spark):
    got = peaks(spark, ("01 08:00", "01 09:00"), ("01 08:30", "01 08:45"), ("01 08:50", "01 09:30"), ("01 09:00", "01 09:10"))
    assert got == {1: (2, "01 08:30:00")}


def test_a_trip_counts_on_every_date_it_touches(spark):
    got = peaks(spark, ("01 23:00", "04 01:00"), ("04 00:30", "04 00:40"), ("06 23:00", "07 00:00"))
    assert got == {1: (1, "01 23:00:00"), 2: (1, "02 00:00:00"), 3: (1, "03 00:00:00"), 4: (2, "04 00:30:00"),
                   6: (1, "06 23:00:00")}


def test_no_trips_no_peaks(spark):
    assert peak_in_progress(spark.createDataFrame([], "s timestamp_ntz, e timestamp_ntz"), "s", "e").count() == 0


def test_forecast_weighs_weeks_of_the_same_weekday(spark):
    rows = [(1, dt.date(2024, 1, 1), 10), (1, dt.date(2024, 1, 8), 40), (1, dt.date(2024, 1, 9), 6),
            (1, dt.date(2024, 1, 15), 99), (2, dt.date(2024, 1, 16), 5)]
    daily = spark.createDataFrame(rows, "PULocationID int, pickup_date date, trip_count bigint")
    got = {(r.PULocationID, r.pickup_date.day): (round(r.predicted_trips, 6), r.actual_trips)
           for r in forecast_zone_trips(daily, dt.date(2024, 1, 15), 3, dt.date(2024, 1, 1), decay=0.5).collect()}
    assert got == {(1, 15): (30.0, 99), (1, 16): (4.0, 0), (1, 17): (0.0, 0)}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, data_root, size):
    """The squared error stays below that of repeating the zone's count a week before the forecast."""
    from strata.plans.trips import valid_trips

    folder = os.path.join(data_root, size)
    last = (valid_trips(read_feed(spark, folder, "trip_records"))
            .where(F.col("pickup_date").between("2024-06-10", "2024-06-16"))
            .groupBy(F.col("PULocationID").alias("zone"), F.dayofweek("pickup_date").alias("dow")).count())
    rows = zone_demand_forecast(spark, folder).join(
        last, (F.col("zone") == F.col("PULocationID")) & (F.col("dow") == F.dayofweek("pickup_date")), "left")
    repeated = F.coalesce("count", F.lit(0))
    ours, plain = rows.agg(F.sum(F.pow(F.col("predicted_trips") - F.col("actual_trips"), 2)),
                           F.sum(F.pow(repeated - F.col("actual_trips"), 2))).first()
    assert ours < plain


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_rate_files_keep_their_text(spark, scratch):
    write(scratch, "a.csv", HEADER + '\nK,D,USD,EUR,SP00,A,2024-01-02, 1.09 ,,"two\r\nlines, ""quoted"" é"\nK,D,USD,EUR,SP00,A,2024-01-03,,A,\n')
    write(scratch, "b.csv", 'OBS_VALUE,TIME_PERIOD,EXTRA,CURRENCY,CURRENCY_DENOM\n0.85,2024-01-02,x,GBP,EUR\n0.85,2024-01-02,x,GBP,EUR\n')
    write(scratch, "empty.csv", HEADER + "\n")
    rows = {(r.source_file, r.line_number): r for r in read_rate_files(spark, scratch).collect()}
    assert sorted(rows) == [("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3)]
    first, second, other = rows["a.csv", 2], rows["a.csv", 3], rows["b.csv", 3]
    assert (first.OBS_VALUE, first.OBS_STATUS, first.OBS_COMMENT) == (" 1.09 ", "", 'two\r\nlines, "quoted" é')
    assert (second.OBS_VALUE, second.OBS_COMMENT) == ("", None)
    assert (other.CURRENCY, other.TIME_PERIOD, other.OBS_VALUE, other.FREQ) == ("GBP", "2024-01-02", "0.85", None)


def test_landed_rate_files_feed_the_rate_jobs_once(spark, scratch):
    files, base = f"{scratch}/files", f"{scratch}/landed"
    write(files, "a.csv", HEADER + "\nK,D,USD,EUR,SP00,A,2024-01-02,1.09,A,\n")
    land_rate_files(spark, files, base)
    write(files, "b.csv", HEADER + "\nK,D,USD,EUR,SP00,A,2024-01-03,1.10,A,\n")
    land_rate_files(spark, files, base)
    assert sorted((r.source_file, r.exchange_rate) for r in rate_rows_typed(spark, base).collect()) == [("a.csv", 1.09), ("b.csv", 1.1)]


def test_no_landed_file_is_lost_for_its_name(spark, scratch):
    base = f"{scratch}/landed"

    def land(folder, *lines):
        write(f"{scratch}/{folder}", "rates.csv", "\n".join([HEADER, *lines]) + "\n")
        land_rate_files(spark, f"{scratch}/{folder}", base)
        return sorted(r.TIME_PERIOD + r.OBS_VALUE for r in read_feed(spark, base, "rate_observations").collect())

    one, two, corrected = ("K,D,USD,EUR,SP00,A,2024-01-0%s,A," % x for x in ("2,1.09", "3,1.10", "2,1.07"))
    assert land("a", one) == ["2024-01-021.09"]
    assert land("b", two) == ["2024-01-021.09", "2024-01-031.10"]
    assert land("c", one) == ["2024-01-021.09", "2024-01-031.10"]  # the same file again
    assert land("a", corrected) == ["2024-01-021.07", "2024-01-021.09", "2024-01-031.10"]


def test_csv_files_of_any_width(spark, scratch):
    names = [f"x{i}" for i in range(150)]
    write(scratch, "wide.csv", ",".join([*names, "last"]) + "\n" + ",".join(["1"] * 150 + ["end"]) + "\n")
    write(scratch, "narrow.csv", "last\nonly\n")
    rows = ingest_csv(spark, scratch, ["last", "x149"]).orderBy("source_file").collect()
    assert [(r.source_file, r.line_number, r.last, r.x149) for r in rows] == [("narrow.csv", 2, "only", None), ("wide.csv", 2, "end", "1")]


def test_a_file_without_rates_is_refused(spark, scratch):
    write(scratch, "a.csv", "CURRENCY,TIME_PERIOD\nUSD,2024-01-02\n")
    with pytest.raises(PySparkException, match="no column"):
        read_rate_files(spark, scratch).collect()
