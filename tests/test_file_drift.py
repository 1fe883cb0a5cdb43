"""Drift of landed files against a plain computation over all earlier values."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.plans import drift
from strata.sources.readers import read_feed

SHAPE = "source_file string, landed_at timestamp, a double, b int"


def expected(rows, columns):
    """Drift of every file and column of a pandas table, from all values of the files before it."""
    first = rows.groupby("source_file", dropna=False)["landed_at"].min()
    order = sorted(first.items(), key=lambda f: (f[1], f[0] or ""))
    found, names = {}, rows["source_file"]
    for i, (name, _) in enumerate(order):
        own = rows[names == name]
        before = rows[names.isin([f for f, _ in order[:i]])]
        for c in columns:
            mine, theirs = (np.sort(part[c].dropna().to_numpy(float)) for part in (own, before))
            at = np.concatenate([mine, theirs])
            apart = None
            if len(mine) and len(theirs):
                apart = np.abs(np.searchsorted(mine, at, "right") / len(mine) - np.searchsorted(theirs, at, "right") / len(theirs)).max()
            found[name, c] = own[c].isna().mean(), before[c].isna().mean() if i else None, apart
    return found


def check(found, want, within):
    assert len(found) == len(want)
    for r in found:
        nulls, earlier, apart = want[r.source_file, r.column_name]
        assert (r.null_share, r.earlier_null_share) == pytest.approx((nulls, earlier), abs=1e-12), r
        assert (r.value_drift is None) == (apart is None), r
        assert apart is None or abs(r.value_drift - apart) <= within, r


def small_files(n_files, seed=1):
    """Made-up files with ties in landing time, missing and repeated values, and values of either sign."""
    rng = random.Random(seed)
    rows = []
    for i in range(n_files):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(0, n_files // 2))
        for _ in range(rng.choice([1, 3, 40])):
            a = rng.choice([None, 0.0, -0.0, 1e300, round(rng.gauss(i % 3, 2), 1)]) if i != 2 else None
            rows.append((f"f{i}", at + dt.timedelta(hours=rng.randint(0, 3)), a, rng.choice([None, 1, 2, -3, 2_000_000_000])))
    return rows


@pytest.mark.parametrize("n_files", [1, 2, 13, 16])
def test_small_files_exactly(spark, n_files):
    df = spark.createDataFrame(small_files(n_files), SHAPE)
    check(drift.file_drift(df, ["a", "b"]).collect(), expected(df.toPandas(), ["a", "b"]), 1e-12)


@pytest.mark.parametrize("points", [5, 20])
def test_summed_up_values_stay_within_the_error(spark, points):
    df = spark.createDataFrame(small_files(11, seed=2), SHAPE)
    check(drift.file_drift(df, ["a", "b"], points).collect(), expected(df.toPandas(), ["a", "b"]), 1 / points)


def test_landed_trips(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = read_feed(spark, folder, "landed_trip_records").select("source_file", "landed_at", *drift.NUMERIC_COLUMNS).toPandas()
    assert len(drift.NUMERIC_COLUMNS) == 16
    check(drift.landed_file_drift(spark, folder).collect(), expected(rows, drift.NUMERIC_COLUMNS), 1 / drift.POINTS)


def test_later_files_change_no_row(spark):
    df = spark.createDataFrame(small_files(12, seed=3), SHAPE)
    files = df.groupBy("source_file").agg(F.min("landed_at").alias("at")).orderBy("at", "source_file").collect()
    early = [f.source_file for f in files[:7]]
    full = {tuple(r) for r in drift.file_drift(df, ["a", "b"], 6).collect() if r.source_file in early}
    assert full == {tuple(r) for r in drift.file_drift(df.where(F.col("source_file").isin(early)), ["a", "b"], 6).collect()}


def test_odd_tables(spark):
    nan = float("nan")
    rows = [(None, None, 1.0, 1), ("x", dt.datetime(2024, 1, 1), nan, None), ("y", dt.datetime(2024, 1, 2), 2.0, 1), ("y", None, nan, 1)]
    found = {(r.source_file, r.column_name): tuple(r)[3:] for r in drift.file_drift(spark.createDataFrame(rows, SHAPE), ["a", "b"]).collect()}
    assert found == {
        (None, "a"): (0.0, None, None), (None, "b"): (0.0, None, None), ("x", "a"): (0.0, 0.0, None), ("x", "b"): (1.0, 0.0, None),
        ("y", "a"): (0.0, 0.0, 1.0), ("y", "b"): (0.0, 0.5, 0.0),
    }
    assert drift.file_drift(spark.createDataFrame([], SHAPE), ["a", "b"]).count() == 0
