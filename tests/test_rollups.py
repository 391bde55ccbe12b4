"""Stored statistics of series against ones worked out from all landings at once. The corrections are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from waterlens import queries as Q
from waterlens.plans import measures as M
from waterlens.plans import timeseries as T
from waterlens.plans.rollups import SeriesRollups, landed_measures
from waterlens.sources.feeds import MEASUREMENT_FEEDS, Tables


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def same(got, want, keys: int) -> None:
    got, want = ({tuple(r[:keys]): tuple(r[keys:]) for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys() and got
    for key, values in want.items():
        assert all(map(close, got[key], values)), (key, got[key], values)


def at_once(measures):
    """The same statistics by Spark's own aggregates."""
    x, out = F.unix_micros("ts") / 8.64e10, None
    for grain in ("day", "month", "year"):
        start = F.to_date("ts") if grain == "day" else F.trunc("ts", grain)
        rows = measures.groupBy(*T.SERIES, F.lit(grain).alias("grain"), start.alias("period_start")).agg(
            F.count("*").alias("n"), F.avg("value"), F.stddev_samp("value"), F.min("value"), F.max("value"),
            F.min_by("value", "ts"), F.max_by("value", "ts"), F.when(F.count("*") > 1, F.regr_slope("value", x)))
        out = rows if out is None else out.union(rows)
    return out


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    tables = Tables(spark, os.path.join(data_dir, "odd"))
    return [tables[name] for name in MEASUREMENT_FEEDS]


def test_landings_add_up_to_all_at_once(spark, data_dir, feeds, tmp_path):
    table = Q.series_rollups(spark, os.path.join(data_dir, "odd"), 61, f"file://{tmp_path}")
    measures = M.canonical_measures(*feeds).cache()
    same(table, at_once(measures), 5)

    rollups, end = SeriesRollups(spark, f"file://{tmp_path}"), dt.date(2025, 1, 1)
    same(rollups.bucket_stats("piezo", "level", end - dt.timedelta(365), end), T.daily_bucket_stats(measures), 2)
    same(rollups.trends("piezo", "level", end - dt.timedelta(30), end), T.level_trends(measures).drop("trend"), 1)


def test_late_corrections_and_repeated_merges(spark, tmp_path):
    columns = "theme string, station_code string, parameter string, ts timestamp, value double, landed_day date, page int, pos int, __endpoint string"

    def landing(day: int, *readings):
        return spark.createDataFrame([("piezo", "A", "level", dt.datetime(2024, *ts), value, dt.date(2024, 12, day), 1, k, "e")
                                      for k, (ts, value) in enumerate(readings)], columns)

    first = landing(1, ((1, 5, 3), 9.0), ((1, 5, 9), 2.0), ((1, 20, 0), 3.0), ((7, 1, 0), 4.0))
    late = landing(2, ((1, 5, 3), 2.5))  # takes the highest value away
    rollups = SeriesRollups(spark, f"file://{tmp_path}")
    for rows in (first, late, late, first):
        rollups.merge(rows)
    found = {(r.grain, r.period_start.month, r.period_start.day): r for r in rollups.table().collect()}
    assert len(found) == 6
    assert found["year", 1, 1].max_value == 4.0 and found["month", 1, 1].max_value == 3.0
    day = found["day", 1, 5]
    assert (day.n, day.mean_value, day.first_value, day.last_value) == (2, 2.25, 2.5, 2.0)
    assert close(day.slope_per_day, -2.0) and close(day.sd, 0.5 / math.sqrt(2))
    assert found["day", 7, 1].sd is None and found["day", 7, 1].slope_per_day is None


def test_a_merge_leaves_stored_measures_as_they_are(spark, tmp_path):
    """The readings are made up for the test."""
    def landing(day: int, value: float):
        return spark.sql(f"SELECT 'piezo' AS theme, 'A' AS station_code, 'level' AS parameter, TIMESTAMP '2024-01-05 03:00:00' AS ts, "
                         f"{value}D AS value, DATE '2024-12-0{day}' AS landed_day, 1 AS page, 0 AS pos, 'e' AS __endpoint")

    def files():
        return {p: p.stat().st_mtime_ns for p in tmp_path.glob("measures/**/*.parquet")}

    rollups = SeriesRollups(spark, f"file://{tmp_path}")
    rollups.merge(landing(1, 9.0))
    first = files()
    rollups.merge(landing(2, 2.5))
    both = files()
    assert first and first.items() < both.items()
    rollups.merge(landing(1, 9.0))
    assert files() == both
    assert {(r.grain, r.n, r.mean_value, r.min_value, r.max_value, r.last_value) for r in rollups.table().collect()} == {
        (grain, 1, 2.5, 2.5, 2.5, 2.5) for grain in ("day", "month", "year")}
