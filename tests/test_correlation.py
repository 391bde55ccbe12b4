"""Correlation of neighbouring stations where one of them is stuck. The readings are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from waterlens.plans.stations import spatial_correlation
from waterlens.plans.timeseries import level_trends


def test_stuck_sensor_has_no_correlation(spark):
    readings = []
    for day in range(1, 9):
        for hour in range(1 + day % 4):  # means of 0.1 over differing counts differ in the last digit
            ts = dt.datetime(2024, 12, day, hour)
            readings += [("piezo", code, "level", ts, value) for code, value in (("AAA", 0.1), ("BBB", day + 0.0), ("CCC", 2.0 * day))]
    measures = spark.createDataFrame(readings, "theme string, station_code string, parameter string, ts timestamp, value double")
    located = spark.createDataFrame([("piezo", code, 2.0 + k / 100, 45.0) for k, code in enumerate(("AAA", "BBB", "CCC"))],
                                    "source string, station_id string, longitude double, latitude double")
    got = {(r.station_a, r.station_b): r.correlation for r in spatial_correlation(measures, located).collect()}
    assert got.keys() == {("AAA", "BBB"), ("AAA", "CCC"), ("BBB", "CCC")}
    assert got["AAA", "BBB"] is None and got["AAA", "CCC"] is None and got["BBB", "CCC"] > 0.999


@pytest.mark.parametrize("level", [0.1, 12.0])
def test_constant_level_is_stable_without_fit(spark, level):
    rows = [("piezo", code, "level", dt.datetime(2024, 12, day), value)
            for day in range(5, 25) for code, value in (("AAA", level), ("BBB", day + 0.0))]
    measures = spark.createDataFrame(rows, "theme string, station_code string, parameter string, ts timestamp, value double")
    got = {r.station_code: r for r in level_trends(measures).collect()}
    assert (got["AAA"].n, got["AAA"].slope_per_day, got["AAA"].r2, got["AAA"].trend) == (20, 0.0, None, "stable")
    assert abs(got["BBB"].r2 - 1) < 1e-9 and got["BBB"].trend == "rising"
