"""Station checks whose result must not depend on the driver's clock or on a feed's second source."""

from __future__ import annotations

import datetime as dt
import time

from waterlens.plans.quality import orphan_station_keys
from waterlens.plans.timeseries import station_freshness


def test_freshness_in_another_time_zone(spark, monkeypatch):
    last = spark.sql("select 'piezo' source, 'a' station_id, timestamp '2024-12-31 12:00:00' last_observation")
    monkeypatch.setenv("TZ", "Europe/Paris")
    time.tzset()
    try:
        assert station_freshness(last, dt.datetime(2025, 1, 1)).first().hours_since == 12
    finally:
        monkeypatch.undo()
        time.tzset()


def test_orphan_under_both_laboratory_sources_is_one_row(spark):
    stations = spark.createDataFrame([("piezo", "06000001")], "source string, station_code string")
    results = spark.createDataFrame([("quality_surface", "06000009"), ("quality_groundwater", "06000009")],
                                    "source string, station_code string")
    got = [tuple(row) for row in orphan_station_keys(stations, {"lab_results": results}).collect()]
    assert got == [("lab_results", "06000009", 2)]
