"""Station summaries over many measures: results and how the measures are gathered."""

import datetime as dt

from pyspark.sql import functions as F

from waterlens.plans import stations as ST

MEASURES = "theme string, station_code string, parameter string, ts timestamp, value double, unit string"
DAY = dt.datetime(2024, 12, 30)


def _measures(spark):
    later = DAY + dt.timedelta(days=1)
    return spark.createDataFrame([
        ("hydro", "A", "flow", DAY, 1.0, "m3/s"), ("hydro", "A", "flow", later, 3.0, "l/s"), ("hydro", "A", "height", later, 9.0, "m"),
        ("hydro", "B", "height", later, 5.0, "m"), ("hydro", "X", "flow", later, 7.0, "m3/s"), ("piezo", "A", "level", DAY, 4.0, "m")], MEASURES)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_summary_hashes_its_measures(spark):
    located = spark.createDataFrame([("hydro", "A", 1.0, 45.0), ("hydro", "B", 1.01, 45.0), ("piezo", "A", 5.0, 45.0)],
                                    "source string, station_id string, longitude double, latitude double")
    georef = located.select("source", "station_id", F.lit("W").alias("water_body_id"))
    similar = spark.createDataFrame([], "station_a string")
    got = ST.station_summary(_measures(spark), located, georef, similar)
    rows = {(r.source, r.station_id): (r.last_ts, r.last_value, r.trend_7d, r.neighbours, r.properties) for r in got.collect()}
    assert rows == {("hydro", "A"): (DAY + dt.timedelta(days=1), 3.0, 2.0, 1, 2), ("hydro", "B"): (None, None, None, 1, 1),
                    ("piezo", "A"): (DAY, 4.0, None, 0, 1)}
    assert "ObjectHashAggregate" not in _plan(got) and "collect_set" not in _plan(got)


def test_summary_by_source_does_not_gather_a_source_in_one_task(spark):
    summary = spark.createDataFrame([("hydro", "A", "W", 1, 2, 0), ("hydro", "B", "W", 1, 1, 0)],
                                    "source string, station_id string, aquifer_id string, neighbours long, properties long, similar long")
    summary = summary.withColumns({c: F.lit(None) for c in ("last_ts", "last_value", "trend_7d")})
    got = ST.station_summary_by_source(_measures(spark), summary)
    rows = {(r.station_id, r.parameter): (r.measures, r.last_value, r.unit, r.trend_7d) for r in got.collect()}
    assert rows == {("A", "flow"): (2, 3.0, "l/s", 2.0), ("A", "height"): (1, 9.0, "m", None), ("B", "flow"): (0, None, None, None),
                    ("B", "height"): (1, 5.0, "m", None)}
    plan = _plan(ST.station_summary_by_source(_measures(spark), summary))
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)
