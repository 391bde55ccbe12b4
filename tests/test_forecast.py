"""Level forecasts are checked on held-out weeks against the naive last-value forecast."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from waterlens import queries as Q
from waterlens.plans import stations as ST


def test_forecast_beats_last_value_on_held_out_weeks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    m = Q.measures(spark, root)
    as_of = dt.date(2024, 11, 15)
    fc = ST.level_forecast(m, Q.located(spark, root), as_of, 4)
    level = m.filter("theme = 'piezo' AND parameter = 'level'")
    actual = level.groupBy(F.col("station_code").alias("station_id"), F.to_date("ts").alias("target_day")).agg(
        F.avg("value").alias("actual"))
    naive = (level.filter(F.col("ts") < F.lit(as_of).cast("timestamp"))
             .groupBy(F.col("station_code").alias("station_id")).agg(F.max_by("value", "ts").alias("naive")))
    r = (fc.join(actual, ["station_id", "target_day"]).join(naive, "station_id")
         .agg(F.avg(F.abs(F.col("forecast_level") - F.col("actual"))).alias("mae"),
              F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"), F.count(F.lit(1)).alias("n"))
         .first())
    assert r.n > 20
    assert r.mae < r.naive_mae


def test_constant_level_is_forecast_to_stay(spark):
    """The readings are made up for the test."""
    rows = [("piezo", "AAA", "level", dt.datetime(2024, 12, day), 7.5) for day in range(1, 29)]
    measures = spark.createDataFrame(rows, "theme string, station_code string, parameter string, ts timestamp, value double")
    located = spark.createDataFrame([("piezo", "AAA", 2.0, 45.0)], "source string, station_id string, longitude double, latitude double")
    got = ST.level_forecast(measures, located).collect()
    assert [(r.week, r.forecast_level) for r in sorted(got, key=lambda r: r.week)] == [(k, 7.5) for k in range(1, 5)]
