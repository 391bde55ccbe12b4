"""Column rules on hand-made odd values."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from waterlens import queries as Q
from waterlens.functions.codes import normalize_code, valid_coordinates
from waterlens.functions.times import parse_date, parse_date_and_clock, parse_utc


def test_normalize_code(spark):
    raw = [" 07548b0009/f ", "\t07548B0009/F\n", " ab ", "ab", "  a b  ", None, "xéy"]
    df = spark.createDataFrame([(r,) for r in raw], "c string").select(normalize_code("c").alias("n"))
    assert [r.n for r in df.collect()] == ["07548B0009/F", "07548B0009/F", None, None, "A B", None, "XÉY"]
    twice = spark.createDataFrame([(r,) for r in raw], "c string").select(
        normalize_code(normalize_code("c")).alias("a"), normalize_code("c").alias("b"))
    assert all(r.a == r.b for r in twice.collect())


def test_parse_utc(spark):
    raw = ["2024-09-06T20:00:00Z", "2024-09-06 20:00:00", "2024-09-06T21:00:00+01:00", "2024-09-06",
           "2024-13-01", "06/09/2024", "", None, "2024-09"]
    got = [r.t for r in spark.createDataFrame([(r,) for r in raw], "s string").select(parse_utc("s").alias("t")).collect()]
    t = dt.datetime(2024, 9, 6, 20, 0)
    assert got == [t, t, t, dt.datetime(2024, 9, 6), None, None, None, None, None]


def test_dates_and_clock(spark):
    df = spark.createDataFrame([("2024-02-29", "23:15:00"), ("2024-02-30", None), ("2024-03-01", None),
                                ("2024-03-01", "7h")], "d string, h string")
    got = df.select(parse_date("d").alias("d"), parse_date_and_clock("d", "h").alias("t")).collect()
    assert [(r.d, r.t) for r in got] == [
        (dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 23, 15)), (None, None),
        (dt.date(2024, 3, 1), dt.datetime(2024, 3, 1)), (dt.date(2024, 3, 1), None)]


def test_valid_coordinates(spark):
    df = spark.createDataFrame([(180.0, -90.0), (180.1, 0.0), (None, 1.0), (0.0, 90.0)], "lon double, lat double")
    assert [r.v for r in df.select(valid_coordinates("lon", "lat").alias("v")).collect()] == [True, False, False, True]


def test_quantiles_within_rank_band(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r.station_id: r for r in Q.approx_level_quantiles(spark, root).collect()}
    values = {}
    for r in Q.load_piezo_observations(spark, root).filter(F.col("water_level").isNotNull()).collect():
        values.setdefault(r.station_id, []).append(r.water_level)
    assert set(got) == set(values)
    for sid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[sid].n == n
        for q, v in ((0.1, got[sid].p10), (0.5, got[sid].p50), (0.9, got[sid].p90)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (sid, q)
