"""Compaction, retention, snapshots and SQL registration."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest

from waterlens import queries as Q
from waterlens.functions import geometry as G
from waterlens.plans import lake as L
from waterlens.sources.feeds import read_table


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_compaction_keeps_rows_and_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="compact-", dir="/tmp"), "level")
    out = Q.compact_silver(spark, root, dt.date(2024, 12, 1), silver_root=path)
    want = _rows(Q.load_piezo_observations(spark, root))
    assert _rows(out) == want
    recent = sorted(os.listdir(path))
    stamp = {d: os.path.getmtime(os.path.join(path, d)) for d in recent if d >= "day=2024-11-24"}
    again = L.compact(spark, path, dt.date(2024, 12, 1))
    assert _rows(again.select(*out.columns)) == want
    assert all(os.path.getmtime(os.path.join(path, d)) == t for d, t in stamp.items())


def test_only_changed_days_are_compacted_again(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(40).selectExpr("date_add(date'2024-01-01', int(id % 4)) as day", "string(id % 5) as station_id",
                                      "timestamp_seconds(id) as timestamp")
    rows.repartition(3).write.partitionBy("day").parquet(path)

    def files() -> dict[str, set[str]]:
        return {day.name: {f.name for f in day.glob("*.parquet")} for day in (tmp_path / "table").glob("day=*")}

    L.compact(spark, path, dt.date(2024, 2, 1))
    first = files()
    L.compact(spark, path, dt.date(2024, 2, 1))
    assert files() == first
    rows.limit(1).write.mode("append").partitionBy("day").parquet(path)
    changed = {day for day, names in files().items() if names != first[day]}
    assert L.compact(spark, path, dt.date(2024, 2, 1)).count() == 41
    assert {day for day, names in files().items() if names != first[day]} == changed and len(changed) == 1


def test_retention_manifest(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    as_of = dt.date(2026, 10, 15)
    got = {(r.table_name, r.day): r.rows for r in Q.apply_retention(spark, root, as_of).collect()}
    cut = dt.date(2024, 10, 15)
    want = {}
    for name in ("level_records", "withdrawals"):
        c = Counter(r.landed_day for r in read_table(spark, root, name).select("landed_day").collect())
        want.update({(name, d): n for d, n in c.items() if d < cut})
    assert {k: v for k, v in got.items() if k[0] in ("level_records", "withdrawals")} == want and want
    silver_cut = dt.date(2016, 10, 15)
    w = Counter(r.period_start for r in Q.load_withdrawals(spark, root).collect() if r.period_start < silver_cut)
    assert {k[1]: v for k, v in got.items() if k[0] == "load_withdrawals"} == dict(w)


def test_snapshots_and_sql_registration(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    snap = tempfile.mkdtemp(prefix="snap-", dir="/tmp")
    rows = {r.view_name: r.rows for r in Q.materialize_geo_views(spark, root, snap).collect()}
    assert rows == {"basin_stats": Q.basin_stats(spark, root).count(),
                    "formations_by_age": Q.formations_by_age(spark, root).count(),
                    "station_density": Q.station_density(spark, root).count()}
    assert spark.sql("SELECT count(*) FROM station_density").first()[0] == rows["station_density"]
    reg = {r.name: r.kind for r in Q.register_sql_views(spark, root).collect()}
    assert reg["stations_in_area"] == "table_function" and reg["daily_summary"] == "view"
    near = spark.sql("SELECT * FROM stations_in_area(46.8, 2.4, 5000, 'piezo')").collect()
    assert near and all(r.source == "piezo" for r in near)


def test_shared_area_of_two_shapes(spark):
    L.register_sql(spark, {})

    def shape(*rings: str) -> str:
        return "POLYGON(" + ",".join(f"({ring})" for ring in rings) + ")"

    square, hole = "0 45,1 45,1 46,0 46,0 45", "0.2 45.2,0.8 45.2,0.8 45.8,0.2 45.8,0.2 45.2"
    shapes = [(shape(square), shape(square)), (shape(square), shape(hole)), (shape(square, hole), shape(hole)),
              (shape(square), shape("5 45,6 45,6 46,5 45")), (shape(square), shape("-1 44,2 44,0.5 47,-1 44"))]
    pairs = spark.createDataFrame(shapes, "a string, b string").select(G.parse_wkt("a").alias("a"), G.parse_wkt("b").alias("b"))
    pairs.createOrReplaceTempView("pairs_of_shapes")
    same, inner, none, apart, crossing = (r[0] for r in spark.sql("SELECT shared_area_km2(a, b) FROM pairs_of_shapes").collect())

    def box(width: float, south: float, north: float) -> float:
        return G.EARTH_RADIUS_KM ** 2 * math.radians(width) * (math.sin(math.radians(north)) - math.sin(math.radians(south)))

    strips = [45 + (k + 0.5) / 1000 for k in range(1000)]  # the triangle is 3 - (y - 44) wide, around x = 0.5
    want = sum(box(min(1.0, 3 - (y - 44)), y - 0.0005, y + 0.0005) for y in strips)
    assert [same, inner, crossing] == pytest.approx([box(1, 45, 46), box(0.6, 45.2, 45.8), want], rel=1e-6)
    assert max(none, apart) < 1e-6
