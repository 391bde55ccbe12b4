"""Geometry expressions and grid joins against brute force and hand-computed cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from waterlens.functions import geometry as G
from waterlens.operators import spatial_join as SJ

SQUARE = "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"
WITH_HOLE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 3, 3 3, 3 1, 1 1))"


def _polys(spark, rows):
    df = spark.createDataFrame(rows, "g string, pid string, wkt string").withColumn("geom", G.parse_wkt("wkt"))
    return df.select("*", *[v.alias(k) for k, v in G.bounds("geom").items()])


def test_parse_rejects_broken_text(spark):
    rows = [("POLYGON ((0 0, 1 0, 1 1",), ("CIRCLE (0 0, 1)",), ("",), (SQUARE,), ("MULTIPOLYGON (((0 0, 1 0, 0 1, 0 0)))",)]
    got = [r[0] is None for r in spark.createDataFrame(rows, "w string").select(G.parse_wkt("w")).collect()]
    assert got == [True, True, True, False, False]


def test_octant_area_is_exact(spark):
    df = _polys(spark, [("g", "o", "POLYGON ((0 0, 90 0, 0 90, 0 0))")])
    area = df.select(G.area_km2("geom")).first()[0]
    assert math.isclose(area, 4 * math.pi * G.EARTH_RADIUS_KM ** 2 / 8, rel_tol=1e-12)


def test_strict_containment(spark):
    df = _polys(spark, [("g", "h", WITH_HOLE)])
    cases = [(0.5, 0.5, True), (2.0, 2.0, False), (0.0, 2.0, False), (1.0, 2.0, False), (4.5, 1.0, False)]
    for x, y, want in cases:
        got = df.select(G.contains("geom", f"{x}D", f"{y}D")).first()[0]
        assert got == want, (x, y)


def test_point_polygon_grid_join_equals_brute_force(spark):
    # made-up polygons and points for the test, with points on shared edges and vertices
    polys = _polys(spark, [("g", "a", SQUARE), ("g", "b", "POLYGON ((1 0, 2 0, 2 1, 1 1, 1 0))"),
                           ("g", "c", WITH_HOLE), ("g", "d", "POLYGON ((-3 -3, 3 -2, 0 3, -3 -3))")])
    pts = spark.createDataFrame([(i, (i % 37) / 6.0 - 1.5, (i % 23) / 4.5 - 1.2) for i in range(400)] +
                                [(1000, 1.0, 0.5), (1001, 0.0, 0.0), (1002, 2.0, 2.0)],
                                "id long, longitude double, latitude double")
    grid = {(r.id, r.pid) for r in SJ.points_in_polygons(pts, polys, cell=0.7).collect()}
    brute = {(r.id, r.pid) for r in pts.join(polys.hint("broadcast"), how="inner")
             .filter(G.contains("geom", "longitude", "latitude")).collect()}
    assert grid == brute
    assert (1000, "a") not in grid and (1000, "b") not in grid


def test_point_pairs_equal_brute_force(spark):
    pts = spark.createDataFrame([(i, 2 + (i * 7919 % 1000) / 1000.0, 45 + (i * 104729 % 1000) / 1000.0)
                                 for i in range(300)], "id long, lon double, lat double")
    a = pts.select(F.col("id").alias("a"), F.col("lon").alias("lon_a"), F.col("lat").alias("lat_a"))
    b = pts.select(F.col("id").alias("b"), F.col("lon").alias("lon_b"), F.col("lat").alias("lat_b"))
    grid = {(r.a, r.b) for r in SJ.point_pairs_within(a, b, 7.5).collect()}
    brute = {(r.a, r.b) for r in a.join(b, how="inner").filter(
        G.haversine_km("lon_a", "lat_a", "lon_b", "lat_b") <= 7.5).collect()}
    assert grid == brute and len(grid) > 300
