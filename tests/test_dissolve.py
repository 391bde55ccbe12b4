"""Dissolved polygons: points inside exactly when inside a member, areas against the union area. Small shapes are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from waterlens import queries as Q
from waterlens.functions import geometry as G
from waterlens.plans import geo as GEO


def ring_area(ring) -> float:
    return sum(a.x * b.y - b.x * a.y for a, b in zip(ring, ring[1:])) / 2


def area(geom) -> float:
    return sum(abs(ring_area(p[0])) - sum(abs(ring_area(h)) for h in p[1:]) for p in geom)


def inside(geom, x: float, y: float) -> int:
    """In how many polygons a point lies."""
    def odd(ring):
        return sum((a.y > y) != (b.y > y) and x < a.x + (y - a.y) * (b.x - a.x) / (b.y - a.y) for a, b in zip(ring, ring[1:])) % 2
    return sum(sum(map(odd, polygon)) % 2 for polygon in geom)


def box(x0, y0, x1, y1) -> str:
    return f"({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0})"


def test_basins_hold_the_points_of_their_members(spark, data_dir):
    root, rng = os.path.join(data_dir, "sf0.01"), random.Random(0)
    basins = {r.bassin_district: r for r in Q.dissolve_basins(spark, root).collect()}
    members = GEO.polygons(spark.read.parquet(f"{root}/areas.parquet"), "water_body", ["bassin_district"]).where("bassin_district is not null").collect()
    assert basins.keys() == {m.bassin_district for m in members}
    for name, basin in basins.items():
        own = [m for m in members if m.bassin_district == name]
        assert basin.bodies == len(own)
        assert area(basin.geom) <= sum(area(m.geom) for m in own) + 1e-9
        for _ in range(400):
            m = rng.choice(own)
            x, y = rng.uniform(m.min_x - 0.05, m.max_x + 0.05), rng.uniform(m.min_y - 0.05, m.max_y + 0.05)
            assert inside(basin.geom, x, y) == any(inside(o.geom, x, y) for o in own), (name, x, y)
    union = {r.bassin_district: r.union_km2 for r in Q.basin_stats(spark, root).collect()}
    sizes = spark.createDataFrame([(n, b.geom) for n, b in basins.items()], "name string, geom array<array<array<struct<x: double, y: double>>>>")
    for name, km2 in sizes.select("name", G.area_km2("geom")).collect():
        assert abs(km2 - union[name]) <= 1e-3 * union[name]
