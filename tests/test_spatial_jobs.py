"""Spatial jobs against an independent pure-Python computation on the small tables.

The independent side parses WKT with a regular expression, tests containment
with the even-odd rule, measures point-to-edge distance by dense sampling of
each edge, and measures areas by fan triangulation with signed spherical
triangles, so it shares no code with the Spark expressions.
"""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from waterlens import queries as Q

R = 6371.0088


def parse(wkt):
    if wkt is None or not re.match(r"^\s*(MULTI)?POLYGON", wkt, re.I):
        return None
    polys = []
    for poly in re.findall(r"\(\(.*?\)\)", wkt.replace(" (", "(").replace("( ", "(")):
        rings = []
        for ring in re.findall(r"\(([^()]*)\)", poly):
            rings.append([tuple(float(c) for c in v.split()) for v in ring.split(",")])
        polys.append(rings)
    return polys


def edges(geom):
    for poly in geom:
        for ring in poly:
            for a, b in zip(ring, ring[1:]):
                yield a, b


def on_edge(p, a, b):
    cross = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    return (cross == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0])
            and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]))


def inside(p, geom):
    if any(on_edge(p, a, b) for a, b in edges(geom)):
        return False
    n = 0
    for a, b in edges(geom):
        if (a[1] > p[1]) != (b[1] > p[1]) and p[0] < (b[0] - a[0]) * (p[1] - a[1]) / (b[1] - a[1]) + a[0]:
            n += 1
    return n % 2 == 1


def hav(p, q):
    la1, la2 = math.radians(p[1]), math.radians(q[1])
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin(math.radians(q[0] - p[0]) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def poly_distance(p, geom, steps=200):
    """Nearest boundary distance: sample every edge, then refine around the best sample."""
    if inside(p, geom) or any(on_edge(p, a, b) for a, b in edges(geom)):
        return 0.0
    best = math.inf
    for a, b in edges(geom):
        def at(t, a=a, b=b):
            return hav(p, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))
        i = min(range(steps + 1), key=lambda k: at(k / steps))
        lo, hi = max(0.0, (i - 1) / steps), min(1.0, (i + 1) / steps)
        for _ in range(80):
            m1, m2 = lo + (hi - lo) / 3, hi - (hi - lo) / 3
            if at(m1) < at(m2):
                hi = m2
            else:
                lo = m1
        best = min(best, at(i / steps), at((lo + hi) / 2))
    return best


def _vec(v):
    lo, la = math.radians(v[0]), math.radians(v[1])
    return (math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la))


def _tri(a, b, c):
    det = (a[0] * (b[1] * c[2] - b[2] * c[1]) - a[1] * (b[0] * c[2] - b[2] * c[0]) + a[2] * (b[0] * c[1] - b[1] * c[0]))
    dot = 1 + sum(x * y for x, y in zip(a, b)) + sum(x * y for x, y in zip(b, c)) + sum(x * y for x, y in zip(c, a))
    return 2 * math.atan2(det, dot)


def ring_area(ring):
    v = [_vec(p) for p in ring[:-1]]
    return abs(sum(_tri(v[0], v[i], v[i + 1]) for i in range(1, len(v) - 1))) * R * R


def area(geom):
    return sum(ring_area(poly[0]) - sum(ring_area(h) for h in poly[1:]) for poly in geom)


@pytest.fixture(scope="module")
def world(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    areas = pq.read_table(os.path.join(root, "areas.parquet")).to_pylist()
    for a in areas:
        a["g"] = parse(a["geom_wkt"])
    located = [r.asDict() for r in Q.located(spark, root).collect()]
    return root, areas, located


def test_layer_areas(spark, world):
    root, areas, _ = world
    got = {r.area_id: r.computed_km2 for r in Q.layer_areas(spark, root).collect()}
    for a in areas:
        assert math.isclose(got[a["area_id"]], area(a["g"]), rel_tol=1e-9), a["area_id"]


def test_georeference_and_containment_jobs(spark, world):
    root, areas, located = world

    def smallest(p, pred):
        hits = sorted(a["area_id"] for a in areas if pred(a) and a["g"] and inside(p, a["g"]))
        return hits[0] if hits else None

    want = {}
    for s in located:
        p = (s["longitude"], s["latitude"])
        want[(s["source"], s["station_id"])] = (
            smallest(p, lambda a: a["layer"] == "water_body"), smallest(p, lambda a: a["layer"] == "formation"),
            smallest(p, lambda a: a["layer"] == "admin" and a["type_limite"] == "commune"))
    got = {(r.source, r.station_id): (r.water_body_id, r.formation_id, r.commune_id)
           for r in Q.georeference_stations(spark, root).collect()}
    assert got == want
    bodies = {(s["source"], s["station_id"], a["area_id"]) for s in located for a in areas
              if a["layer"] == "water_body" and inside((s["longitude"], s["latitude"]), a["g"])}
    assert {(r.source, r.station_id, r.area_id) for r in Q.water_bodies_at_stations(spark, root).collect()} == bodies
    density = {r.commune_id: (r.stations, tuple(r.source_types)) for r in Q.station_density(spark, root).collect()}
    for a in areas:
        if a["layer"] == "admin" and a["type_limite"] == "commune":
            hits = [s for s in located if inside((s["longitude"], s["latitude"]), a["g"])]
            assert density[a["area_id"]] == (len(hits), tuple(sorted({s["source"] for s in hits})))


def test_formations_near_stations(spark, world):
    root, areas, located = world
    got = {(r.source, r.station_id, r.area_id): r.distance_km for r in Q.formations_near_stations(spark, root).collect()}
    want = {}
    for s in located:
        for a in areas:
            if a["layer"] == "formation":
                d = poly_distance((s["longitude"], s["latitude"]), a["g"])
                if d <= 5.0 * 0.995:
                    want[(s["source"], s["station_id"], a["area_id"])] = d
    for k, d in want.items():
        assert k in got and abs(got[k] - d) <= 1e-3 + 1e-3 * d, k
    for k, d in got.items():
        assert d <= 5.0 and (k in want or d > 5.0 * 0.99)


def test_stations_near_points(spark, world):
    root, _, located = world
    got = {(r.point_id, r.source, r.station_id): r.distance_km
           for r in Q.stations_near_points(spark, root, radius_km=40.0).collect()}
    want = {}
    for p in located:
        if p["source"] != "hydro":
            continue
        for s in located:
            if (s["source"], s["station_id"]) == ("hydro", p["station_id"]):
                continue
            d = hav((p["longitude"], p["latitude"]), (s["longitude"], s["latitude"]))
            if d <= 40.0:
                want[(p["station_id"], s["source"], s["station_id"])] = d
    assert set(got) == set(want) and want
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_spatial_correlation_and_clusters(spark, world):
    root, _, located = world
    from pyspark.sql import functions as F

    radius = 150.0
    got = {(r.station_a, r.station_b): r for r in Q.spatial_correlation(spark, root, radius_km=radius).collect()}
    daily = {}
    rows = (Q.measures(spark, root).filter("theme = 'piezo' AND parameter = 'level'")
            .groupBy("station_code", F.to_date("ts").alias("d")).agg(F.avg("value").alias("v")).collect())
    for r in rows:
        daily.setdefault(r.station_code, {})[r.d] = r.v
    piezo = [s for s in located if s["source"] == "piezo"]
    want = {}
    for a in piezo:
        for b in piezo:
            if a["station_id"] >= b["station_id"]:
                continue
            d = hav((a["longitude"], a["latitude"]), (b["longitude"], b["latitude"]))
            da, db = daily.get(a["station_id"], {}), daily.get(b["station_id"], {})
            days = sorted(set(da) & set(db))
            if d <= radius and len(days) >= 3:
                xs, ys = [da[k] for k in days], [db[k] for k in days]
                mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
                sxx = sum((x - mx) ** 2 for x in xs)
                syy = sum((y - my) ** 2 for y in ys)
                sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
                corr = sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None
                want[(a["station_id"], b["station_id"])] = (d, len(days), corr)
    assert set(got) == set(want) and want
    for k, (d, n, c) in want.items():
        g = got[k]
        assert math.isclose(g.distance_km, d, rel_tol=1e-9) and g.shared_days == n
        assert g.band_km == math.floor(d / 5) * 5
        assert (c is None and g.correlation is None) or math.isclose(g.correlation, c, rel_tol=1e-6, abs_tol=1e-9)

    clusters = {r.station_id: (r.cluster_id, r.cluster_size) for r in
                Q.station_clusters(spark, root, radius_km=radius).collect()}
    parent = {s["station_id"]: s["station_id"] for s in piezo}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in piezo:
        for b in piezo:
            if hav((a["longitude"], a["latitude"]), (b["longitude"], b["latitude"])) <= radius:
                ra, rb = find(a["station_id"]), find(b["station_id"])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for s in parent:
        groups.setdefault(find(s), []).append(s)
    want_c = {s: (min(g), len(g)) for g in groups.values() for s in g}
    assert clusters == want_c
