"""Union and intersection areas on the real layers against numerical integration.

The check integrates membership over a fine lon/lat grid with numpy (cell
area R²·Δλ·Δsin φ). Its regions have straight lon/lat edges while the job
measures great-circle edges between the result's vertices, so the two agree to
about a percent on shapes spanning degrees.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from test_spatial_jobs import parse, ring_area
from waterlens import queries as Q

R = 6371.0088


def _inside(geom, x, y):
    hit = np.zeros(x.shape, dtype=bool)
    for poly in geom:
        for ring in poly:
            for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                if ay == by:
                    continue
                cross = ((ay > y) != (by > y)) & (x < (bx - ax) * (y - ay) / (by - ay) + ax)
                hit ^= cross
    return hit


def _grid(x0, x1, y0, y1, n=500):
    xs = np.linspace(x0, x1, n + 1)
    ys = np.linspace(y0, y1, n + 1)
    cx, cy = (xs[:-1] + xs[1:]) / 2, (ys[:-1] + ys[1:]) / 2
    gx, gy = np.meshgrid(cx, cy)
    cell = (R * R * math.radians((x1 - x0) / n)
            * (np.sin(np.radians(ys[1:])) - np.sin(np.radians(ys[:-1]))))[:, None] * np.ones((1, n))
    return gx, gy, cell


def _box(geoms):
    pts = [v for g in geoms for p in g for r in p for v in r]
    return (min(p[0] for p in pts), max(p[0] for p in pts), min(p[1] for p in pts), max(p[1] for p in pts))


@pytest.fixture(scope="module")
def layers(data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = pq.read_table(os.path.join(root, "areas.parquet")).to_pylist()
    for r in rows:
        r["g"] = parse(r["geom_wkt"])
    return root, rows


def test_basin_union_areas(spark, layers):
    root, rows = layers
    got = {r.bassin_district: r.union_km2 for r in Q.basin_stats(spark, root).collect()}
    basins = {}
    for r in rows:
        if r["layer"] == "water_body" and r["bassin_district"] is not None and r["g"]:
            basins.setdefault(r["bassin_district"], []).append(r["g"])
    assert set(got) == set(basins)
    for name, geoms in basins.items():
        gx, gy, cell = _grid(*_box(geoms))
        union = np.zeros(gx.shape, dtype=bool)
        for g in geoms:
            union |= _inside(g, gx, gy)
        assert math.isclose(got[name], float((cell * union).sum()), rel_tol=0.02), name


def _convex(ring):
    pts = ring[:-1]
    signs = set()
    for i in range(len(pts)):
        a, b, c = pts[i - 2], pts[i - 1], pts[i]
        cross = (b[0] - a[0]) * (c[1] - b[1]) - (b[1] - a[1]) * (c[0] - b[0])
        if cross:
            signs.add(cross > 0)
    return len(signs) == 1


def _clip(subject, clipper):
    """Sutherland-Hodgman: a simple ring clipped by a convex ring."""
    c = clipper[:-1]
    if sum(c[i][0] * c[(i + 1) % len(c)][1] - c[(i + 1) % len(c)][0] * c[i][1] for i in range(len(c))) < 0:
        c = c[::-1]

    def keep(p, a, b):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) >= 0

    def cut(p, q, a, b):
        d = (p[0] - q[0]) * (a[1] - b[1]) - (p[1] - q[1]) * (a[0] - b[0])
        t = ((p[0] - a[0]) * (a[1] - b[1]) - (p[1] - a[1]) * (a[0] - b[0])) / d
        return (p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1]))

    out = subject[:-1]
    for i in range(len(c)):
        a, b = c[i], c[(i + 1) % len(c)]
        src, out = out, []
        for j in range(len(src)):
            p, q = src[j - 1], src[j]
            if keep(q, a, b):
                if not keep(p, a, b):
                    out.append(cut(p, q, a, b))
                out.append(q)
            elif keep(p, a, b):
                out.append(cut(p, q, a, b))
    return out + out[:1] if len(out) >= 3 else None


def test_body_formation_overlap(spark, layers):
    """Exact clipping where the formation is convex; grid integration elsewhere, for shapes whose
    straight-edge and great-circle areas agree (thin slivers differ between the two)."""
    root, rows = layers
    got = {(r.water_body_id, r.formation_id): r.shared_km2 for r in Q.body_formation_overlap(spark, root).collect()}
    bodies = [r for r in rows if r["layer"] == "water_body" and r["g"]]
    forms = [r for r in rows if r["layer"] == "formation" and r["g"]]
    exact = integrated = 0
    for b in bodies:
        for f in forms:
            key = (b["area_id"], f["area_id"])
            simple = len(b["g"]) == 1 and len(b["g"][0]) == 1 and len(f["g"]) == 1 and len(f["g"][0]) == 1
            if simple and _convex(f["g"][0][0]):
                piece = _clip(b["g"][0][0], f["g"][0][0])
                want = ring_area(piece) if piece else 0.0
                if want > 1e-3:
                    assert key in got and math.isclose(got[key], want, rel_tol=1e-7), (key, got.get(key), want)
                    exact += 1
                continue
            bx, fx = _box([b["g"]]), _box([f["g"]])
            x0, x1, y0, y1 = max(bx[0], fx[0]), min(bx[1], fx[1]), max(bx[2], fx[2]), min(bx[3], fx[3])
            if x0 >= x1 or y0 >= y1:
                assert key not in got
                continue
            gx, gy, cell = _grid(x0, x1, y0, y1, 300)
            shared = float((cell * (_inside(b["g"], gx, gy) & _inside(f["g"], gx, gy))).sum())
            if shared < 0.01 * float(cell.sum()):
                continue
            fb = _box([f["g"]])
            fgx, fgy, fcell = _grid(*fb, 300)
            planar_f = float((fcell * _inside(f["g"], fgx, fgy)).sum())
            if not math.isclose(planar_f, sum(ring_area(p[0]) for p in f["g"]), rel_tol=0.01):
                continue
            assert key in got and math.isclose(got[key], shared, rel_tol=0.03), (key, got.get(key), shared)
            integrated += 1
    assert exact >= 3 and integrated >= 1
