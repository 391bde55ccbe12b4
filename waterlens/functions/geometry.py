"""Geometry as column expressions over nested arrays.

A multipolygon is ``array<array<array<struct<x,y>>>>``: polygons, rings (shell
first, then holes), vertices with x = longitude and y = latitude in degrees,
closing vertex kept. Everything below is built from Spark's higher-order
functions (``transform``, ``aggregate``, ``exists``), so it runs inside the JVM
with no Python worker.

Earth model: a sphere of radius 6371.0088 km (the mean Earth radius).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_RING_SKELETON = r"\(p\)(?:,\(p\))*"
_POLY_SKELETON = rf"^\({_RING_SKELETON}\)$"
_MULTI_SKELETON = rf"^\(\({_RING_SKELETON}\)(?:,\({_RING_SKELETON}\))*\)$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wkt(wkt: Column | str) -> Column:
    """POLYGON or MULTIPOLYGON text to a multipolygon; NULL when the text does not parse.

    The structure is checked on a skeleton of the text (every vertex replaced by
    ``p``), which keeps the check linear in the text length.
    """
    t = F.trim(_c(wkt))
    kind = F.upper(F.regexp_extract(t, r"(?i)^(MULTIPOLYGON|POLYGON)\s*\(", 1))
    body = F.regexp_replace(t, r"(?i)^(MULTIPOLYGON|POLYGON)\s*", "")
    compact = F.regexp_replace(F.regexp_replace(body, r"\s*([(),])\s*", "$1"), r"\s+", " ")
    skeleton = F.regexp_replace(F.regexp_replace(compact, f"{_NUM} {_NUM}", "p"), "p,", "")
    ok = (((kind == "POLYGON") & skeleton.rlike(_POLY_SKELETON))
          | ((kind == "MULTIPOLYGON") & skeleton.rlike(_MULTI_SKELETON)))
    multi = F.when(kind == "POLYGON", F.concat(F.lit("("), compact, F.lit(")"))).otherwise(compact)
    inner = F.regexp_replace(multi, r"^\(\(\(|\)\)\)$", "")
    geom = F.transform(
        F.split(inner, r"\)\),\(\("),
        lambda poly: F.transform(
            F.split(poly, r"\),\("),
            lambda ring: F.transform(
                F.split(ring, ","),
                lambda v: F.struct(F.split(v, " ")[0].cast("double").alias("x"),
                                   F.split(v, " ")[1].cast("double").alias("y")))))
    return F.when(ok, geom)


def vertices(geom: Column | str) -> Column:
    """All vertices of a multipolygon as one flat array."""
    return F.flatten(F.flatten(_c(geom)))


def bounds(geom: Column | str) -> dict[str, Column]:
    """min_x, min_y, max_x, max_y over all vertices."""
    v = vertices(geom)
    xs, ys = F.transform(v, lambda p: p["x"]), F.transform(v, lambda p: p["y"])
    return {"min_x": F.array_min(xs), "min_y": F.array_min(ys),
            "max_x": F.array_max(xs), "max_y": F.array_max(ys)}


def _sql_on_segment(ax, ay, bx, by, px, py, eps="0D") -> str:
    return (f"(abs(({bx} - {ax}) * ({py} - {ay}) - ({by} - {ay}) * ({px} - {ax})) <= {eps} "
            f"AND {px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
            f"AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))")


def contains_sql(geom: str, px: str, py: str) -> str:
    """SQL text: the point lies strictly inside the multipolygon (planar, even-odd rule).

    A point on any edge is outside, so are points in holes.
    """
    a, b = "r[i]", "r[i + 1]"
    on_edge = _sql_on_segment(f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y", px, py)
    crosses = (f"(({a}.y > {py}) <> ({b}.y > {py}) AND "
               f"{px} < ({b}.x - {a}.x) * ({py} - {a}.y) / ({b}.y - {a}.y) + {a}.x)")
    edges = "sequence(0, size(r) - 2)"
    return (f"(NOT exists(flatten({geom}), r -> size(r) > 1 AND exists({edges}, i -> {on_edge})) AND "
            f"aggregate(flatten({geom}), 0, (acc, r) -> acc + "
            f"IF(size(r) > 1, size(filter({edges}, i -> {crosses})), 0)) % 2 = 1)")


def contains(geom: str, px: str, py: str) -> Column:
    """Strict planar containment of the point (px, py) in a multipolygon column."""
    return F.expr(contains_sql(geom, px, py))


def haversine_km_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """SQL text: great-circle distance in km between two lon/lat points."""
    return (f"2 * {EARTH_RADIUS_KM} * asin(least(1D, sqrt("
            f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


def haversine_km(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    return F.expr(haversine_km_sql(lon1, lat1, lon2, lat2))


def _segment_distance_sql(a: str, b: str, px: str, py: str) -> str:
    """Great-circle km from the point to the nearest point of the lon/lat segment a-b.

    The nearest point is found in a local equirectangular frame centred on the
    point (longitudes scaled by cos(latitude)), then measured on the sphere.
    """
    k = f"cos(radians({py}))"
    dx, dy = f"(({b}.x - {a}.x) * {k})", f"({b}.y - {a}.y)"
    qx, qy = f"(({px} - {a}.x) * {k})", f"({py} - {a}.y)"
    t = f"greatest(0D, least(1D, coalesce(try_divide({qx} * {dx} + {qy} * {dy}, {dx} * {dx} + {dy} * {dy}), 0D)))"
    cx, cy = f"({a}.x + {t} * ({b}.x - {a}.x))", f"({a}.y + {t} * ({b}.y - {a}.y))"
    return haversine_km_sql(px, py, cx, cy)


def polygon_distance_km_sql(geom: str, px: str, py: str) -> str:
    """SQL text: 0 when the point is inside or on the multipolygon, else km to its boundary."""
    a, b = "r[i]", "r[i + 1]"
    on_edge = _sql_on_segment(f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y", px, py)
    edge_d = _segment_distance_sql(a, b, px, py)
    min_d = (f"array_min(flatten(transform(filter(flatten({geom}), r -> size(r) > 1), "
             f"r -> transform(sequence(0, size(r) - 2), i -> {edge_d}))))")
    any_on = f"exists(flatten({geom}), r -> size(r) > 1 AND exists(sequence(0, size(r) - 2), i -> {on_edge}))"
    return f"(CASE WHEN {contains_sql(geom, px, py)} OR {any_on} THEN 0D ELSE {min_d} END)"


def polygon_distance_km(geom: str, px: str, py: str) -> Column:
    return F.expr(polygon_distance_km_sql(geom, px, py))


def edge_excess_sql(ax: str, ay: str, bx: str, by: str) -> str:
    """SQL text: signed spherical excess (steradians) of the edge's strip to the equator.

    Summed over a closed ring of great-circle edges this is the ring's signed
    area on the unit sphere (positive for counter-clockwise rings).
    """
    t1, t2 = f"tan(radians({ay}) / 2)", f"tan(radians({by}) / 2)"
    return f"(2 * atan(tan(radians({bx} - {ax}) / 2) * ({t1} + {t2}) / (1 + {t1} * {t2})))"


def ring_excess_sql(ring: str) -> str:
    e = edge_excess_sql(f"{ring}[i].x", f"{ring}[i].y", f"{ring}[i + 1].x", f"{ring}[i + 1].y")
    return f"aggregate(sequence(0, size({ring}) - 2), 0D, (acc, i) -> acc + {e})"


def area_km2_sql(geom: str) -> str:
    """SQL text: area on the sphere, each polygon's shell minus its holes, polygons summed."""
    r2 = EARTH_RADIUS_KM * EARTH_RADIUS_KM
    ring_area = f"IF(size(r) > 1, abs({ring_excess_sql('r')}), 0D)"
    poly = f"aggregate(transform(p, r -> {ring_area}), 0D, (acc, x) -> acc + x)"
    shell_minus_holes = f"({poly.replace('(acc, x) -> acc + x', '(acc, x) -> acc + x')})"
    per_poly = (f"IF(size(p) = 0, 0D, "
                f"2 * element_at(transform(p, r -> {ring_area}), 1) - {shell_minus_holes})")
    return f"({r2}D * aggregate(transform({geom}, p -> {per_poly}), 0D, (acc, x) -> acc + x))"


def area_km2(geom: str) -> Column:
    return F.expr(area_km2_sql(geom))


def planar_ring_area_sql(ring: str) -> str:
    """SQL text: signed shoelace area of a ring in degrees² (positive when counter-clockwise)."""
    return (f"(aggregate(sequence(0, size({ring}) - 2), 0D, (acc, i) -> acc + "
            f"{ring}[i].x * {ring}[i + 1].y - {ring}[i + 1].x * {ring}[i].y) / 2)")


def oriented_sql(geom: str) -> str:
    """SQL text: the multipolygon with shells counter-clockwise and holes clockwise."""
    ring = (f"IF((k = 0) = ({planar_ring_area_sql('r')} >= 0), r, reverse(r))")
    return f"transform({geom}, p -> transform(p, (r, k) -> {ring}))"


def _edges_sql(geom: str) -> str:
    """SQL text: the edges of a multipolygon in radians that do not run north or south, with their direction."""
    ends = ", ".join(f"'{name}', radians(r[i{step}].{axis})" for name, axis, step in (
        ("x0", "x", ""), ("y0", "y", ""), ("x1", "x", " + 1"), ("y1", "y", " + 1")))
    return (f"filter(flatten(transform(filter(flatten({oriented_sql(geom)}), r -> size(r) > 1), "
            f"r -> transform(sequence(0, size(r) - 2), i -> named_struct({ends})))), e -> e.x0 <> e.x1)")


def _below_sql(x0: str, y0: str, x1: str, y1: str) -> str:
    """SQL text: area on the unit sphere between the equator and a straight lon/lat line."""
    half = f"(({y1} - {y0}) / 2)"
    return f"(({x1} - {x0}) * sin(({y0} + {y1}) / 2) * IF(abs({half}) < 1e-9, 1D, sin({half}) / {half}))"


def shared_area_km2_sql(a: str, b: str) -> str:
    """SQL text: area on the sphere that two multipolygons share, edges taken as straight lon/lat lines.

    A polygon is the signed sum of the strips below its edges, so the shared area is the signed sum, over all pairs
    of edges, of what lies below both. Nothing is clipped and no outline is put together.
    """
    span = ("named_struct('lo', greatest(least(e.x0, e.x1), least(f.x0, f.x1)), "
            "'hi', least(greatest(e.x0, e.x1), greatest(f.x0, f.x1)))")

    def height(edge: str, x: str) -> str:
        return f"({edge}.y0 + ({x} - {edge}.x0) * ({edge}.y1 - {edge}.y0) / ({edge}.x1 - {edge}.x0))"

    heights = ", ".join(f"'{edge}{end}', {height(edge, f's.{end}')}" for edge in "ef" for end in ("lo", "hi"))
    apart = "(h.elo - h.flo)", "(h.ehi - h.fhi)"
    cross = f"IF({apart[0]} * {apart[1]} < 0, {apart[0]} / ({apart[0]} - {apart[1]}), 1D)"
    middle = ("named_struct('x', s.lo + (s.hi - s.lo) * c, "
              "'y', least(h.elo + (h.ehi - h.elo) * c, h.flo + (h.fhi - h.flo) * c))")
    below = (_below_sql("s.lo", "least(h.elo, h.flo)", "m.x", "m.y") + " + " + _below_sql("m.x", "m.y", "s.hi", "least(h.ehi, h.fhi)"))
    pair = (f"transform(array({span}), s -> IF(s.hi <= s.lo, 0D, sign(e.x1 - e.x0) * sign(f.x1 - f.x0) * "
            f"transform(array(named_struct({heights})), h -> transform(array({cross}), c -> "
            f"transform(array({middle}), m -> {below})[0])[0])[0]))[0]")
    total = f"aggregate({_edges_sql(a)}, 0D, (t, e) -> t + aggregate({_edges_sql(b)}, 0D, (u, f) -> u + {pair}))"
    return f"({EARTH_RADIUS_KM ** 2}D * greatest(0D, {total}))"


def shared_area_km2(a: str, b: str) -> Column:
    return F.expr(shared_area_km2_sql(a, b))
