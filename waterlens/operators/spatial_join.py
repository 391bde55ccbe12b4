"""Grid joins: spatial predicates as equi-joins on grid cells.

Spark has no spatial index, and a bare spatial predicate would plan as a
nested-loop (Cartesian) join. Here every shape is given the grid cells its
bounding box (padded by the search radius where there is one) covers, every
point the single cell it falls in, and the two sides are equi-joined on the
cell. A point has one cell, so each candidate pair appears once; the exact
predicate then runs only on pairs whose boxes overlap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterlens.functions import geometry as G


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def box_cells(min_x: Column, min_y: Column, max_x: Column, max_y: Column, size: float) -> Column:
    """Array of (cx, cy) cells covered by a box (explode it to join)."""
    xs = F.sequence(_cell(min_x, size), _cell(max_x, size))
    ys = F.sequence(_cell(min_y, size), _cell(max_y, size))
    return F.flatten(F.transform(xs, lambda cx: F.transform(ys, lambda cy: F.struct(
        cx.alias("cx"), cy.alias("cy")))))


def pad_degrees(radius_km: float, max_abs_lat: Column) -> tuple[Column, Column]:
    """Degrees of longitude and latitude that cover ``radius_km`` around a box."""
    dlat = radius_km / G.KM_PER_DEGREE
    lat = F.least(F.lit(89.0), F.abs(max_abs_lat) + F.lit(dlat))
    return F.least(F.lit(180.0), F.lit(dlat) / F.cos(F.radians(lat))), F.lit(dlat)


def points_in_polygons(points: DataFrame, polygons: DataFrame, lon: str = "longitude", lat: str = "latitude",
                       cell: float = 0.25) -> DataFrame:
    """Every (point row, polygon row) pair where the polygon strictly contains the point.

    ``polygons`` needs ``geom`` and the four bound columns; its other columns
    are carried along. Point columns must not clash with polygon columns.
    """
    pts = points.withColumn("__c", F.struct(_cell(F.col(lon), cell).alias("cx"),
                                             _cell(F.col(lat), cell).alias("cy")))
    polys = polygons.withColumn("__c", F.explode(box_cells(F.col("min_x"), F.col("min_y"), F.col("max_x"),
                                                           F.col("max_y"), cell)))
    j = pts.join(polys, "__c")
    in_box = F.col(lon).between(F.col("min_x"), F.col("max_x")) & F.col(lat).between(F.col("min_y"), F.col("max_y"))
    return j.filter(in_box & G.contains("geom", lon, lat)).drop("__c")


def points_near_polygons(points: DataFrame, polygons: DataFrame, radius_km: float, lon: str = "longitude",
                         lat: str = "latitude", cell: float = 0.25, out: str = "distance_km") -> DataFrame:
    """(point, polygon) pairs within ``radius_km`` (0 inside or on the polygon), with the distance."""
    dlon, dlat = pad_degrees(radius_km, F.greatest(F.abs("min_y"), F.abs("max_y")))
    polys = (polygons.withColumn("__x0", F.col("min_x") - dlon).withColumn("__x1", F.col("max_x") + dlon)
             .withColumn("__y0", F.col("min_y") - dlat).withColumn("__y1", F.col("max_y") + dlat))
    polys = polys.withColumn("__c", F.explode(box_cells(F.col("__x0"), F.col("__y0"), F.col("__x1"),
                                                        F.col("__y1"), cell)))
    pts = points.withColumn("__c", F.struct(_cell(F.col(lon), cell).alias("cx"),
                                             _cell(F.col(lat), cell).alias("cy")))
    j = pts.join(polys, "__c").filter(F.col(lon).between(F.col("__x0"), F.col("__x1"))
                                      & F.col(lat).between(F.col("__y0"), F.col("__y1")))
    j = j.withColumn(out, G.polygon_distance_km("geom", lon, lat))
    return j.filter(F.col(out) <= radius_km).drop("__c", "__x0", "__x1", "__y0", "__y1")


HALF_WAY_ROUND_KM = math.pi * G.EARTH_RADIUS_KM


def _in_space(lon: str, lat: str) -> list[Column]:
    """The point on the unit sphere as x, y, z."""
    x, y = F.radians(lon), F.radians(lat)
    return [F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y)]


def point_pairs_within(left: DataFrame, right: DataFrame, radius_km: float,
                       left_xy=("lon_a", "lat_a"), right_xy=("lon_b", "lat_b"),
                       out: str = "distance_km") -> DataFrame:
    """(left, right) point pairs whose great-circle distance is at most ``radius_km``.

    The grid lies in space, not on the map: its cubes cut the unit sphere, so
    the 180th meridian and the poles need no special care. A cube is as wide as
    the search sphere, so each right point enters at most eight cubes.
    """
    reach = 2 * math.sin(min(radius_km / G.EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9) + 1e-9
    cube = max(2 * reach, 1e-4)
    spans = [F.sequence(_cell(v - reach, cube), _cell(v + reach, cube)) for v in _in_space(*right_xy)]
    r = right
    for axis, span in enumerate(spans):
        r = r.withColumn(f"__c{axis}", F.explode(span))
    lft = left.select("*", *[_cell(v, cube).alias(f"__c{axis}") for axis, v in enumerate(_in_space(*left_xy))])
    keys = ["__c0", "__c1", "__c2"]
    j = lft.join(r, keys).withColumn(out, G.haversine_km(*left_xy, *right_xy))
    return j.filter(F.col(out) <= radius_km).drop(*keys)
