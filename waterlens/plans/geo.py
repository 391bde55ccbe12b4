"""Spatial jobs: polygon layers, station georeferencing, proximity and density.

Polygons come from the ``areas`` layer table (WKT in lon/lat degrees). Point
and polygon joins go through the grid join of ``operators.spatial_join``; the
exact predicates are the column expressions of ``functions.geometry``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterlens.functions import geometry as G
from waterlens.functions.codes import valid_coordinates
from waterlens.operators import spatial_join as SJ

LAYER_COLUMNS = {
    "water_body": ["name", "type_masse_eau", "bassin_district", "nature", "code_bdlisa", "superficie_km2",
                   "volume_exploitable_mm3"],
    "formation": ["name", "age_geologique", "lithologie", "permeabilite", "porosite_pct",
                  "epaisseur_moyenne_m", "transmissivite_m2s"],
    "admin": ["name", "type_limite", "niveau_admin", "code_insee", "population", "superficie_km2"],
}


def parse_layer_features(areas: DataFrame) -> DataFrame:
    """Each feature's WKT as a multipolygon with bounds and polygon, ring and vertex counts."""
    g = areas.withColumn("geom", G.parse_wkt("geom_wkt"))
    b = G.bounds("geom")
    return g.select(
        "area_id", "layer", "geom", *[b[k].alias(k) for k in ("min_x", "min_y", "max_x", "max_y")],
        F.size("geom").cast("int").alias("n_polygons"),
        F.size(F.flatten("geom")).cast("int").alias("n_rings"),
        F.size(G.vertices("geom")).cast("int").alias("n_vertices")
    ).withColumn("n_polygons", F.when(F.col("geom").isNotNull(), F.col("n_polygons"))) \
     .withColumn("n_rings", F.when(F.col("geom").isNotNull(), F.col("n_rings"))) \
     .withColumn("n_vertices", F.when(F.col("geom").isNotNull(), F.col("n_vertices")))


def geometry_quarantine(areas: DataFrame) -> DataFrame:
    """Features whose WKT does not parse, set aside with their raw text."""
    return (areas.withColumn("geom", G.parse_wkt("geom_wkt")).filter(F.col("geom").isNull())
            .select("area_id", "layer", "geom_wkt", F.lit("unparseable_wkt").alias("reason")))


def polygons(areas: DataFrame, layer: str, columns=None, where=None) -> DataFrame:
    """Parsed polygons of one layer with the chosen attribute columns."""
    cols = LAYER_COLUMNS[layer] if columns is None else columns
    src = areas.filter(F.col("layer") == layer)
    if where is not None:
        src = src.filter(where)
    parsed = parse_layer_features(src.select("area_id", "layer", "geom_wkt"))
    return (parsed.filter(F.col("geom").isNotNull())
            .join(src.select("area_id", *cols), "area_id")
            .select("area_id", "geom", "min_x", "min_y", "max_x", "max_y", *cols))


def communes(areas: DataFrame) -> DataFrame:
    return polygons(areas, "admin", where=F.col("type_limite") == "commune")


def departments(areas: DataFrame) -> DataFrame:
    return polygons(areas, "admin", where=F.col("type_limite") == "departement")


def layer_areas(areas: DataFrame) -> DataFrame:
    """Each polygon's area on the sphere next to the area its layer declares."""
    g = areas.withColumn("geom", G.parse_wkt("geom_wkt"))
    comp = G.area_km2("geom")
    dec = F.col("superficie_km2")
    return g.select("area_id", "layer", comp.alias("computed_km2"), dec.alias("declared_km2"),
                    F.when(dec.isNotNull() & (dec != 0), comp / dec).alias("ratio"))


def station_points(located: DataFrame) -> DataFrame:
    return located.select("source", "station_id", "longitude", "latitude")


def georeference_stations(located: DataFrame, areas: DataFrame) -> DataFrame:
    """Each located station's smallest containing water body, formation and commune ids.

    One grid join against the three layers at once, then a per-station
    aggregate, instead of three separate joins.
    """
    layers = (polygons(areas, "water_body", []).withColumn("__kind", F.lit("water_body"))
              .unionByName(polygons(areas, "formation", []).withColumn("__kind", F.lit("formation")))
              .unionByName(communes(areas).select("area_id", "geom", "min_x", "min_y", "max_x", "max_y")
                           .withColumn("__kind", F.lit("commune"))))
    hits = SJ.points_in_polygons(station_points(located), layers)
    keys = hits.groupBy("source", "station_id").agg(*[
        F.min(F.when(F.col("__kind") == k, F.col("area_id"))).alias(f"{k}_id")
        for k in ("water_body", "formation", "commune")])
    return (station_points(located).select("source", "station_id").join(keys, ["source", "station_id"], "left")
            .select("source", "station_id", "water_body_id", "formation_id", "commune_id"))


def water_bodies_at_stations(located: DataFrame, areas: DataFrame) -> DataFrame:
    """Every (located station, water body strictly containing it) with the body's attributes."""
    bodies = polygons(areas, "water_body", ["name", "type_masse_eau", "bassin_district", "superficie_km2"])
    return SJ.points_in_polygons(station_points(located), bodies).select(
        "source", "station_id", "area_id", "name", "type_masse_eau", "bassin_district", "superficie_km2")


def reverse_geocode_stations(located: DataFrame, areas: DataFrame) -> DataFrame:
    """Each located station with the smallest-id commune strictly containing it (NULLs if none)."""
    c = communes(areas).select("area_id", "geom", "min_x", "min_y", "max_x", "max_y")
    hits = (SJ.points_in_polygons(station_points(located), c)
            .groupBy("source", "station_id").agg(F.min("area_id").alias("commune_id")))
    info = areas.select(F.col("area_id").alias("commune_id"), F.col("name").alias("commune_name"),
                        "code_insee", F.col("population").cast("int").alias("population"))
    return (station_points(located).select("source", "station_id")
            .join(hits, ["source", "station_id"], "left").join(info, "commune_id", "left")
            .select("source", "station_id", "commune_id", "commune_name", "code_insee", "population"))


def station_density(located: DataFrame, areas: DataFrame) -> DataFrame:
    """Per commune: contained stations, density per declared km² and distinct sources."""
    c = communes(areas)
    hits = (SJ.points_in_polygons(station_points(located), c.select("area_id", "geom", "min_x", "min_y",
                                                                       "max_x", "max_y"))
            .groupBy("area_id").agg(F.count(F.lit(1)).alias("__n"),
                                    F.sort_array(F.collect_set("source")).alias("__src")))
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    area = F.col("superficie_km2")
    return (c.select("area_id", "name", "superficie_km2").join(hits, "area_id", "left")
            .select(F.col("area_id").alias("commune_id"), F.col("name").alias("commune_name"),
                    "superficie_km2", n.alias("stations"),
                    F.when(area > 0, n / area).otherwise(F.lit(0.0)).alias("density"),
                    F.coalesce(F.col("__src"), F.array().cast("array<string>")).alias("source_types")))


def formations_near_stations(located: DataFrame, areas: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Formations within ``radius_km`` of each located station, nearest first."""
    f = polygons(areas, "formation", ["name", "age_geologique", "lithologie"])
    return (SJ.points_near_polygons(station_points(located), f, radius_km)
            .select("source", "station_id", "area_id", "name", "age_geologique", "lithologie", "distance_km")
            .orderBy("distance_km", "area_id", "source", "station_id"))


def piezometer_formation_proximity(located: DataFrame, areas: DataFrame, max_m: float = 1000.0) -> DataFrame:
    """Piezometers paired with formations within ``max_m`` metres, nearest first."""
    f = polygons(areas, "formation", ["name", "lithologie"])
    pts = station_points(located.filter(F.col("source") == "piezo"))
    return (SJ.points_near_polygons(pts, f, max_m / 1000.0)
            .select("station_id", "area_id", F.col("name").alias("formation_name"), "lithologie",
                    (F.col("distance_km") * 1000.0).alias("distance_m"))
            .orderBy("distance_m", "area_id", "station_id"))


def station_pairs(located: DataFrame, radius_km: float, left_filter=None, right_filter=None) -> DataFrame:
    """(a, b) located-station pairs within ``radius_km``, a != b, with their distance."""
    a = located.select(F.col("source").alias("source_a"), F.col("station_id").alias("station_a"),
                       F.col("longitude").alias("lon_a"), F.col("latitude").alias("lat_a"))
    b = located.select(F.col("source").alias("source_b"), F.col("station_id").alias("station_b"),
                       F.col("longitude").alias("lon_b"), F.col("latitude").alias("lat_b"))
    if left_filter is not None:
        a = a.filter(left_filter)
    if right_filter is not None:
        b = b.filter(right_filter)
    pairs = SJ.point_pairs_within(a, b, radius_km)
    same = (F.col("source_a") == F.col("source_b")) & (F.col("station_a") == F.col("station_b"))
    return pairs.filter(~same)


def stations_near_points(located: DataFrame, georef: DataFrame, areas: DataFrame, radius_km: float = 10.0,
                         source_filter: str | None = None) -> DataFrame:
    """Around each located river gauge: stations within the radius and the water body each lies in."""
    right = None if source_filter is None else (F.col("source_b") == source_filter)
    pairs = station_pairs(located, radius_km, F.col("source_a") == "hydro", right)
    names = (georef.filter(F.col("water_body_id").isNotNull())
             .join(areas.select(F.col("area_id").alias("water_body_id"), F.col("name").alias("water_body_name")),
                   "water_body_id")
             .select(F.col("source").alias("source_b"), F.col("station_id").alias("station_b"), "water_body_name"))
    return (pairs.join(names, ["source_b", "station_b"], "left")
            .select(F.col("station_a").alias("point_id"), F.col("source_b").alias("source"),
                    F.col("station_b").alias("station_id"), "distance_km", "water_body_name")
            .orderBy("distance_km", "source", "station_id", "point_id"))


# Lambert-93: conformal conic on GRS80, standard parallels 44 and 49, origin 46.5 N 3 E,
# false easting 700000 m and northing 6600000 m.
LAMBERT93 = {"a": 6378137.0, "f": 1 / 298.257222101, "lat1": 44.0, "lat2": 49.0, "lat0": 46.5, "lon0": 3.0,
             "x0": 700000.0, "y0": 6600000.0}


def lambert93_constants(p=LAMBERT93) -> dict:
    """Cone constant n, scale a·F and origin radius rho0 of the projection."""
    e = math.sqrt(2 * p["f"] - p["f"] ** 2)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    p1, p2, p0 = (math.radians(p[k]) for k in ("lat1", "lat2", "lat0"))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    af = p["a"] * m(p1) / (n * t(p1) ** n)
    return {"e": e, "n": n, "aF": af, "rho0": af * t(p0) ** n, **p}


def _from_origin_sql(x: str, y: str, c: dict) -> tuple[str, str]:
    return f"({x} - {c['x0']}D)", f"({c['rho0']}D - ({y} - {c['y0']}D))"


def lambert93_scale_sql(x: str, y: str) -> str:
    """SQL text: the isometric term t of a Lambert-93 point, from which its latitude is iterated."""
    c = lambert93_constants()
    dx, dy = _from_origin_sql(x, y, c)
    return f"pow(sign({c['n']}D) * sqrt({dx} * {dx} + {dy} * {dy}) / {c['aF']}D, 1D / {c['n']}D)"


def from_lambert93_sql(x: str, y: str, t: str) -> tuple[str, str]:
    """SQL texts (longitude, latitude) in degrees of a Lambert-93 point whose isometric term is ``t``."""
    c = lambert93_constants()
    dx, dy = _from_origin_sql(x, y, c)
    e = c["e"]
    step = f"pi() / 2 - 2 * atan({t} * pow((1 - {e}D * sin(phi)) / (1 + {e}D * sin(phi)), {e / 2}D))"
    return (f"degrees(atan2({dx}, {dy}) / {c['n']}D) + {c['lon0']}D",
            f"degrees(aggregate(sequence(1, 15), pi() / 2 - 2 * atan({t}), (phi, i) -> {step}))")


def lambert93_to_degrees(ring: str) -> str:
    """SQL text: a ring of Lambert-93 vertices (x, y in metres) in degrees."""
    lon, lat = from_lambert93_sql("v.x", "v.y", "v.t")
    scaled = f"transform({ring}, v -> struct(v.x AS x, v.y AS y, {lambert93_scale_sql('v.x', 'v.y')} AS t))"
    return f"transform({scaled}, v -> struct({lon} AS x, {lat} AS y))"


def reproject_lambert93(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add lon, lat (degrees WGS84) from Lambert-93 coordinates x, y in metres."""
    lon, lat = from_lambert93_sql(x, y, "__t")
    return (df.withColumn("__t", F.expr(lambert93_scale_sql(x, y))).withColumn("lon", F.expr(lon))
            .withColumn("lat", F.expr(lat)).drop("__t"))


def withdrawal_points_in_bodies(withdrawals: DataFrame, areas: DataFrame) -> DataFrame:
    """Withdrawal declarations with valid coordinates strictly inside each water body."""
    pts = withdrawals.filter(valid_coordinates("longitude", "latitude"))
    bodies = polygons(areas, "water_body", ["superficie_km2"])
    return SJ.points_in_polygons(pts, bodies)


def withdrawal_pressure_by_water_body(withdrawals: DataFrame, areas: DataFrame) -> DataFrame:
    """Per water body and year: points, declarations, total volume and volume per declared km²."""
    hits = withdrawal_points_in_bodies(withdrawals, areas)
    g = hits.groupBy("area_id", "year").agg(
        F.countDistinct("point_id").alias("points"), F.count(F.lit(1)).alias("declarations"),
        F.sum("volume_m3").alias("total_volume_m3"), F.first("superficie_km2").alias("__a"))
    return g.select("area_id", "year", "points", "declarations", "total_volume_m3",
                    F.when(F.col("__a").isNotNull() & (F.col("__a") != 0),
                           F.col("total_volume_m3") / F.col("__a")).alias("volume_per_km2"))


def low_flow_watch(surveys: DataFrame, located: DataFrame, areas: DataFrame) -> DataFrame:
    """Per department and campaign: sites, valid observations, dry and low-flow shares."""
    onde = station_points(located.filter(F.col("source") == "onde"))
    deps = departments(areas).select("area_id", "geom", "min_x", "min_y", "max_x", "max_y")
    dep_of = (SJ.points_in_polygons(onde, deps).groupBy("station_id")
              .agg(F.min("area_id").alias("department_id")))
    j = surveys.join(dep_of, "station_id")
    valid = F.col("flow_code").isNotNull()
    g = j.groupBy("department_id", "campaign_code").agg(
        F.countDistinct("station_id").alias("sites"), F.count_if(valid).alias("valid"),
        F.count_if(F.col("flow_code") == "3").alias("__dry"),
        F.count_if(F.col("flow_code").isin("2", "3")).alias("__low"))
    return g.select("department_id", "campaign_code", "sites", "valid",
                    F.when(F.col("valid") > 0, F.col("__dry") / F.col("valid")).alias("dry_share"),
                    F.when(F.col("valid") > 0, F.col("__low") / F.col("valid")).alias("low_flow_share"))


def exceedances_by_commune(exceedances: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Per commune and parameter: exceedances at its stations, stations, worst ratio, high count."""
    c = geocoded.filter(F.col("commune_id").isNotNull()).select(
        F.col("source").alias("theme"), F.col("station_id").alias("station_code"), "commune_id")
    return (exceedances.join(c, ["theme", "station_code"])
            .groupBy("commune_id", "parameter")
            .agg(F.count(F.lit(1)).alias("exceedances"), F.countDistinct("station_code").alias("stations"),
                 F.max("ratio").alias("max_ratio"), F.count_if(F.col("severity") == "high").alias("high_count")))


def station_clusters(located: DataFrame, source: str = "piezo", radius_km: float = 5.0) -> DataFrame:
    """Connected groups of located stations of one source linked within ``radius_km``."""
    from waterlens.operators.graph import connected_components

    nodes = located.filter(F.col("source") == source).select(F.col("station_id").alias("id"))
    pairs = station_pairs(located, radius_km, F.col("source_a") == source, F.col("source_b") == source)
    edges = pairs.select(F.col("station_a").alias("src"), F.col("station_b").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("station_id"), F.col("component").alias("cluster_id"), "cluster_size")


def _group_key(cols) -> F.Column:
    """One string key per group, NULL values forming their own group."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def basin_stats(areas: DataFrame, cell: float = 0.5) -> DataFrame:
    """Per river basin district: bodies, declared area sum and mean, volume, union area."""
    from waterlens.operators.overlay import union_area_km2

    b = polygons(areas, "water_body", ["bassin_district", "superficie_km2", "volume_exploitable_mm3"]).filter(
        F.col("bassin_district").isNotNull())
    attrs = (areas.filter((F.col("layer") == "water_body") & F.col("bassin_district").isNotNull())
             .groupBy("bassin_district").agg(
                 F.count(F.lit(1)).alias("nb_bodies"), F.sum("superficie_km2").alias("declared_total_km2"),
                 F.avg("superficie_km2").alias("declared_mean_km2"),
                 F.sum("volume_exploitable_mm3").alias("volume_total_mm3")))
    union = union_area_km2(b.withColumnRenamed("area_id", "pid"), ["bassin_district"], cell)
    return (attrs.join(union, "bassin_district", "left")
            .select("bassin_district", "nb_bodies", "declared_total_km2", "declared_mean_km2", "volume_total_mm3",
                    F.coalesce(F.col("area_km2"), F.lit(0.0)).alias("union_km2")))


def dissolve_basins(areas: DataFrame, cell: float = 0.5) -> DataFrame:
    """The water bodies of each river basin district merged into one multipolygon, with its bounds."""
    from waterlens.operators.overlay import dissolve

    members = polygons(areas, "water_body", ["bassin_district"]).where(F.col("bassin_district").isNotNull())
    bodies = members.groupBy("bassin_district").agg(F.count("*").alias("bodies"))
    merged = dissolve(members.withColumnRenamed("area_id", "pid"), "bassin_district", cell).join(bodies, "bassin_district")
    box = G.bounds("geom")
    return merged.select("bassin_district", "bodies", "geom", *[box[k].alias(k) for k in ("min_x", "min_y", "max_x", "max_y")])


def formations_by_age(areas: DataFrame) -> DataFrame:
    """Per geological age: formations, distinct lithologies, computed area, mean thickness and porosity."""
    f = areas.filter((F.col("layer") == "formation") & F.col("age_geologique").isNotNull())
    comp = G.area_km2("__g")
    return (f.withColumn("__g", G.parse_wkt("geom_wkt")).groupBy("age_geologique").agg(
        F.count(F.lit(1)).alias("nb_formations"), F.sort_array(F.collect_set("lithologie")).alias("lithologies"),
        F.sum(comp).alias("computed_total_km2"), F.avg("epaisseur_moyenne_m").alias("mean_thickness_m"),
        F.avg("porosite_pct").alias("mean_porosity_pct")))


def water_body_summary(areas: DataFrame, cell: float = 0.5) -> DataFrame:
    """Per water-body type and basin (NULLs as groups): bodies and the area of their union."""
    from waterlens.operators.overlay import union_area_km2

    keys = ["type_masse_eau", "bassin_district"]
    b = (polygons(areas, "water_body", keys).withColumnRenamed("area_id", "pid")
         .withColumn("__grp", _group_key(keys)))
    counts = (areas.filter(F.col("layer") == "water_body").groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("nb_bodies")).withColumn("__grp", _group_key(keys)))
    union = union_area_km2(b.drop(*keys), ["__grp"], cell)
    return (counts.join(union, "__grp", "left")
            .select(*keys, "nb_bodies", F.coalesce(F.col("area_km2"), F.lit(0.0)).alias("union_km2")))


def body_formation_overlap(areas: DataFrame, cell: float = 0.5, min_km2: float = 1e-6) -> DataFrame:
    """Shared area of every overlapping (water body, formation) pair."""
    from waterlens.operators.overlay import intersection_area_km2

    cols = ["geom", "min_x", "min_y", "max_x", "max_y"]
    wb = polygons(areas, "water_body", []).select(F.col("area_id").alias("left_id"),
                                                  *[F.col(c).alias("l_" + c) for c in cols])
    fm = polygons(areas, "formation", []).select(F.col("area_id").alias("right_id"),
                                                 *[F.col(c).alias("r_" + c) for c in cols])
    lc = wb.withColumn("__c", F.explode(SJ.box_cells(F.col("l_min_x"), F.col("l_min_y"), F.col("l_max_x"),
                                                     F.col("l_max_y"), cell)))
    rc = fm.withColumn("__c", F.explode(SJ.box_cells(F.col("r_min_x"), F.col("r_min_y"), F.col("r_max_x"),
                                                     F.col("r_max_y"), cell)))
    ox, oy = F.greatest("l_min_x", "r_min_x"), F.greatest("l_min_y", "r_min_y")
    pairs = (lc.join(rc, "__c")
             .filter((F.col("l_min_x") <= F.col("r_max_x")) & (F.col("r_min_x") <= F.col("l_max_x"))
                     & (F.col("l_min_y") <= F.col("r_max_y")) & (F.col("r_min_y") <= F.col("l_max_y"))
                     & (F.col("__c.cx") == F.floor(ox / cell)) & (F.col("__c.cy") == F.floor(oy / cell)))
             .drop("__c"))
    inter = intersection_area_km2(pairs, cell)
    return inter.filter(F.col("area_km2") > min_km2).select(
        F.col("left_id").alias("water_body_id"), F.col("right_id").alias("formation_id"),
        F.col("area_km2").alias("shared_km2"))
