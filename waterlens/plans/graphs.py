"""Property graphs as vertex and edge DataFrames: the code-list thesaurus,
the sensor graph and the observation graph, with their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterlens.functions.codes import trim_all
from waterlens.operators import graph as GR
from waterlens.session import shared_dir

# Code lists that become thesaurus vertices, with their vertex label.
THESAURUS_LABELS = {"parametres": "Parameter", "unites": "Unit", "methodes": "Method",
                    "supports": "Support", "fractions": "Fraction"}
# Thesaurus edge types: (type, source list, link column, target list).
THESAURUS_EDGES = [
    ("MESURE_AVEC_UNITE", "parametres", "unite", "unites"),
    ("ANALYSE_PAR_METHODE", "parametres", "method_code", "methodes"),
    ("MESURE_SUR_FRACTION", "parametres", "fraction_code", "fractions"),
    ("APPLICABLE_SUR_SUPPORT", "methodes", "support_code", "supports"),
]


def thesaurus_vertices(code_lists: DataFrame) -> DataFrame:
    """One vertex (label, code) per listed code of the five thesaurus lists."""
    label = F.create_map(*[x for k, v in THESAURUS_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return (code_lists.filter(F.col("list_name").isin(*THESAURUS_LABELS))
            .select(label[F.col("list_name")].alias("label"), trim_all("code").alias("code"))
            .filter(F.col("code").isNotNull()).distinct())


def thesaurus_edges(code_lists: DataFrame) -> DataFrame:
    """Typed edges whose two ends are both vertices; repeated rows give one edge."""
    v = thesaurus_vertices(code_lists)
    out = None
    for etype, src_list, link, dst_list in THESAURUS_EDGES:
        src_label, dst_label = THESAURUS_LABELS[src_list], THESAURUS_LABELS[dst_list]
        e = (code_lists.filter(F.col("list_name") == src_list)
             .select(F.lit(src_label).alias("src_label"), trim_all("code").alias("src_code"),
                     F.lit(etype).alias("type"), F.lit(dst_label).alias("dst_label"),
                     trim_all(link).alias("dst_code")))
        src_v = v.filter(F.col("label") == src_label).select(F.col("code").alias("src_code"))
        dst_v = v.filter(F.col("label") == dst_label).select(F.col("code").alias("dst_code"))
        e = e.join(src_v, "src_code", "left_semi").join(dst_v, "dst_code", "left_semi")
        out = e if out is None else out.unionByName(e)
    return out.select("src_label", "src_code", "type", "dst_label", "dst_code").distinct()


def graph_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices per label and edges per type, plus one total row per kind (name NULL)."""
    v = vertices.select(F.lit("vertex").alias("kind"), F.col("label").alias("name"))
    e = edges.select(F.lit("edge").alias("kind"), F.col("type").alias("name"))
    return (v.unionByName(e).rollup("kind", "name").agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("kind").isNotNull()))


def _vertex_id(label, code):
    return F.concat_ws(":", label, code)


def graph_metrics(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Size, density, transitivity, components and mean shortest-path length of the
    simple undirected graph.

    Vertices and edges are stored first, so that no metric plans and joins the lists again.
    """
    shared_dir(vertices.sparkSession)
    vid = vertices.select(_vertex_id(F.col("label"), F.col("code")).alias("id")).distinct().checkpoint()
    e = GR.undirected(edges.select(_vertex_id(F.col("src_label"), F.col("src_code")).alias("src"),
                                   _vertex_id(F.col("dst_label"), F.col("dst_code")).alias("dst"))).checkpoint()
    und = e.filter(F.col("src") < F.col("dst"))
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    parts = [
        vid.agg(F.count(F.lit(1)).cast("double").alias("x")).withColumn("k", F.lit("vertices")),
        und.agg(F.count(F.lit(1)).cast("double").alias("x")).withColumn("k", F.lit("edges")),
        deg.agg(F.sum(F.col("d") * (F.col("d") - 1) / 2).alias("x")).withColumn("k", F.lit("triples")),
        GR.triangle_count(und).select(F.col("triangles").cast("double").alias("x"), F.lit("triangles").alias("k")),
        GR.connected_components(vid, und).agg(F.countDistinct("component").cast("double").alias("x"))
        .withColumn("k", F.lit("components")),
    ]
    pairs, steps = GR.path_length_totals(vid, und)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    m = stacked.groupBy().agg(*[F.max(F.when(F.col("k") == k, F.col("x"))).alias(k) for k in (
        "vertices", "edges", "triples", "triangles", "components")])
    m = m.select(F.col("vertices").cast("bigint").alias("vertices"), F.col("edges").cast("bigint").alias("edges"),
                 F.coalesce("triples", F.lit(0.0)).alias("triples"), F.coalesce("triangles", F.lit(0.0)).alias(
                     "triangles"), "components",
                 F.lit(steps / pairs if pairs else None).cast("double").alias("mean_path_length"))
    v, ed = F.col("vertices"), F.col("edges")
    return m.select(
        "vertices", "edges",
        F.when(v >= 2, 2 * ed / (v * (v - 1))).otherwise(F.lit(0.0)).alias("density"),
        F.when(F.col("triples") > 0, 3 * F.col("triangles") / F.col("triples")).otherwise(F.lit(0.0))
        .alias("transitivity"),
        F.col("components").cast("bigint"), "mean_path_length")


def hierarchy_closure(code_lists: DataFrame, max_depth: int = 10) -> DataFrame:
    """Every listed ancestor of each parameter (family, domain) and family, with the fewest steps."""
    cl = code_lists.select("list_name", trim_all("code").alias("code"), trim_all("parent_code").alias("parent"))
    listed = cl.select("list_name", "code").distinct()
    links = []
    for child_list, parent_list in (("parametres", "familles"), ("familles", "domaines")):
        c = cl.filter((F.col("list_name") == child_list) & F.col("parent").isNotNull())
        p = listed.filter(F.col("list_name") == parent_list).select(F.col("code").alias("parent"))
        links.append(c.join(p, "parent", "left_semi").select(
            F.concat_ws("\u0001", F.lit(child_list), "code").alias("child"),
            F.concat_ws("\u0001", F.lit(parent_list), "parent").alias("parent")))
    edges = links[0].unionByName(links[1]).distinct()
    closure = GR.transitive_closure(edges, max_depth)
    node, anc = F.split("node", "\u0001"), F.split("ancestor", "\u0001")
    return closure.select(node[0].alias("node_list"), node[1].alias("node_code"), anc[0].alias("ancestor_list"),
                          anc[1].alias("ancestor_code"), F.col("depth").cast("int"))


def edge_ends(edges: DataFrame) -> DataFrame:
    """The vertices (label, id) of edges whose ends read ``label:id``."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("end")).distinct()
    return ends.select(F.substring_index("end", ":", 1).alias("label"), F.col("end").alias("id"))


def sensor_graph(located: DataFrame, georef: DataFrame, measures: DataFrame, areas: DataFrame,
                 code_lists: DataFrame) -> DataFrame:
    """Edges (src, type, dst) linking platforms, sensors, properties, water bodies, basins
    and code-list parameters."""
    st = located.select("source", "station_id")
    measured = (measures.select(F.col("theme").alias("source"), F.col("station_code").alias("station_id"),
                                "parameter").distinct()
                .join(st, ["source", "station_id"], "left_semi"))
    sensors = measured.select("source", "station_id").distinct()
    sensor_id = F.concat(F.lit("sensor:"), F.col("source"), F.lit(":"), F.col("station_id"))
    hosts = sensors.select(F.concat(F.lit("platform:"), F.col("source"), F.lit(":"), F.col("station_id")).alias("src"),
                           F.lit("hosts").alias("type"), sensor_id.alias("dst"))
    observes = measured.select(sensor_id.alias("src"), F.lit("observes").alias("type"),
                               F.concat(F.lit("property:"), F.col("parameter")).alias("dst"))
    foi = (sensors.join(georef.filter(F.col("water_body_id").isNotNull()), ["source", "station_id"])
           .select(sensor_id.alias("src"), F.lit("hasFeatureOfInterest").alias("type"),
                   F.concat(F.lit("feature:"), F.col("water_body_id")).alias("dst")))
    params = (code_lists.filter(F.col("list_name") == "parametres").select(trim_all("code").alias("parameter"))
              .distinct())
    maps = (measured.select("parameter").distinct().join(params, "parameter")
            .select(F.concat(F.lit("property:"), F.col("parameter")).alias("src"), F.lit("maps_to_sandre").alias("type"),
                    F.concat(F.lit("parameter:"), F.col("parameter")).alias("dst")))
    part = (areas.filter((F.col("layer") == "water_body") & F.col("bassin_district").isNotNull())
            .select(F.concat(F.lit("feature:"), F.col("area_id")).alias("src"), F.lit("part_of").alias("type"),
                    F.concat(F.lit("basin:"), F.col("bassin_district")).alias("dst")))
    return hosts.unionByName(observes).unionByName(foi).unionByName(maps).unionByName(part).distinct()


def observation_graph(measures: DataFrame, located: DataFrame, georef: DataFrame) -> DataFrame:
    """Each measurement as Observation, Result and Procedure vertices with typed edges.

    Edges: madeBySensor (observation to its station's sensor), observedProperty,
    hasFeatureOfInterest (the station's water body), usedProcedure (the feed's
    procedure), hasResult (to a result vertex carrying value, unit and quality),
    and spatiallyContains from the containing commune to the observation.
    Returns (src, type, dst, value, unit, quality); value columns are set on
    hasResult edges only. Every measure is modelled; one whose station has no
    valid coordinates lacks the edges of its place.
    """
    keyed = (measures.join(georef.select(F.col("source").alias("theme"), F.col("station_id").alias("station_code"),
                                         "water_body_id", "commune_id"), ["theme", "station_code"], "left"))
    obs = _observation_id()
    sensor = F.concat_ws(":", F.lit("sensor"), "theme", "station_code")

    def edge(t, dst, when=None):
        return F.when(when if when is not None else F.lit(True), F.struct(F.lit(t).alias("type"), dst.alias("dst")))

    edges = F.array(
        edge("madeBySensor", sensor),
        edge("observedProperty", F.concat(F.lit("property:"), F.col("parameter"))),
        edge("hasFeatureOfInterest", F.concat(F.lit("feature:"), F.col("water_body_id")),
             F.col("water_body_id").isNotNull()),
        edge("usedProcedure", F.concat(F.lit("procedure:"), F.col("theme"))),
        edge("hasResult", F.concat(F.lit("result:"), obs)),
    )
    out = keyed.select(obs.alias("src"), F.explode(F.filter(edges, lambda x: x.isNotNull())).alias("e"),
                       "value", "unit", "quality")
    main = out.select("src", "e.type", "e.dst",
                      *[F.when(F.col("e.type") == "hasResult", F.col(c)).alias(c) for c in ("value", "unit", "quality")])
    contains = (keyed.filter(F.col("commune_id").isNotNull()).select(
        F.concat(F.lit("area:"), F.col("commune_id")).alias("src"), F.lit("spatiallyContains").alias("type"),
        obs.alias("dst"), F.lit(None).cast("double").alias("value"), F.lit(None).cast("string").alias("unit"),
        F.lit(None).cast("string").alias("quality")))
    return main.unionByName(contains)


def knowledge_nodes(code_lists: DataFrame, located: DataFrame, measures: DataFrame, areas: DataFrame) -> DataFrame:
    """Nodes (id, label, name) of code lists, sensors and observations in one property graph."""
    label = F.create_map(*[x for k, v in THESAURUS_LABELS.items() for x in (F.lit(k), F.lit(v))])
    codes = (code_lists.filter(F.col("list_name").isin(*THESAURUS_LABELS))
             .select(label[F.col("list_name")].alias("label"), trim_all("code").alias("code"), "libelle")
             .filter(F.col("code").isNotNull()).groupBy("label", "code").agg(F.min("libelle").alias("name"))
             .select(F.concat(F.lower("label"), F.lit(":"), "code").alias("id"), "label", "name"))

    def nodes(df: DataFrame, kind: str, label: str, key: list[str], name: str) -> DataFrame:
        return df.select(F.concat_ws(":", F.lit(kind), *key).alias("id"), F.lit(label).alias("label"),
                         F.col(name).alias("name"))

    series = measures.select(F.col("theme").alias("source"), F.col("station_code").alias("station_id"),
                             "parameter").distinct()
    sensors = located.join(series, ["source", "station_id"], "left_semi")
    bodies = areas.filter(F.col("layer") == "water_body")
    basins = bodies.select("bassin_district").filter(F.col("bassin_district").isNotNull()).distinct()
    parts = [nodes(located, "platform", "Platform", ["source", "station_id"], "station_name"),
             nodes(sensors, "sensor", "Sensor", ["source", "station_id"], "station_name"),
             nodes(series.select("parameter").distinct(), "property", "ObservableProperty", ["parameter"], "parameter"),
             nodes(bodies, "feature", "FeatureOfInterest", ["area_id"], "name"),
             nodes(basins, "basin", "FeatureOfInterest", ["bassin_district"], "bassin_district"),
             measures.select(_observation_id().alias("id"), F.lit("Observation").alias("label"),
                             F.lit(None).cast("string").alias("name"))]
    for part in parts:
        codes = codes.unionByName(part)
    return codes


def _observation_id():
    return F.concat_ws(":", F.lit("observation"), "theme", "station_code", "parameter",
                       F.unix_micros("ts").cast("string"))


def knowledge_relations(thesaurus: DataFrame, sensors: DataFrame, located: DataFrame,
                        measures: DataFrame) -> DataFrame:
    """Relations (src, type, dst) between those nodes; both ends always exist.

    A measure of a station without valid coordinates keeps its property, but
    has no sensor to point to.
    """
    lists = thesaurus.select(F.concat(F.lower("src_label"), F.lit(":"), "src_code").alias("src"), "type",
                             F.concat(F.lower("dst_label"), F.lit(":"), "dst_code").alias("dst"))
    at_sensor = measures.join(located.select(F.col("source").alias("theme"), F.col("station_id").alias("station_code")),
                              ["theme", "station_code"], "left_semi")
    properties = measures.select(_observation_id().alias("src"), F.lit("observedProperty").alias("type"),
                                 F.concat(F.lit("property:"), "parameter").alias("dst"))
    made_by = at_sensor.select(_observation_id().alias("src"), F.lit("madeBySensor").alias("type"),
                               F.concat_ws(":", F.lit("sensor"), "theme", "station_code").alias("dst"))
    return lists.unionByName(sensors).unionByName(properties).unionByName(made_by)


def _graph_sql() -> dict[str, str]:
    from waterlens.functions.sqltext import trim_ws

    label = "CASE list_name " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in THESAURUS_LABELS.items()) + " END"
    v = (f"v AS (SELECT DISTINCT {label} AS label, {trim_ws('code')} AS code FROM code_lists "
         f"WHERE list_name IN ({', '.join(repr(k) for k in THESAURUS_LABELS)}) AND code IS NOT NULL)")
    edges = "\nUNION\n".join(
        f"SELECT '{THESAURUS_LABELS[s]}' AS src_label, {trim_ws('code')} AS src_code, '{t}' AS type, "
        f"'{THESAURUS_LABELS[d]}' AS dst_label, {trim_ws(link)} AS dst_code FROM code_lists WHERE list_name = '{s}'"
        for t, s, link, d in THESAURUS_EDGES)
    e = (f"e AS (SELECT DISTINCT x.* FROM ({edges}) x "
         "JOIN v a ON a.label = x.src_label AND a.code = x.src_code "
         "JOIN v b ON b.label = x.dst_label AND b.code = x.dst_code)")
    closure = f"""WITH RECURSIVE cl AS (SELECT list_name, {trim_ws('code')} AS code, {trim_ws('parent_code')} AS parent
                                   FROM code_lists),
edges AS (
  SELECT DISTINCT c.list_name AS child_list, c.code AS child, p.list_name AS parent_list, p.code AS parent
  FROM cl c JOIN cl p ON p.code = c.parent
   AND ((c.list_name = 'parametres' AND p.list_name = 'familles') OR (c.list_name = 'familles' AND p.list_name = 'domaines'))),
walk(node_list, node_code, ancestor_list, ancestor_code, depth) AS (
  SELECT child_list, child, parent_list, parent, 1 FROM edges
  UNION
  SELECT w.node_list, w.node_code, e.parent_list, e.parent, w.depth + 1 FROM walk w
  JOIN edges e ON e.child_list = w.ancestor_list AND e.child = w.ancestor_code WHERE w.depth < 10)
SELECT node_list, node_code, ancestor_list, ancestor_code, CAST(min(depth) AS INTEGER) AS depth FROM walk
WHERE NOT (node_list = ancestor_list AND node_code = ancestor_code) GROUP BY 1, 2, 3, 4"""
    return {
        "thesaurus": f"WITH {v}, {e} SELECT src_label, src_code, type, dst_label, dst_code FROM e",
        "counts": f"""WITH {v}, {e}
SELECT 'vertex' AS kind, label AS name, count(*) AS count FROM v GROUP BY label
UNION ALL SELECT 'vertex', NULL, count(*) FROM v
UNION ALL SELECT 'edge', type, count(*) FROM e GROUP BY type
UNION ALL SELECT 'edge', NULL, count(*) FROM e""",
        "closure": closure,
    }


_GRAPH_SQL = _graph_sql()
# DuckDB reference SQL: the code-list graph's edges, its counts, and the hierarchy closure.
THESAURUS_GRAPH_SQL = _GRAPH_SQL["thesaurus"]
GRAPH_COUNTS_SQL = _GRAPH_SQL["counts"]
HIERARCHY_CLOSURE_SQL = _GRAPH_SQL["closure"]
