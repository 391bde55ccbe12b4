"""The job catalogue: each function reads the landed tables under ``root`` and
returns the job's result as a DataFrame (nothing is collected).

Parameters carry the defaults a daily run uses; every job takes explicit dates
instead of reading the clock.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterlens.operators import partial_upsert as U
from waterlens.operators.storage import write_partitions
from waterlens.plans import geo as GEO
from waterlens.plans import graphs as GR
from waterlens.plans import measures as M
from waterlens.plans import merging as MG
from waterlens.plans import pages as PG
from waterlens.plans import quality as DQ
from waterlens.plans import registry as REG
from waterlens.plans import rollups as RU
from waterlens.plans import silver as S
from waterlens.plans import stations as ST
from waterlens.plans import timeseries as T
from waterlens.plans.warehouse import SilverStore
from waterlens.session import ensure_utc, job_dir, shared_dir
from waterlens.sources.feeds import FEEDS, MEASUREMENT_FEEDS, Tables

LOG = logging.getLogger(__name__)

# ---------------------------------------------------------------- inputs


def _t(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    return Tables(spark, root)


def measures(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The stored canonical measures, if asked for only from ``start`` to before ``end``."""
    return SilverStore(spark, root).measures(start, end)


SILVER_OF_SOURCE = {"piezo": "piezo", "hydro": "hydro", "temperature": "temperature",
                    "quality_surface": "quality", "quality_groundwater": "quality"}


def silver_by_source(spark: SparkSession, root: str, sources=tuple(SILVER_OF_SOURCE)) -> dict[str, DataFrame]:
    """The silver table of each source; only the tables of these sources are loaded."""
    store = SilverStore(spark, root)
    tables = {name: store.silver(name) for name in dict.fromkeys(SILVER_OF_SOURCE[s] for s in sources)}
    return {s: tables[SILVER_OF_SOURCE[s]] for s in sources}


# ---------------------------------------------------------------- silver loads


def load_stations(spark: SparkSession, root: str) -> DataFrame:
    return S.load_stations(_t(spark, root).stations)


def load_piezo_observations(spark: SparkSession, root: str) -> DataFrame:
    return SilverStore(spark, root).silver("piezo")


def load_hydro_observations(spark: SparkSession, root: str) -> DataFrame:
    return SilverStore(spark, root).silver("hydro")


def load_temperature_observations(spark: SparkSession, root: str) -> DataFrame:
    return SilverStore(spark, root).silver("temperature")


def load_quality_analyses(spark: SparkSession, root: str) -> DataFrame:
    return SilverStore(spark, root).silver("quality")


def load_flow_surveys(spark: SparkSession, root: str) -> DataFrame:
    return SilverStore(spark, root).silver("flow_surveys")


def load_bio_indices(spark: SparkSession, root: str) -> DataFrame:
    return SilverStore(spark, root).silver("bio_indices")


def load_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    return SilverStore(spark, root).silver("withdrawals")


def canonical_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures(spark, root)


# ---------------------------------------------------------------- time series


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    s = silver_by_source(spark, root)
    obs = T.silver_observations(s["piezo"], s["hydro"], s["temperature"], s["quality_surface"])
    return T.daily_summary(obs)


def approx_daily_station_counts(spark: SparkSession, root: str) -> DataFrame:
    s = silver_by_source(spark, root)
    obs = T.silver_observations(s["piezo"], s["hydro"], s["temperature"], s["quality_surface"])
    return T.approx_daily_summary(obs)


def stations_last_observation(spark: SparkSession, root: str,
                              sources=("piezo", "hydro", "temperature")) -> DataFrame:
    return T.stations_last_observation(load_stations(spark, root), silver_by_source(spark, root, sources))


def station_freshness(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2025, 1, 1),
                      max_lag_hours: float = 24.0, sources=("piezo", "hydro", "temperature")) -> DataFrame:
    last = T.stations_last_observation(load_stations(spark, root), silver_by_source(spark, root, sources),
                                       as_of=F.lit(as_of.isoformat(" ")).cast("timestamp"))
    return T.station_freshness(last, as_of, max_lag_hours)


def daily_bucket_stats(spark: SparkSession, root: str, theme: str = "piezo", parameter: str = "level",
                       as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    return T.daily_bucket_stats(measures(spark, root, as_of - dt.timedelta(days=365), as_of), theme, parameter, as_of)


def level_trends(spark: SparkSession, root: str, theme: str = "piezo", parameter: str = "level",
                 days: int = 30, as_of: dt.date = dt.date(2025, 1, 1), tolerance: float = 0.01) -> DataFrame:
    return T.level_trends(measures(spark, root, as_of - dt.timedelta(days=days), as_of), theme, parameter, days, as_of, tolerance)


def series_rollups(spark: SparkSession, root: str, landings_per_merge: int = 31, lake_root: str | None = None) -> DataFrame:
    """Stored daily, monthly and yearly statistics of every series, merged from the landings in their order."""
    t = _t(spark, root)
    feeds = [t[name] for name in MEASUREMENT_FEEDS]
    landings = sorted({r[0] for feed in feeds for r in feed.select("landed_day").distinct().collect()})
    rollups = RU.SeriesRollups(spark, lake_root or job_dir(spark, "rollups"))
    for k in range(0, len(landings), landings_per_merge):
        days = landings[k:k + landings_per_merge]
        rollups.merge(RU.landed_measures(*[feed.where(F.col("landed_day").between(F.lit(days[0]), F.lit(days[-1]))) for feed in feeds]))
    return rollups.table()


def seasonal_profile(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    return T.seasonal_profile(measures(spark, root), period)


def flag_outliers(spark: SparkSession, root: str, threshold: float = 3.0, lake_root: str | None = None) -> DataFrame:
    """The quality flag of every measure, stored as a table."""
    return _stored(T.flag_outliers(measures(spark, root), threshold), f"{lake_root or job_dir(spark, 'flags')}/quality_flags")


def data_gaps(spark: SparkSession, root: str, min_gap_hours: float = 48.0) -> DataFrame:
    return T.data_gaps(measures(spark, root), min_gap_hours)


def temporal_alignment(spark: SparkSession, root: str, left: str = "piezo",
                       right: str = "quality_groundwater") -> DataFrame:
    return T.temporal_alignment(measures(spark, root), left, right)


def approx_level_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return T.approx_level_quantiles(load_piezo_observations(spark, root))


# ---------------------------------------------------------------- units and code lists


def convert_units(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return M.convert_units(measures(spark, root), t.code_lists)


def enrich_measures(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return M.enrich_measures(measures(spark, root), t.code_lists)


# ---------------------------------------------------------------- reports


# ---------------------------------------------------------------- data quality and landing


def _feeds(spark: SparkSession, root: str, names=tuple(FEEDS)) -> dict[str, DataFrame]:
    t = _t(spark, root)
    return {n: t[n] for n in names}


def valid_station_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return DQ.valid_station_coordinates(_t(spark, root).stations)


def normalize_station_codes(spark: SparkSession, root: str) -> DataFrame:
    return DQ.normalize_station_codes(_feeds(spark, root, tuple(DQ.CODE_COLUMNS)))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return DQ.constraint_violations(_t(spark, root).stations)


def orphan_station_keys(spark: SparkSession, root: str) -> DataFrame:
    return DQ.orphan_station_keys(_t(spark, root).stations, _feeds(spark, root, DQ.ORPHAN_FEEDS))


def run_health(spark: SparkSession, root: str, target: float = 0.98) -> DataFrame:
    return DQ.run_health(_t(spark, root).fetch_log, target)


def missing_partitions(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 9, 1),
                       as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return DQ.missing_partitions(_feeds(spark, root), start, as_of)


def backfill_missing_days(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return DQ.backfill_missing_days(_t(spark, root).fetch_log, as_of)


def lookback_window(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return DQ.lookback_window(_feeds(spark, root), day)


# ---------------------------------------------------------------- spatial


def located(spark: SparkSession, root: str) -> DataFrame:
    return S.located_stations(_t(spark, root).stations)


def georef(spark: SparkSession, root: str) -> DataFrame:
    return GEO.georeference_stations(located(spark, root), _t(spark, root).areas)


def parse_layer_features(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The layer table of parsed features; features with unreadable geometry are also stored apart."""
    areas, lake = _t(spark, root).areas, lake_root or job_dir(spark, "layers")
    _stored(GEO.geometry_quarantine(areas), f"{lake}/quarantine")
    return _stored(GEO.parse_layer_features(areas), f"{lake}/layer_features", "layer")


def layer_areas(spark: SparkSession, root: str) -> DataFrame:
    return GEO.layer_areas(_t(spark, root).areas)


def georeference_stations(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Stations with the areas that they lie in, stored as a table."""
    return _stored(georef(spark, root), f"{lake_root or job_dir(spark, 'geo')}/located_stations")


def water_bodies_at_stations(spark: SparkSession, root: str) -> DataFrame:
    return GEO.water_bodies_at_stations(located(spark, root), _t(spark, root).areas)


def reverse_geocode_stations(spark: SparkSession, root: str) -> DataFrame:
    return GEO.reverse_geocode_stations(located(spark, root), _t(spark, root).areas)


def station_density(spark: SparkSession, root: str) -> DataFrame:
    return GEO.station_density(located(spark, root), _t(spark, root).areas)


def formations_near_stations(spark: SparkSession, root: str, radius_km: float = 5.0) -> DataFrame:
    return GEO.formations_near_stations(located(spark, root), _t(spark, root).areas, radius_km)


def piezometer_formation_proximity(spark: SparkSession, root: str, max_m: float = 1000.0) -> DataFrame:
    return GEO.piezometer_formation_proximity(located(spark, root), _t(spark, root).areas, max_m)


def stations_near_points(spark: SparkSession, root: str, radius_km: float = 10.0,
                         source_filter: str | None = None) -> DataFrame:
    return GEO.stations_near_points(located(spark, root), georef(spark, root), _t(spark, root).areas,
                                    radius_km, source_filter)


def station_clusters(spark: SparkSession, root: str, source: str = "piezo", radius_km: float = 5.0) -> DataFrame:
    return GEO.station_clusters(located(spark, root), source, radius_km)


def basin_stats(spark: SparkSession, root: str) -> DataFrame:
    return GEO.basin_stats(_t(spark, root).areas)


def dissolve_basins(spark: SparkSession, root: str, snapshot_root: str | None = None) -> DataFrame:
    """One true multipolygon per river basin district, stored as a snapshot."""
    return _stored(GEO.dissolve_basins(_t(spark, root).areas), f"{snapshot_root or job_dir(spark, 'basins')}/basin_polygons")


def formations_by_age(spark: SparkSession, root: str) -> DataFrame:
    return GEO.formations_by_age(_t(spark, root).areas)


def water_body_summary(spark: SparkSession, root: str) -> DataFrame:
    return GEO.water_body_summary(_t(spark, root).areas)


def body_formation_overlap(spark: SparkSession, root: str) -> DataFrame:
    return GEO.body_formation_overlap(_t(spark, root).areas)


def withdrawal_pressure_by_water_body(spark: SparkSession, root: str) -> DataFrame:
    return GEO.withdrawal_pressure_by_water_body(load_withdrawals(spark, root), _t(spark, root).areas)


def low_flow_watch(spark: SparkSession, root: str) -> DataFrame:
    return GEO.low_flow_watch(load_flow_surveys(spark, root), located(spark, root), _t(spark, root).areas)


# ---------------------------------------------------------------- graphs


def thesaurus_graph(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The code-list graph: stores its vertices and edges and returns the edges."""
    lists, lake = _t(spark, root).code_lists, lake_root or job_dir(spark, "thesaurus")
    _stored(GR.thesaurus_vertices(lists), f"{lake}/vertices")
    return _stored(GR.thesaurus_edges(lists), f"{lake}/edges")


def graph_counts(spark: SparkSession, root: str) -> DataFrame:
    cl = _t(spark, root).code_lists
    return GR.graph_counts(GR.thesaurus_vertices(cl), GR.thesaurus_edges(cl))


def graph_metrics(spark: SparkSession, root: str) -> DataFrame:
    cl = _t(spark, root).code_lists
    return GR.graph_metrics(GR.thesaurus_vertices(cl), GR.thesaurus_edges(cl))


def hierarchy_closure(spark: SparkSession, root: str, max_depth: int = 10) -> DataFrame:
    return GR.hierarchy_closure(_t(spark, root).code_lists, max_depth)


def sensor_graph(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The sensor graph: stores its vertices and edges and returns the edges."""
    t, lake = _t(spark, root), lake_root or job_dir(spark, "sensors")
    edges = GR.sensor_graph(located(spark, root), georef(spark, root), measures(spark, root), t.areas, t.code_lists)
    edges = _stored(edges, f"{lake}/edges")
    _stored(GR.edge_ends(edges), f"{lake}/vertices")
    return edges


def observation_graph(spark: SparkSession, root: str) -> DataFrame:
    return GR.observation_graph(measures(spark, root), located(spark, root), georef(spark, root))


# ---------------------------------------------------------------- station analytics


def spatial_correlation(spark: SparkSession, root: str, theme: str = "piezo", parameter: str = "level",
                        radius_km: float = 20.0, min_days: int = 3) -> DataFrame:
    return ST.spatial_correlation(measures(spark, root), located(spark, root), theme, parameter, radius_km, min_days)


def coverage_metrics(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 9, 1),
                     end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    from waterlens.operators.spatial_join import points_in_polygons

    t = _t(spark, root)
    loc = located(spark, root)
    hits = points_in_polygons(GEO.station_points(loc), GEO.communes(t.areas).select(
        "area_id", "geom", "min_x", "min_y", "max_x", "max_y")).select("source", F.col("area_id").alias("commune_id"))
    return ST.coverage_metrics(measures(spark, root), load_stations(spark, root), loc,
                               GEO.station_density(loc, t.areas), hits, start, end)


def basin_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return ST.basin_aggregates(measures(spark, root), convert_units(spark, root), located(spark, root),
                               georef(spark, root), _t(spark, root).areas)


def similar_stations(spark: SparkSession, root: str, station: str | None = None) -> DataFrame:
    return ST.similar_stations(load_quality_analyses(spark, root), georef(spark, root), station)


def station_summary(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    return ST.station_summary(measures(spark, root), located(spark, root), georef(spark, root),
                              similar_stations(spark, root), as_of)


def station_profiles(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1), days: int = 30,
                     radius_km: float = 10.0) -> DataFrame:
    return ST.station_profiles(measures(spark, root), located(spark, root), as_of, days, radius_km)


def level_forecast(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1),
                   horizon_weeks: int = 4) -> DataFrame:
    return ST.level_forecast(measures(spark, root), located(spark, root), as_of, horizon_weeks)


# ---------------------------------------------------------------- lake jobs


def compact_silver(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1),
                   silver_root: str | None = None) -> DataFrame:
    """Write the groundwater silver table by day, then regroup days older than a week by station."""
    from waterlens.plans import lake as L
    from waterlens.session import job_dir

    path = silver_root or f"{job_dir(spark, 'compact')}/level"
    L.write_timeseries(load_piezo_observations(spark, root), path)
    out = L.compact(spark, path, as_of)
    return out.select("station_id", "timestamp", "day", "water_level", "measurement_method", "quality_code",
                      "landed_day")


# Retention: bronze keeps 24 months by landing day, silver 120 months by event day.
BRONZE_KEEP_MONTHS = 24
SILVER_KEEP_MONTHS = 120


def apply_retention(spark: SparkSession, root: str, as_of: dt.date = dt.date(2034, 11, 1),
                    out_root: str | None = None) -> DataFrame:
    """Manifest of the bronze and silver partitions that expire before ``as_of``, stored before it is returned.

    With ``out_root``, each table's new version without them is written there too.
    """
    from waterlens.plans import lake as L

    tables = {n: (df, "landed_day", BRONZE_KEEP_MONTHS) for n, df in _feeds(spark, root).items()}
    tables.update({
        "load_piezo_observations": (load_piezo_observations(spark, root), "day", SILVER_KEEP_MONTHS),
        "load_hydro_observations": (load_hydro_observations(spark, root), "day", SILVER_KEEP_MONTHS),
        "load_temperature_observations": (load_temperature_observations(spark, root), "day", SILVER_KEEP_MONTHS),
        "load_quality_analyses": (load_quality_analyses(spark, root), "day", SILVER_KEEP_MONTHS),
        "load_flow_surveys": (load_flow_surveys(spark, root), "obs_date", SILVER_KEEP_MONTHS),
        "load_bio_indices": (load_bio_indices(spark, root), "operation_date", SILVER_KEEP_MONTHS),
        "load_withdrawals": (load_withdrawals(spark, root), "period_start", SILVER_KEEP_MONTHS),
    })
    return _stored(L.apply_retention(tables, as_of, out_root), f"{out_root or job_dir(spark, 'retention')}/manifest")


def materialize_geo_views(spark: SparkSession, root: str, snapshot_root: str | None = None) -> DataFrame:
    """Snapshot basin_stats, formations_by_age and station_density and register them for SQL."""
    from waterlens.plans import lake as L
    from waterlens.session import job_dir

    snap = snapshot_root or job_dir(spark, "geo-views")
    return L.materialize(spark, {"basin_stats": basin_stats(spark, root),
                                 "formations_by_age": formations_by_age(spark, root),
                                 "station_density": station_density(spark, root)}, snap)


def register_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Register silver tables, summary views and spatial functions for SQL sessions."""
    from waterlens.plans import lake as L

    s = silver_by_source(spark, root)
    views = {
        "stations": load_stations(spark, root), "located_stations": located(spark, root),
        "piezo_observations": s["piezo"], "hydro_observations": s["hydro"],
        "temperature_observations": s["temperature"], "quality_analyses": s["quality_surface"],
        "flow_surveys": load_flow_surveys(spark, root), "bio_indices": load_bio_indices(spark, root),
        "withdrawals": load_withdrawals(spark, root),
        "measures": measures(spark, root), "daily_summary": daily_summary(spark, root),
        "stations_last_observation": stations_last_observation(spark, root),
        "water_body_polygons": GEO.polygons(_t(spark, root).areas, "water_body"),
        "formation_polygons": GEO.polygons(_t(spark, root).areas, "formation"),
        "commune_polygons": GEO.communes(_t(spark, root).areas),
    }
    return L.register_sql(spark, views)


# ---------------------------------------------------------------- stored tables


def _stored(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Write a table, by partition value if one is named, and read it back in its own columns."""
    if partition:
        write_partitions(df.withColumn("part", F.col(partition)), path, ["part"])
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def silver_from_raw_pages(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Measures of all stored API bodies, by day; unusable bodies and records are stored apart."""
    load = PG.load_pages(_t(spark, root).api_pages)
    lake = lake_root or job_dir(spark, "pages")
    _stored(load.rejected_pages, f"{lake}/quarantine/pages")
    _stored(load.rejected_records, f"{lake}/quarantine/records")
    write_partitions(load.measures.withColumn("day", F.to_date("ts")), f"{lake}/measures", ["day"])
    return spark.read.parquet(f"{lake}/measures").select(*M.MEASURE_COLUMNS)


def merge_partial_records(spark: SparkSession, root: str, landings_per_merge: int | None = None, lake_root: str | None = None) -> DataFrame:
    """Measurements of all stored API bodies, merged so that each record changes only the fields it carries.

    Unusable bodies and records are stored apart. By default all landings merge at once; merging them in parts gives the
    same table.
    """
    pages, lake = _t(spark, root).api_pages, lake_root or job_dir(spark, "partial")
    landings = sorted(r[0] for r in pages.select("landed_day").distinct().collect())
    columns = list(PG.PARTIAL_COLUMNS)
    step = landings_per_merge or max(1, len(landings))
    for k in range(0, len(landings), step):
        part = pages.where(F.col("landed_day").between(F.lit(landings[k]), F.lit(landings[min(k + step, len(landings)) - 1])))
        U.upsert(PG.partial_records(part).updates, f"{lake}/measurements", PG.PARTIAL_KEY, "arrived", columns, "month")
    records = PG.partial_records(pages)
    _stored(records.rejected_pages, f"{lake}/quarantine/pages")
    _stored(records.rejected_records, f"{lake}/quarantine/records")
    settings = U.apply_updates(records.updates, PG.PARTIAL_KEY, "arrived", columns)
    if landings:
        settings = spark.read.schema(settings.schema).parquet(f"{lake}/measurements")
    return U.current_rows(settings, PG.PARTIAL_KEY[:4], columns).select(
        *PG.PARTIAL_KEY[:4], *columns, F.col("first_update.landed_day").alias("first_landed"), F.col("last_update.landed_day").alias("last_landed"))


def station_history(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Every version of each station's record, stored as one table."""
    return _stored(REG.station_history(_t(spark, root).stations),
                   f"{lake_root or job_dir(spark, 'registry')}/station_history")


def complete_station_positions(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Station positions, completed from the national projection and stored."""
    t = _t(spark, root)
    return _stored(REG.complete_positions(t.stations, t.station_positions),
                   f"{lake_root or job_dir(spark, 'registry')}/station_positions")


def silver_merge_report(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Store all eight silver tables and report what each landing inserted, updated and left unchanged.

    Observation tables are stored by month of their day, the stations as one table.
    """
    t, lake = _t(spark, root), lake_root or job_dir(spark, "merge")
    landings, key = MG.station_table_landings(t.stations)
    report = MG.merge_report("load_stations", landings, key)
    _stored(S.load_stations(t.stations), f"{lake}/silver/load_stations")
    loads = {"flow_surveys": S.load_flow_surveys}
    for name, job in MG.LOAD_JOBS.items():
        table = S.SILVER_TABLES[name]
        landings, key = MG.table_landings(name, t[table.feed])
        report = report.unionByName(MG.merge_report(job, landings, key))
        load = loads.get(name, table.load)(t[table.feed])
        write_partitions(load.silver.withColumn("month", F.trunc(table.day, "month")), f"{lake}/silver/{job}", ["month"])
        _stored(load.quarantine, f"{lake}/quarantine/{job}")
    return _stored(report, f"{lake}/merge_report")


def knowledge_graph_export(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Write the property graph's node and relation tables; returns the nodes."""
    t, lake = _t(spark, root), lake_root or job_dir(spark, "graph")
    m, loc = measures(spark, root), located(spark, root)
    write_partitions(GR.knowledge_relations(thesaurus_graph(spark, root), sensor_graph(spark, root), loc, m),
                     f"{lake}/relations", ["type"])
    write_partitions(GR.knowledge_nodes(t.code_lists, loc, m, t.areas), f"{lake}/nodes", ["label"])
    return spark.read.parquet(f"{lake}/nodes").select("id", "label", "name")


def fill_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor series by day, days without readings interpolated."""
    t = _t(spark, root)
    return T.fill_daily_series(M.canonical_measures(t.level_records, t.flow_records, t.temp_records, None))


def station_summary_by_source(spark: SparkSession, root: str, source: str | None = None, main: dict | None = None,
                              as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Station summaries by the main parameters of each source."""
    return ST.station_summary_by_source(measures(spark, root), station_summary(spark, root, as_of), source, main, as_of)
