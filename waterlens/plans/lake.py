"""Lake maintenance: day-partitioned writes, compaction, retention, snapshots and SQL registration.

Nothing here deletes data in place: retention and compaction write a new
version of a table into a folder the job creates, and the caller switches to
it, so a reader sees the old or the new version, never a mix.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterlens.functions import geometry as G
from waterlens.operators.storage import is_complete, write_partitions


def write_timeseries(df: DataFrame, path: str, partition: str = "day", sort_by=("station_id", "timestamp")) -> None:
    """Write a table partitioned by day, replacing only the partitions present in ``df``.

    Rows of one day are grouped by station (and time) inside each file, so
    Parquet min/max statistics prune station and time predicates.
    """
    write_partitions(df, path, [partition], sort_by)


def compact(spark: SparkSession, path: str, as_of: dt.date, group_by=("station_id",), order_by=("timestamp",),
            partition: str = "day", staging: str | None = None, older_than_days: int = 7) -> DataFrame:
    """Rewrite partitions more than ``older_than_days`` before ``as_of`` grouped by station.

    Rows are unchanged and newer partitions are untouched. So are days whose files are still those that an earlier
    compaction left, which a ledger beside the partitions tells. The others go through a staging copy first, so the
    rewrite never reads the files it replaces.
    """
    old = F.col(partition) < F.lit(as_of - dt.timedelta(days=older_than_days))
    table = spark.read.parquet(path)
    ledger, changed = f"{path.rstrip('/')}/_compacted", _file_states(table.where(old), partition)
    if is_complete(spark, ledger):
        changed = changed.join(spark.read.parquet(ledger), [partition, "state"], "left_anti")
    days = [row[0] for row in changed.select(partition).collect()]
    if not days:
        return table
    stage = staging or f"{path.rstrip('/')}_compact_{uuid.uuid4().hex[:8]}"
    table.where(F.col(partition).isin(days)).write.mode("overwrite").parquet(stage)
    write_partitions(spark.read.parquet(stage), path, [partition], [*group_by, *order_by])
    table = spark.read.parquet(path)
    _file_states(table.where(F.col(partition).isin(days)), partition).coalesce(1).write.mode("append").parquet(ledger)
    return table


def _file_states(table: DataFrame, partition: str) -> DataFrame:
    """For each partition value a number that changes with its files: (partition, state). Reads no column."""
    files = table.select(partition, "_metadata.file_path", "_metadata.file_modification_time").distinct()
    return files.groupBy(partition).agg(F.bit_xor(F.xxhash64("file_path", "file_modification_time")).alias("state"))


def expired_partitions(df: DataFrame, table_name: str, partition: str, as_of: dt.date, keep_months: int) -> DataFrame:
    """Manifest (table_name, day, rows) of partitions older than ``add_months(as_of, -keep_months)``."""
    cut = F.add_months(F.lit(as_of), -keep_months)
    return (df.filter(F.col(partition) < cut).groupBy(F.col(partition).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table_name).alias("table_name"), "day", "rows"))


def retained(df: DataFrame, partition: str, as_of: dt.date, keep_months: int) -> DataFrame:
    """The partitions that stay: the cut-off day itself and everything after it."""
    return df.filter(F.col(partition) >= F.add_months(F.lit(as_of), -keep_months))


def apply_retention(tables: dict[str, tuple[DataFrame, str, int]], as_of: dt.date,
                    out_root: str | None = None) -> DataFrame:
    """Expire old partitions of each table and return the manifest of what was removed.

    ``tables`` maps a table name to (frame, partition column, months kept).
    With ``out_root``, the retained version of each table is written under it.
    """
    manifest = None
    for name, (df, part, keep) in tables.items():
        m = expired_partitions(df, name, part, as_of, keep)
        manifest = m if manifest is None else manifest.unionByName(m)
        if out_root:
            (retained(df, part, as_of, keep).write.mode("overwrite").partitionBy(part)
             .parquet(f"{out_root}/{name}"))
    return manifest


def materialize(spark: SparkSession, views: dict[str, DataFrame], root: str) -> DataFrame:
    """Store each view's result as a new snapshot folder and point its SQL view at it.

    The view is re-pointed only after the snapshot is complete, so readers see
    the old or the new snapshot whole. Returns (view_name, rows).
    """
    rows = None
    for name, df in views.items():
        path = f"{root}/{name}/snapshot={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        snap = spark.read.parquet(path)
        snap.createOrReplaceTempView(name)
        r = snap.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        rows = r if rows is None else rows.unionByName(r)
    return rows


# SQL functions over the registered views (distances in km on a sphere of radius 6371.0088 km).
STATIONS_IN_AREA_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION stations_in_area(lat DOUBLE, lon DOUBLE, radius_km DOUBLE, source_filter STRING)
RETURNS TABLE (source STRING, station_id STRING, station_name STRING, distance_km DOUBLE)
RETURN SELECT source, station_id, station_name, distance_km FROM (
  SELECT source, station_id, station_name,
         2 * 6371.0088 * asin(least(1D, sqrt(pow(sin(radians(latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))) AS distance_km
  FROM located_stations
  WHERE source_filter IS NULL OR source = source_filter)
WHERE distance_km <= radius_km
"""

WATER_BODIES_AT_POINT_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION water_bodies_at_point(lat DOUBLE, lon DOUBLE)
RETURNS TABLE (area_id STRING, name STRING, type_masse_eau STRING, bassin_district STRING, superficie_km2 DOUBLE)
RETURN SELECT area_id, name, type_masse_eau, bassin_district, superficie_km2
FROM water_body_polygons
WHERE lon BETWEEN min_x AND max_x AND lat BETWEEN min_y AND max_y AND {G.contains_sql("geom", "lon", "lat")}
"""

# Scalar function over the geom column of any two polygon views.
_GEOM = "ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>"
SHARED_AREA_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION shared_area_km2(a {_GEOM}, b {_GEOM})
RETURNS DOUBLE
RETURN {G.shared_area_km2_sql("a", "b")}
"""

#: SQL functions: their kind, the view that each reads, if any, and their definition.
SQL_FUNCTIONS = {
    "stations_in_area": ("table_function", "located_stations", STATIONS_IN_AREA_SQL),
    "water_bodies_at_point": ("table_function", "water_body_polygons", WATER_BODIES_AT_POINT_SQL),
    "shared_area_km2": ("scalar_function", None, SHARED_AREA_SQL),
}


def register_sql(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """Register the views and the spatial functions over them for SQL sessions; list what was registered."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    registered = [(name, "view") for name in views]
    for name, (kind, view, sql) in SQL_FUNCTIONS.items():
        if view is None or view in views:
            spark.sql(sql)
            registered.append((name, kind))
    return spark.createDataFrame(registered, "name string, kind string")
