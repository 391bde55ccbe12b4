"""The station registry over time: versions of each record, and positions completed from the national projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterlens.functions import geometry as G
from waterlens.functions.codes import normalize_code, valid_coordinates
from waterlens.operators.dedup import keep_first
from waterlens.plans.geo import reproject_lambert93
from waterlens.plans.silver import load_stations, station_preference

# Fields whose change opens a new version of a station.
VERSIONED = ["station_name", "longitude", "latitude", "altitude", "water_course", "aquifer_name", "manager", "depth_m"]


def station_landings(stations: DataFrame) -> DataFrame:
    """The record of each station that every single landing would choose."""
    keyed = stations.withColumn("station_id", normalize_code("station_code")).filter(F.col("station_id").isNotNull())
    return keep_first(keyed, ["source", "station_id", "landed_day"], station_preference())


def station_history(stations: DataFrame) -> DataFrame:
    """One row per version of a station's record, with validity dates and the fields that changed.

    A station has at most one record per landing day, so its window stays small
    however often the record was delivered.
    """
    order = Window.partitionBy("source", "station_id").orderBy("landed_day")
    before = F.lag(F.struct(*VERSIONED)).over(order)
    compared = station_landings(stations).withColumn("__before", before)
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"__before.{c}")), F.lit(c)) for c in sorted(VERSIONED)]))
    opened = compared.withColumn("changed", F.when(F.col("__before").isNull(), F.array().cast("array<string>"))
                                 .otherwise(differing)).filter(F.col("__before").isNull() | (F.size("changed") > 0))
    return opened.select(
        "source", "station_id", F.row_number().over(order).alias("version"), *VERSIONED,
        F.col("landed_day").alias("valid_from"), F.lead("landed_day").over(order).alias("valid_to"), "changed")


def projected_positions(positions: DataFrame) -> DataFrame:
    """Latest usable Lambert-93 position of each station, in degrees (lon, lat)."""
    keyed = positions.withColumn("station_id", normalize_code("station_code")).filter(
        F.col("station_id").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
        & ~((F.col("x") == 0) & (F.col("y") == 0)))
    usable = reproject_lambert93(keyed).filter(valid_coordinates("lon", "lat"))
    return keep_first(usable, ["source", "station_id"], [F.col("landed_day").desc(), F.col("x").asc(), F.col("y").asc()]
                      ).select("source", "station_id", "lon", "lat")


def complete_positions(stations: DataFrame, positions: DataFrame) -> DataFrame:
    """Every station with its delivered position, else the projected one; the offset where both exist.

    A station with valid coordinates never moves.
    """
    j = load_stations(stations).join(projected_positions(positions), ["source", "station_id"], "left")
    own, other = F.col("valid_coordinates"), F.col("lon").isNotNull()
    return j.select(
        "source", "station_id",
        *[F.when(own, F.col(c)).otherwise(F.col(p)).alias(c) for c, p in (("longitude", "lon"), ("latitude", "lat"))],
        F.when(own, "delivered").when(other, "projected").otherwise("none").alias("origin"),
        F.when(own & other, 1000 * G.haversine_km("longitude", "latitude", "lon", "lat")).alias("offset_m"))
