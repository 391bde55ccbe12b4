"""Station-centred analytics that combine measures, locations and polygon layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterlens.functions.codes import valid_coordinates
from waterlens.operators.dedup import keep_first
from waterlens.operators.spatial_join import HALF_WAY_ROUND_KM, point_pairs_within
from waterlens.plans.geo import station_pairs
from waterlens.plans.timeseries import correlation, linear_trend

STATION_THEMES = ("piezo", "hydro", "temperature", "quality_surface", "quality_groundwater")
# Main parameter of each source for last value and short-term trend.
MAIN_PARAMETER = {"piezo": "level", "hydro": "flow", "temperature": "temperature",
                  "quality_surface": "7340", "quality_groundwater": "7340"}


def station_measures(measures: DataFrame, located: DataFrame) -> DataFrame:
    """Measures of located stations whose theme is the station's own source."""
    st = located.select(F.col("source").alias("theme"), F.col("station_id").alias("station_code"))
    return measures.join(st, ["theme", "station_code"], "left_semi")


def varies(bounds: str) -> Column:
    """Whether values between ``bounds`` (low, high) differ by more than the last digits that a mean may lose."""
    low, high = F.col(f"{bounds}.low"), F.col(f"{bounds}.high")
    return high - low > 1e-9 * F.greatest(F.abs(low), F.abs(high))


def spatial_correlation(measures: DataFrame, located: DataFrame, theme: str = "piezo", parameter: str = "level",
                        radius_km: float = 20.0, min_days: int = 3) -> DataFrame:
    """Pearson correlation of daily means for station pairs of one kind within the radius."""
    daily = (measures.filter((F.col("theme") == theme) & (F.col("parameter") == parameter))
             .join(located.filter(F.col("source") == theme).select(F.col("station_id").alias("station_code")),
                   "station_code", "left_semi")
             .groupBy("station_code", F.to_date("ts").alias("d")).agg(F.avg("value").alias("v")))
    pairs = (station_pairs(located, radius_km, F.col("source_a") == theme, F.col("source_b") == theme)
             .filter(F.col("station_a") < F.col("station_b"))
             .select("station_a", "station_b", "distance_km"))
    a = daily.select(F.col("station_code").alias("station_a"), "d", F.col("v").alias("va"))
    b = daily.select(F.col("station_code").alias("station_b"), "d", F.col("v").alias("vb"))
    j = pairs.join(a, "station_a").join(b, ["station_b", "d"])
    g = j.groupBy("station_a", "station_b", "distance_km").agg(
        F.count(F.lit(1)).alias("shared_days"), correlation("va", "vb").alias("__c"),
        *[F.struct(F.min(v).alias("low"), F.max(v).alias("high")).alias(f"__{v}") for v in ("va", "vb")])
    corr = F.when(varies("__va") & varies("__vb") & ~F.isnan("__c"), F.col("__c"))
    return (g.filter(F.col("shared_days") >= min_days)
            .select("station_a", "station_b", "distance_km", (F.floor(F.col("distance_km") / 5) * 5)
                    .cast("double").alias("band_km"), "shared_days", corr.alias("correlation")))


def coverage_metrics(measures: DataFrame, stations: DataFrame, located: DataFrame, density: DataFrame,
                     communes_hit: DataFrame, start: dt.date = dt.date(2024, 9, 1),
                     end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per station source: stations, reporting, station-days observed, complete rows, commune share."""
    n_days = (end - start).days + 1
    st = stations.select(F.col("source").alias("theme"), F.col("station_id").alias("station_code"))
    m = (measures.filter(F.to_date("ts").between(F.lit(start), F.lit(end)))
         .join(st, ["theme", "station_code"], "left_semi"))
    per = m.groupBy(F.col("theme").alias("source")).agg(
        F.countDistinct("station_code").alias("reporting"),
        F.countDistinct("station_code", F.to_date("ts")).alias("station_days"),
        F.count(F.lit(1)).alias("__rows"), F.count_if(F.col("quality").isNotNull()).alias("__complete"))
    n_communes = density.agg(F.count(F.lit(1)).alias("__nc")).withColumn("__k", F.lit(1))
    hit = communes_hit.groupBy("source").agg(F.countDistinct("commune_id").alias("__hit"))
    base = stations.groupBy("source").agg(F.count(F.lit(1)).alias("stations")).withColumn("__k", F.lit(1))
    j = (base.join(per, "source", "left").join(hit, "source", "left")
         .join(F.broadcast(n_communes), "__k"))
    return j.select(
        "source", "stations", F.coalesce("reporting", F.lit(0)).cast("bigint").alias("reporting"),
        F.coalesce("station_days", F.lit(0)).cast("bigint").alias("station_days"),
        (F.coalesce("station_days", F.lit(0)) / (F.col("stations") * F.lit(n_days))).alias("station_day_share"),
        F.when(F.col("__rows") > 0, F.col("__complete") / F.col("__rows")).alias("complete_share"),
        F.when(F.col("__nc") > 0, F.coalesce("__hit", F.lit(0)) / F.col("__nc")).alias("commune_share"))


def basin_aggregates(measures: DataFrame, converted: DataFrame, located: DataFrame, georef: DataFrame,
                     areas: DataFrame) -> DataFrame:
    """Count, mean, min and max per river basin district, theme, parameter and UTC day."""
    basin = (georef.filter(F.col("water_body_id").isNotNull())
             .join(areas.filter(F.col("layer") == "water_body").select(
                 F.col("area_id").alias("water_body_id"), "bassin_district"), "water_body_id")
             .filter(F.col("bassin_district").isNotNull())
             .select(F.col("source").alias("theme"), F.col("station_id").alias("station_code"), "bassin_district"))
    plain = measures.filter(~F.col("theme").isin("quality_surface", "quality_groundwater")).select(
        "theme", "station_code", "parameter", "ts", "value")
    conv = converted.filter(F.col("status") != "unknown").select(
        "theme", "station_code", "parameter", "ts", F.col("converted_value").alias("value"))
    vals = plain.unionByName(conv).join(basin, ["theme", "station_code"])
    return vals.groupBy("bassin_district", "theme", "parameter", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def similar_stations(analyses: DataFrame, georef: DataFrame, station: str | None = None) -> DataFrame:
    """Groundwater quality stations in the same aquifer sharing parameters and methods."""
    st = (georef.filter((F.col("source") == "quality_groundwater") & F.col("water_body_id").isNotNull())
          .select("station_id", "water_body_id"))
    rows = analyses.filter(F.col("source") == "quality_groundwater").join(st, "station_id")
    props = rows.select("station_id", "water_body_id", F.col("parameter_code").alias("item")).distinct()
    meths = (rows.filter(F.col("method_code").isNotNull())
             .select("station_id", "water_body_id", F.col("method_code").alias("item")).distinct())

    def shared(items, out):
        a = items.select(F.col("station_id").alias("station_a"), "water_body_id", "item")
        if station is not None:
            a = a.filter(F.col("station_a") == station)
        b = items.select(F.col("station_id").alias("station_b"), "water_body_id", "item")
        return (a.join(b, ["water_body_id", "item"]).filter(F.col("station_a") != F.col("station_b"))
                .groupBy("station_a", "station_b", "water_body_id")
                .agg(F.sort_array(F.collect_list("item")).alias(out)))

    j = shared(props, "shared_properties").join(shared(meths, "shared_methods"),
                                                 ["station_a", "station_b", "water_body_id"])
    return (j.select("station_a", "station_b", "water_body_id", "shared_properties", "shared_methods")
            .orderBy(F.size("shared_properties").desc(), "station_a", "station_b"))


def _main_parameter(theme_col) -> F.Column:
    m = F.create_map(*[x for k, v in MAIN_PARAMETER.items() for x in (F.lit(k), F.lit(v))])
    return m[theme_col]


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("theme", "source").withColumnRenamed("station_code", "station_id")


def station_summary(measures: DataFrame, located: DataFrame, georef: DataFrame, similar: DataFrame,
                    as_of: dt.date = dt.date(2025, 1, 1), radius_km: float = 10.0) -> DataFrame:
    """One line per located station: last value, 7-day trend, aquifer, neighbours, properties, similar."""
    week = F.col("ts") >= F.lit(as_of - dt.timedelta(days=7)).cast("timestamp")
    x = (F.unix_micros("ts") - F.unix_micros(F.lit(as_of).cast("timestamp"))) / 8.64e10
    # First by parameter, in plain numbers only: such aggregates are hashed, while sets and structs would sort every measure.
    series = measures.filter(F.col("ts") < F.lit(as_of).cast("timestamp")).groupBy("theme", "station_code", "parameter").agg(
        F.max("ts").alias("last_ts"), F.max_by("value", "ts").alias("last_value"),
        F.regr_slope(F.when(week, F.col("value")), F.when(week, x)).alias("__slope"),
        (F.min(F.when(week, F.col("ts"))) < F.max(F.when(week, F.col("ts")))).alias("__two"))
    main = F.col("parameter") == _main_parameter(F.col("theme"))
    per_station = _keyed(station_measures(series, located).groupBy("theme", "station_code").agg(
        F.max(F.when(main, F.col("last_ts"))).alias("last_ts"), F.max(F.when(main, F.col("last_value"))).alias("last_value"),
        F.max(F.when(main & F.col("__two"), F.col("__slope"))).alias("trend_7d"), F.count("parameter").alias("properties")))
    nb = (station_pairs(located, radius_km).groupBy("source_a", "station_a").agg(F.count(F.lit(1)).alias("neighbours"))
          .select(F.col("source_a").alias("source"), F.col("station_a").alias("station_id"), "neighbours"))
    sim = (similar.groupBy("station_a").agg(F.count(F.lit(1)).alias("similar"))
           .select(F.lit("quality_groundwater").alias("source"), F.col("station_a").alias("station_id"), "similar"))
    base = located.select("source", "station_id").join(georef.select("source", "station_id", "water_body_id"),
                                                         ["source", "station_id"], "left")
    j = (base.join(per_station, ["source", "station_id"], "left").join(nb, ["source", "station_id"], "left")
         .join(sim, ["source", "station_id"], "left"))
    return j.select("source", "station_id", "last_ts", "last_value", "trend_7d", F.col("water_body_id").alias("aquifer_id"),
                    F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"), "properties",
                    F.coalesce("similar", F.lit(0)).cast("bigint").alias("similar"))


def station_profiles(measures: DataFrame, located: DataFrame, as_of: dt.date = dt.date(2025, 1, 1),
                     days: int = 30, radius_km: float = 10.0) -> DataFrame:
    """One nested record per located station: metadata, recent measures, neighbours, properties."""
    m = station_measures(measures, located)
    lo, hi = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp"), F.lit(as_of).cast("timestamp")
    recent = (m.filter((F.col("ts") >= lo) & (F.col("ts") < hi))
              .groupBy(F.col("theme").alias("source"), F.col("station_code").alias("station_id"))
              .agg(F.sort_array(F.collect_list(F.struct("ts", "parameter", "value"))).alias("recent")))
    props = (m.groupBy(F.col("theme").alias("source"), F.col("station_code").alias("station_id"))
             .agg(F.sort_array(F.collect_set("parameter")).alias("properties")))
    nb = (station_pairs(located, radius_km)
          .groupBy(F.col("source_a").alias("source"), F.col("station_a").alias("station_id"))
          .agg(F.sort_array(F.collect_list(F.struct(
              "distance_km", F.col("source_b").alias("source"), F.col("station_b").alias("station_id")))).alias("__n")))
    nb = nb.select("source", "station_id", F.transform("__n", lambda x: F.struct(
        x["source"].alias("source"), x["station_id"].alias("station_id"),
        x["distance_km"].alias("distance_km"))).alias("neighbours"))
    empty_r = F.array().cast("array<struct<ts:timestamp,parameter:string,value:double>>")
    empty_n = F.array().cast("array<struct<source:string,station_id:string,distance_km:double>>")
    return (located.select("source", "station_id", "station_name", "latitude", "longitude")
            .join(recent, ["source", "station_id"], "left").join(nb, ["source", "station_id"], "left")
            .join(props, ["source", "station_id"], "left")
            .select("source", "station_id", "station_name", "latitude", "longitude",
                    F.coalesce("recent", empty_r).alias("recent"), F.coalesce("neighbours", empty_n).alias("neighbours"),
                    F.coalesce("properties", F.array().cast("array<string>")).alias("properties")))


def groundwater_body_status(located: DataFrame, georef: DataFrame, trends: DataFrame,
                            exceedances: DataFrame) -> DataFrame:
    """Per water body holding piezometers or quality points: level trends and exceedances."""
    g = georef.filter(F.col("source").isin("piezo", "quality_groundwater") & F.col("water_body_id").isNotNull())
    t = trends.select(F.col("station_code").alias("station_id"), "trend").withColumn("source", F.lit("piezo"))
    ex = (exceedances.filter(F.col("theme") == "quality_groundwater")
          .groupBy(F.col("station_code").alias("station_id"))
          .agg(F.count(F.lit(1)).alias("__ex")).withColumn("source", F.lit("quality_groundwater")))
    j = g.join(t, ["source", "station_id"], "left").join(ex, ["source", "station_id"], "left")
    piezo = F.col("source") == "piezo"
    trend = F.coalesce(F.col("trend"), F.lit("insufficient"))
    qual = F.col("source") == "quality_groundwater"
    return j.groupBy(F.col("water_body_id").alias("area_id")).agg(
        F.count_if(piezo).alias("piezometers"),
        *[F.count_if(piezo & (trend == k)).alias(k) for k in ("rising", "falling", "stable", "insufficient")],
        F.count_if(qual).alias("quality_stations"),
        F.coalesce(F.sum(F.when(qual, F.col("__ex"))), F.lit(0)).cast("bigint").alias("exceedances"),
        F.count_if(qual & F.col("__ex").isNotNull()).alias("exceeding_stations"))


def level_forecast(measures: DataFrame, located: DataFrame, as_of: dt.date = dt.date(2025, 1, 1),
                   horizon_weeks: int = 4, history_days: int = 90, radius_km: float = 20.0) -> DataFrame:
    """Weekly water-level forecasts per piezometer: own trend blended with its neighbours'.

    Each piezometer's daily means over ``history_days`` give a least-squares
    line; the neighbours within ``radius_km`` give a mean slope. The forecast
    for week k is the last daily mean plus 7k days of the slope, where the slope
    is the station's own slope weighted by its fit (r2) and the neighbours' mean
    slope for the rest. Held-out accuracy is checked in the tests.
    """
    lo = F.lit(as_of - dt.timedelta(days=history_days)).cast("timestamp")
    rows = (measures.filter((F.col("theme") == "piezo") & (F.col("parameter") == "level")
                            & (F.col("ts") >= lo) & (F.col("ts") < F.lit(as_of).cast("timestamp")))
            .join(located.filter(F.col("source") == "piezo").select(F.col("station_id").alias("station_code")),
                  "station_code", "left_semi"))
    daily = (rows.groupBy("station_code", F.to_date("ts").alias("d")).agg(F.avg("value").alias("value"))
             .withColumn("ts", F.col("d").cast("timestamp")))
    fit = linear_trend(daily, ["station_code"], as_of)
    last = daily.groupBy("station_code").agg(F.max_by("value", "d").alias("last_value"),
                                             F.max("d").alias("last_day"))
    pairs = station_pairs(located, radius_km, F.col("source_a") == "piezo", F.col("source_b") == "piezo")
    nb = (pairs.join(fit.select(F.col("station_code").alias("station_b"), F.col("slope_per_day").alias("__s")),
                     "station_b").filter(F.col("__s").isNotNull())
          .groupBy(F.col("station_a").alias("station_code")).agg(F.avg("__s").alias("neighbour_slope")))
    j = fit.join(last, "station_code").join(nb, "station_code", "left")
    w = F.coalesce(F.col("r2"), F.lit(0.0))
    own = F.coalesce(F.col("slope_per_day"), F.lit(0.0))
    slope = F.when(F.col("neighbour_slope").isNull(), own).otherwise(w * own + (1 - w) * F.col("neighbour_slope"))
    weeks = F.sequence(F.lit(1), F.lit(horizon_weeks))
    out = j.select("station_code", "last_day", "last_value", slope.alias("slope_per_day"),
                   F.explode(weeks).alias("week"))
    target = F.date_add(F.lit(as_of), F.col("week") * 7 - 1)
    return out.select(F.col("station_code").alias("station_id"), "week", target.alias("target_day"),
                      (F.col("last_value") + F.col("slope_per_day") * F.datediff(target, F.col("last_day")))
                      .alias("forecast_level"), "slope_per_day")


# Main parameters of each source for the summary by source.
MAIN_PARAMETERS = {"piezo": ("level",), "hydro": ("flow", "height"), "temperature": ("temperature",),
                   "quality_surface": ("7340", "7107", "7369"), "quality_groundwater": ("7340", "7107", "7369")}


def station_summary_by_source(measures: DataFrame, summary: DataFrame, source: str | None = None,
                              main: dict | None = None, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """One row per located station and main parameter of its source, next to the station's own summary.

    ``summary`` is the result of ``station_summary`` for the same day; ``source``
    limits the rows, not what the stations are compared with.
    """
    listed = [(s, p) for s, params in (main or MAIN_PARAMETERS).items() for p in dict.fromkeys(params)
              if source in (None, s)]
    # sent to all tasks: joined by a shuffle, all measures of a source would meet in one task
    wanted = F.broadcast(measures.sparkSession.createDataFrame(listed, "source string, parameter string"))
    end = F.lit(as_of).cast("timestamp")
    x = (F.unix_micros("ts") - F.unix_micros(end)) / 8.64e10
    series = ["source", "station_id", "parameter"]
    found = _keyed(measures.filter(F.col("ts") < end)).join(wanted, ["source", "parameter"], "left_semi")
    # plain numbers by unit first: such aggregates are hashed, while structs would sort every measure
    by_unit = found.groupBy(*series, "unit").agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))
    trend = found.filter(F.col("ts") >= F.lit(as_of - dt.timedelta(days=7)).cast("timestamp")).groupBy(*series).agg(
        F.when(F.min("ts") < F.max("ts"), F.regr_slope("value", x)).alias("trend_7d"))
    per_series = by_unit.groupBy(*series).agg(
        F.sum("n").alias("measures"), F.max_by(F.struct("ts", "value", "unit"), "ts").alias("last")).join(trend, series, "left")
    rows = summary.drop("last_ts", "last_value", "trend_7d").join(wanted, "source")
    return rows.join(per_series, series, "left").select(
        "source", "station_id", "parameter", F.coalesce("measures", F.lit(0)).cast("bigint").alias("measures"),
        F.col("last.ts").alias("last_ts"), F.col("last.value").alias("last_value"), F.col("last.unit").alias("unit"),
        "trend_7d", "aquifer_id", "neighbours", "properties", "similar")


def nearest_points(points: DataFrame, stations: DataFrame, first_km: float = 10.0) -> DataFrame:
    """The nearest station of every point at any distance: point_id and ``nearest`` (km, source, station).

    The search circle grows eightfold for the points that have found nothing
    yet, so most points meet only stations close by. Rounds end when every point
    has an answer or the circle covers the Earth.
    """
    km, left, found = max(first_km, 1.0), points.select("point_id", "lon_a", "lat_a"), None
    while True:
        near = (point_pairs_within(left, stations, km).groupBy("point_id")
                .agg(F.min(F.struct("distance_km", "source", "station_id")).alias("nearest")).checkpoint())
        found = near if found is None else found.unionByName(near)
        left = left.join(near, "point_id", "left_anti").checkpoint()
        if km >= HALF_WAY_ROUND_KM or left.isEmpty():
            return found
        km = min(8 * km, HALF_WAY_ROUND_KM)


def drinking_water_risk(withdrawals: DataFrame, located: DataFrame, exceedances: DataFrame,
                        radius_km: float = 10.0) -> DataFrame:
    """Per drinking-water abstraction point: the nearest station with an exceedance, and what was exceeded nearby."""
    latest = keep_first(withdrawals, ["point_id"], [F.col("period_start").desc()])
    points = latest.filter((F.col("usage_code") == "AEP") & valid_coordinates("longitude", "latitude")).select(
        "point_id", "volume_m3", F.col("longitude").alias("lon_a"), F.col("latitude").alias("lat_a"))
    per_station = _keyed(exceedances).groupBy("source", "station_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct((-F.col("ratio")).alias("minus"), "parameter")).alias("worst"))
    stations = located.select("source", "station_id", F.col("longitude").alias("lon_b"),
                              F.col("latitude").alias("lat_b")).join(per_station, ["source", "station_id"]).checkpoint()
    nearby = (point_pairs_within(points, stations, radius_km).groupBy("point_id")
              .agg(F.sum("n").alias("n"), F.min("worst").alias("worst")))
    nearest = nearest_points(points, stations.drop("n", "worst"), radius_km)
    return points.join(nearest, "point_id", "left").join(nearby, "point_id", "left").select(
        "point_id", "volume_m3", F.col("nearest.source").alias("nearest_source"),
        F.col("nearest.station_id").alias("nearest_station"), F.col("nearest.distance_km").alias("nearest_km"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("exceedances"), (-F.col("worst.minus")).alias("worst_ratio"),
        F.col("worst.parameter").alias("worst_parameter"))
