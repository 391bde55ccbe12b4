"""Time-series views and analytics over the silver tables and canonical measures.

All aggregates here are partial-plus-final hash aggregates: a station that
carries a large share of the rows is combined map-side before any shuffle.
Per-series statistics that must come back to each row (z-scores) are computed
as a small aggregate and joined back, instead of a window over a whole series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["theme", "station_code", "parameter"]


def union_sources(frames: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """UNION ALL of per-source frames with a literal ``source`` tag."""
    out = None
    for source, df in frames.items():
        part = df.select(F.lit(source).alias("source"), *columns)
        out = part if out is None else out.unionByName(part)
    return out


def silver_observations(piezo: DataFrame, hydro: DataFrame, temperature: DataFrame,
                        quality: DataFrame) -> DataFrame:
    """(source, station_id, timestamp) of every silver observation of the five sources."""
    frames = {"piezo": piezo, "hydro": hydro, "temperature": temperature}
    base = union_sources(frames, ["station_id", "timestamp"])
    return base.unionByName(quality.select("source", "station_id", "timestamp"))


def daily_summary(observations: DataFrame) -> DataFrame:
    """Distinct stations and observation rows per UTC date and source; newest date first."""
    return (observations.groupBy(F.to_date("timestamp").alias("date"), "source")
            .agg(F.countDistinct("station_id").alias("stations_count"),
                 F.count(F.lit(1)).alias("observations_count"))
            .orderBy(F.col("date").desc(), "source"))


def approx_daily_summary(observations: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """daily_summary with mergeable distinct-count sketches instead of exact sets.

    The HLL sketch keeps exact coupon lists while a group is small and a
    fixed-size register array afterwards (about 0.8% standard error at
    lgConfigK 14), so very long histories can be summarised from stored sketches.
    """
    return (observations.groupBy(F.to_date("timestamp").alias("date"), "source")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("station_id", lg_config_k))
                 .cast("double").alias("stations_estimate"),
                 F.count(F.lit(1)).alias("observations_count"))
            .orderBy(F.col("date").desc(), "source"))


def stations_last_observation(stations: DataFrame, silver_by_source: dict[str, DataFrame],
                              as_of: Column | None = None) -> DataFrame:
    """Every merged station of the given sources with its latest observation time (NULL if silent).

    The latest time is aggregated per station before the join (the join never
    sees the fact rows).
    """
    parts = []
    for source, df in silver_by_source.items():
        if "source" in df.columns:
            df = df.filter(F.col("source") == source)
        if as_of is not None:
            df = df.filter(F.col("timestamp") <= as_of)
        parts.append(df.groupBy("station_id").agg(F.max("timestamp").alias("last_observation"))
                     .select(F.lit(source).alias("source"), "station_id", "last_observation"))
    last = parts[0]
    for p in parts[1:]:
        last = last.unionByName(p)
    st = stations.filter(F.col("source").isin(*silver_by_source.keys()))
    return (st.join(last, ["source", "station_id"], "left")
            .select("source", "station_id", "station_name", "latitude", "longitude", "last_observation")
            .orderBy(F.col("last_observation").desc_nulls_last(), "source", "station_id"))


def station_freshness(last_obs: DataFrame, as_of: dt.datetime, max_lag_hours: float = 24.0) -> DataFrame:
    """Hours since the last observation at ``as_of`` and whether it exceeds the lag."""
    hours = (F.unix_micros(F.lit(as_of.isoformat(" ")).cast("timestamp")) - F.unix_micros("last_observation")) / 3.6e9
    return last_obs.select(
        "source", "station_id", "last_observation", hours.alias("hours_since"),
        (F.col("last_observation").isNull() | (hours > max_lag_hours)).alias("stale"))


def _window_filter(measures: DataFrame, theme: str, parameter: str, start, end) -> DataFrame:
    return measures.filter((F.col("theme") == theme) & (F.col("parameter") == parameter)
                           & (F.col("ts") >= F.lit(start).cast("timestamp"))
                           & (F.col("ts") < F.lit(end).cast("timestamp")))


def daily_bucket_stats(measures: DataFrame, theme: str = "piezo", parameter: str = "level",
                       as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Daily n, mean, min and max per station over the 365 days before ``as_of``."""
    start = as_of - dt.timedelta(days=365)
    rows = _window_filter(measures, theme, parameter, start, as_of)
    return (rows.groupBy("station_code", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .orderBy(F.col("day").desc(), "station_code"))


def _days_since(ts: Column, origin) -> Column:
    return (F.unix_micros(ts) - F.unix_micros(F.lit(origin).cast("timestamp"))) / 8.64e10


def correlation(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation of two columns without nulls; NULL when either of them is constant."""
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def linear_trend(rows: DataFrame, keys: list[str], origin, tolerance: float | None = None) -> DataFrame:
    """Least-squares slope of value per day, r2 and n per key group (a mergeable aggregate)."""
    x = _days_since(F.col("ts"), origin)
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("value", x).alias("__slope"),
        correlation(x, "value").alias("__corr"), (F.min("ts") < F.max("ts")).alias("__two"))
    slope = F.when(F.col("__two"), F.col("__slope"))
    r2 = F.when(F.col("__two") & ~F.isnan("__corr"), F.col("__corr") * F.col("__corr"))
    out = agg.select(*keys, "n", slope.alias("slope_per_day"), r2.alias("r2"))
    if tolerance is not None:
        out = out.withColumn("trend", F.when(F.col("slope_per_day").isNull(), "insufficient")
                             .when(F.col("slope_per_day") > tolerance, "rising")
                             .when(F.col("slope_per_day") < -tolerance, "falling").otherwise("stable"))
    return out


def level_trends(measures: DataFrame, theme: str = "piezo", parameter: str = "level", days: int = 30,
                 as_of: dt.date = dt.date(2025, 1, 1), tolerance: float = 0.01) -> DataFrame:
    """Slope per day, fit quality and rising/falling/stable per station over a recent window."""
    rows = _window_filter(measures, theme, parameter, as_of - dt.timedelta(days=days), as_of)
    return linear_trend(rows, ["station_code"], as_of, tolerance)


PERIODS = {
    "month": lambda ts: F.month(ts),
    "weekday": lambda ts: ((F.dayofweek(ts) + 5) % 7) + 1,   # 1 = Monday .. 7 = Sunday
    "hour": lambda ts: F.hour(ts),
}


def seasonal_profile(measures: DataFrame, period: str = "month") -> DataFrame:
    """Mean per month, weekday or hour of every series and its deviation from the series mean.

    The series mean is derived from the per-period sums, so the raw rows are
    aggregated once.
    """
    per = (measures.groupBy(*SERIES, PERIODS[period](F.col("ts")).cast("int").alias("period_value"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("__s")))
    w = Window.partitionBy(*SERIES)
    series_mean = F.sum("__s").over(w) / F.sum("n").over(w)
    return per.select(*SERIES, "period_value", "n", (F.col("__s") / F.col("n")).alias("mean_value"),
                      (F.col("__s") / F.col("n") - series_mean).alias("deviation"))


def flag_outliers(measures: DataFrame, threshold: float = 3.0) -> DataFrame:
    """z-score of every measure within its series, flagged 'outlier' beyond the threshold."""
    stats = measures.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("__n"), F.avg("value").alias("__mean"), F.stddev_samp("value").alias("__sd"))
    z = F.when((F.col("__n") >= 2) & (F.col("__sd") > 0), (F.col("value") - F.col("__mean")) / F.col("__sd"))
    return (measures.join(stats, SERIES)
            .select(*SERIES, "ts", "value", z.alias("z"))
            .withColumn("flag_type", F.when(F.abs("z") > threshold, "outlier").otherwise("normal")))


def data_gaps(measures: DataFrame, min_gap_hours: float = 48.0, bucket: str = "month") -> DataFrame:
    """Silences longer than ``min_gap_hours`` between consecutive observations of each series.

    A series is split into calendar buckets so that one long, busy series is
    spread over many tasks: consecutive pairs inside a bucket come from a
    ``lag`` window over (series, bucket); pairs that straddle buckets come from
    each bucket's first time and the previous non-empty bucket's last time.
    """
    b = F.date_trunc(bucket, "ts")
    rows = measures.select(*SERIES, "ts").withColumn("__b", b)
    inner_w = Window.partitionBy(*SERIES, "__b").orderBy("ts")
    inner = (rows.withColumn("gap_start", F.lag("ts").over(inner_w))
             .select(*SERIES, "gap_start", F.col("ts").alias("gap_end"))
             .filter(F.col("gap_start").isNotNull()))
    edges = rows.groupBy(*SERIES, "__b").agg(F.min("ts").alias("__first"), F.max("ts").alias("__last"))
    across_w = Window.partitionBy(*SERIES).orderBy("__b")
    across = (edges.withColumn("gap_start", F.lag("__last").over(across_w))
              .select(*SERIES, "gap_start", F.col("__first").alias("gap_end"))
              .filter(F.col("gap_start").isNotNull()))
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 3.6e9
    return (inner.unionByName(across).withColumn("gap_hours", hours)
            .filter(F.col("gap_hours") > min_gap_hours)
            .select(*SERIES, "gap_start", "gap_end", "gap_hours"))


def temporal_alignment(measures: DataFrame, left: str = "piezo", right: str = "quality_groundwater") -> DataFrame:
    """Per code measured under both themes: days under each, shared days and their share."""
    days = (measures.filter(F.col("theme").isin(left, right))
            .select("station_code", "theme", F.to_date("ts").alias("d")).distinct())
    per_day = days.groupBy("station_code", "d").agg(
        F.max(F.when(F.col("theme") == left, 1).otherwise(0)).alias("__l"),
        F.max(F.when(F.col("theme") == right, 1).otherwise(0)).alias("__r"))
    agg = per_day.groupBy("station_code").agg(
        F.sum("__l").alias("left_days"), F.sum("__r").alias("right_days"),
        F.sum(F.col("__l") * F.col("__r")).alias("shared_days"), F.count(F.lit(1)).alias("__any"))
    return (agg.filter((F.col("left_days") > 0) & (F.col("right_days") > 0))
            .select("station_code", F.col("left_days").cast("bigint"), F.col("right_days").cast("bigint"),
                    F.col("shared_days").cast("bigint"),
                    (F.col("shared_days") / F.col("__any")).alias("score")))


def approx_level_quantiles(piezo: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """10th, 50th and 90th percentiles of each piezometer's level from a mergeable sketch.

    ``percentile_approx`` returns an observed value whose rank error is at most
    n / accuracy, well inside one percent of n.
    """
    rows = piezo.filter(F.col("water_level").isNotNull())
    q = F.percentile_approx("water_level", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("station_id", "n", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"),
                    F.col("__q")[2].alias("p90")))


def _silver_sql(table: str, code: str, date: str, ts_expr: str, part_extra: str = "", key_extra: str = "",
                endpoint: str = "'x'", source: str = "") -> str:
    norm = (f"CASE WHEN length(upper(regexp_replace({code}, '^\\\\s+|\\\\s+$', '', 'g'))) >= 3 "
            f"THEN upper(regexp_replace({code}, '^\\\\s+|\\\\s+$', '', 'g')) END")
    return f"""
  SELECT {source} station_id, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY {key_extra} station_id, ts
        ORDER BY landed_day DESC, page DESC, pos DESC, {endpoint} DESC) AS rn2
    FROM (SELECT *, {norm} AS station_id, {ts_expr} AS ts FROM (
        SELECT *, row_number() OVER (PARTITION BY landed_day, {endpoint}, {code}, {part_extra} {date}
            ORDER BY page, pos) AS rn
        FROM {table} WHERE {code} IS NOT NULL AND {date} IS NOT NULL) WHERE rn = 1)
    WHERE station_id IS NOT NULL AND ts IS NOT NULL) WHERE rn2 = 1"""


# DuckDB reference SQL: stations and observations per day and source over the silver loads.
DAILY_SUMMARY_SQL = f"""
WITH obs AS (
  SELECT 'piezo' AS source, * FROM ({_silver_sql('level_records', 'code_bss', 'substr(date_mesure, 1, 10)',
      'CAST(TRY_CAST(date_mesure AS TIMESTAMPTZ) AS TIMESTAMP)', endpoint='endpoint')})
  UNION ALL
  SELECT 'hydro', * FROM ({_silver_sql('flow_records', 'code_station', 'substr(date_obs, 1, 10)',
      'CAST(TRY_CAST(date_obs AS TIMESTAMPTZ) AS TIMESTAMP)')})
  UNION ALL
  SELECT 'temperature', * FROM ({_silver_sql('temp_records', 'code_station', 'date_mesure_temp',
      "TRY_CAST(date_mesure_temp || ' ' || coalesce(heure_mesure_temp, '00:00:00') AS TIMESTAMP)")})
  UNION ALL
  SELECT * FROM ({_silver_sql('(SELECT *, trim(code_parametre) AS pc FROM lab_results)', 'station_code',
      'substr(date_prelevement, 1, 10)', 'CAST(TRY_CAST(date_prelevement AS TIMESTAMPTZ) AS TIMESTAMP)',
      part_extra='code_parametre,', key_extra='source, pc,', endpoint='endpoint', source='source,')})
)
SELECT CAST(ts AS DATE) AS date, source, count(DISTINCT station_id) AS stations_count,
       count(*) AS observations_count
FROM obs GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""


def _canonical() -> str:
    from waterlens.plans.measures import _canonical_cte

    return _canonical_cte()


# DuckDB reference SQL: z-score flags per series.
FLAG_OUTLIERS_SQL = f"""WITH {_canonical()}, s AS (
  SELECT *, count(*) OVER w AS n, avg(value) OVER w AS mu, stddev_samp(value) OVER w AS sd FROM canonical
  WINDOW w AS (PARTITION BY theme, station_code, parameter))
SELECT theme, station_code, parameter, ts, value,
  CASE WHEN n >= 2 AND sd > 0 THEN (value - mu) / sd END AS z,
  CASE WHEN n >= 2 AND sd > 0 AND abs((value - mu) / sd) > 3 THEN 'outlier' ELSE 'normal' END AS flag_type
FROM s"""

# DuckDB reference SQL: monthly profile of every series.
SEASONAL_PROFILE_SQL = f"""WITH {_canonical()}, p AS (
  SELECT theme, station_code, parameter, CAST(month(ts) AS INTEGER) AS period_value, count(*) AS n,
         avg(value) AS mean_value FROM canonical GROUP BY 1, 2, 3, 4),
m AS (SELECT theme, station_code, parameter, avg(value) AS series_mean FROM canonical GROUP BY 1, 2, 3)
SELECT p.theme, p.station_code, p.parameter, period_value, n, mean_value, mean_value - series_mean AS deviation
FROM p JOIN m USING (theme, station_code, parameter)"""

# DuckDB reference SQL: daily statistics of groundwater levels over the year before 2025-01-01.
DAILY_BUCKET_STATS_SQL = f"""WITH {_canonical()}
SELECT station_code, CAST(ts AS DATE) AS day, count(*) AS n, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM canonical WHERE theme = 'piezo' AND parameter = 'level'
  AND ts >= TIMESTAMP '2024-01-02' AND ts < TIMESTAMP '2025-01-01'
GROUP BY 1, 2 ORDER BY day DESC, station_code"""

# DuckDB reference SQL: 30-day level trends before 2025-01-01.
LEVEL_TRENDS_SQL = f"""WITH {_canonical()}, w AS (
  SELECT station_code, value, (epoch(ts) - epoch(TIMESTAMP '2025-01-01')) / 86400.0 AS x, ts FROM canonical
  WHERE theme = 'piezo' AND parameter = 'level' AND ts >= TIMESTAMP '2024-12-02' AND ts < TIMESTAMP '2025-01-01'),
g AS (SELECT station_code, count(*) AS n, regr_slope(value, x) AS s, corr(x, value) AS c,
             count(DISTINCT ts) AS k FROM w GROUP BY 1)
SELECT station_code, n, CASE WHEN k >= 2 THEN s END AS slope_per_day,
  CASE WHEN k >= 2 AND NOT isnan(c) THEN c * c END AS r2,
  CASE WHEN k < 2 OR s IS NULL THEN 'insufficient' WHEN s > 0.01 THEN 'rising' WHEN s < -0.01 THEN 'falling'
       ELSE 'stable' END AS trend
FROM g"""

# DuckDB reference SQL: silences longer than 48 hours.
DATA_GAPS_SQL = f"""WITH {_canonical()}, l AS (
  SELECT theme, station_code, parameter, lag(ts) OVER (PARTITION BY theme, station_code, parameter ORDER BY ts)
         AS gap_start, ts AS gap_end FROM canonical)
SELECT theme, station_code, parameter, gap_start, gap_end, (epoch(gap_end) - epoch(gap_start)) / 3600.0 AS gap_hours
FROM l WHERE gap_start IS NOT NULL AND (epoch(gap_end) - epoch(gap_start)) / 3600.0 > 48"""

# DuckDB reference SQL: day alignment of groundwater levels and groundwater analyses.
TEMPORAL_ALIGNMENT_SQL = f"""WITH {_canonical()},
l AS (SELECT DISTINCT station_code, CAST(ts AS DATE) AS d FROM canonical WHERE theme = 'piezo'),
r AS (SELECT DISTINCT station_code, CAST(ts AS DATE) AS d FROM canonical WHERE theme = 'quality_groundwater'),
codes AS (SELECT station_code FROM l INTERSECT SELECT station_code FROM r)
SELECT c.station_code,
  (SELECT count(*) FROM l WHERE l.station_code = c.station_code) AS left_days,
  (SELECT count(*) FROM r WHERE r.station_code = c.station_code) AS right_days,
  (SELECT count(*) FROM l JOIN r USING (station_code, d) WHERE l.station_code = c.station_code) AS shared_days,
  (SELECT count(*) FROM l JOIN r USING (station_code, d) WHERE l.station_code = c.station_code) /
  (SELECT count(*) FROM (SELECT d FROM l WHERE l.station_code = c.station_code UNION
                         SELECT d FROM r WHERE r.station_code = c.station_code)) AS score
FROM codes c"""


def _last_obs_sql(as_of: str | None) -> str:
    from waterlens.plans.silver import (LOAD_HYDRO_OBSERVATIONS_SQL, LOAD_PIEZO_OBSERVATIONS_SQL,
                                        LOAD_STATIONS_SQL, LOAD_TEMPERATURE_OBSERVATIONS_SQL)

    cut = f'WHERE "timestamp" <= TIMESTAMP \'{as_of}\'' if as_of else ""
    return f"""WITH st AS ({LOAD_STATIONS_SQL}),
obs AS (
  SELECT 'piezo' AS source, station_id, max("timestamp") AS t FROM ({LOAD_PIEZO_OBSERVATIONS_SQL}) {cut} GROUP BY 2
  UNION ALL
  SELECT 'hydro', station_id, max("timestamp") FROM ({LOAD_HYDRO_OBSERVATIONS_SQL}) {cut} GROUP BY 2
  UNION ALL
  SELECT 'temperature', station_id, max("timestamp") FROM ({LOAD_TEMPERATURE_OBSERVATIONS_SQL}) {cut} GROUP BY 2)
SELECT st.source, st.station_id, st.station_name, st.latitude, st.longitude, obs.t AS last_observation
FROM st LEFT JOIN obs USING (source, station_id) WHERE st.source IN ('piezo', 'hydro', 'temperature')"""


# DuckDB reference SQL: latest observation of every station, silent ones included.
STATIONS_LAST_OBSERVATION_SQL = _last_obs_sql(None)

# DuckDB reference SQL: hours since the last observation at 2025-01-01 and the 24-hour stale flag.
STATION_FRESHNESS_SQL = f"""WITH x AS ({_last_obs_sql('2025-01-01 00:00:00')})
SELECT source, station_id, last_observation,
  (epoch(TIMESTAMP '2025-01-01') - epoch(last_observation)) / 3600.0 AS hours_since,
  last_observation IS NULL OR (epoch(TIMESTAMP '2025-01-01') - epoch(last_observation)) / 3600.0 > 24 AS stale
FROM x"""


def fill_daily_series(measures: DataFrame) -> DataFrame:
    """Every sensor series by day without gaps: daily means, and straight lines between them.

    Rows are reduced to daily means first, so the window over a series holds one
    row per measured day; each of them then fills the days up to the next one.
    """
    series = ["theme", "station_code", "parameter"]
    daily = measures.groupBy(*series, F.to_date("ts").alias("from_day")).agg(F.avg("value").alias("mean"))
    order = Window.partitionBy(*series).orderBy("from_day")
    spans = (daily.withColumn("next_mean", F.lead("mean").over(order))
             .withColumn("gap", F.coalesce(F.date_diff(F.lead("from_day").over(order), "from_day"), F.lit(1))))
    days = spans.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
    observed = F.col("step") == 0
    line = F.col("mean") + (F.col("next_mean") - F.col("mean")) * F.col("step") / F.col("gap")
    return days.select(*series, F.date_add("from_day", F.col("step")).alias("day"),
                       F.when(observed, F.col("mean")).otherwise(line).alias("value"), observed.alias("observed"),
                       F.when(observed, 0).otherwise(F.col("gap")).alias("gap_days"))
