"""Data-quality checks: coordinates, codes, constraints, orphans, fetch health, gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterlens.functions.codes import normalize_code, valid_coordinates
from waterlens.functions.times import parse_date
from waterlens.sources.feeds import FEEDS


def valid_station_coordinates(stations: DataFrame) -> DataFrame:
    """Per source: records, and how many have valid, missing or out-of-range coordinates."""
    null = F.col("longitude").isNull() | F.col("latitude").isNull()
    valid = valid_coordinates("longitude", "latitude")
    return stations.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid"),
        F.count_if(null).alias("null_coordinates"), F.count_if(~null & ~valid).alias("out_of_range"))


# Raw code columns of every table that carries station or point codes.
CODE_COLUMNS = {
    "stations": "station_code", "level_records": "code_bss", "flow_records": "code_station",
    "temp_records": "code_station", "lab_results": "station_code", "flow_surveys": "code_station",
    "bio_indices": "code_station", "withdrawals": "code_point_prelevement",
}


def normalize_station_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw code seen in the tables with its normalised form (NULL if too short)."""
    raw = None
    for name, df in tables.items():
        part = df.select(F.col(CODE_COLUMNS[name]).alias("raw_code")).filter(F.col("raw_code").isNotNull())
        raw = part if raw is None else raw.unionByName(part)
    return raw.distinct().select("raw_code", normalize_code("raw_code").alias("code"))


STATION_LENGTH_RULES = [
    ("id_length", "station_id", 50), ("name_length", "station_name", 200),
    ("water_course_length", "water_course", 200), ("aquifer_length", "aquifer_name", 200),
    ("manager_length", "manager", 100),
]


def constraint_violations(stations: DataFrame) -> DataFrame:
    """Key, not-null and length rule violations of station records, counted per station key."""
    df = stations.withColumn("station_id", normalize_code("station_code"))
    key = F.coalesce(F.col("station_id"), F.col("station_code"))
    rules = [F.when(F.col("station_id").isNull(), F.lit("id_null")),
             F.when(F.col("station_name").isNull(), F.lit("name_null"))]
    rules += [F.when(F.length(c) > n, F.lit(rule)) for rule, c, n in STATION_LENGTH_RULES]
    simple = (df.select("source", key.alias("station_key"), F.explode(F.array(*rules)).alias("rule"))
              .filter(F.col("rule").isNotNull()))
    others = [c for c in stations.columns if c not in ("landed_day", "source")]
    grp = Window.partitionBy("landed_day", "source", "station_id")
    dup = (df.filter(F.col("station_id").isNotNull())
           .withColumn("__row", F.to_json(F.struct(*[F.col(c) for c in others])))
           .withColumn("__lo", F.min("__row").over(grp)).withColumn("__hi", F.max("__row").over(grp))
           .filter(F.col("__lo") != F.col("__hi"))
           .select("source", F.col("station_id").alias("station_key"), F.lit("duplicate_key").alias("rule")))
    return (simple.unionByName(dup).groupBy("rule", "source", "station_key")
            .agg(F.count(F.lit(1)).alias("rows")))


# Feed tables whose codes must be declared by a station of the matching source.
ORPHAN_FEEDS = ("level_records", "flow_records", "temp_records", "lab_results", "flow_surveys", "bio_indices")


def orphan_station_keys(stations: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Codes used by feed rows that no station record of the matching source declares."""
    declared = (stations.select("source", normalize_code("station_code").alias("station_code"))
                .filter(F.col("station_code").isNotNull()).distinct())
    out = None
    for name, df in feeds.items():
        feed = FEEDS[name]
        used = (df.select(F.lit(name).alias("source_table"), feed.station_source_col().alias("source"),
                          normalize_code(feed.code).alias("station_code"))
                .filter(F.col("station_code").isNotNull())
                .groupBy("source_table", "source", "station_code").agg(F.count(F.lit(1)).alias("rows")))
        part = used.join(declared, ["source", "station_code"], "left_anti").drop("source")
        out = part if out is None else out.unionByName(part)
    # a code may be missing under several sources of one feed
    return out.groupBy("source_table", "station_code").agg(F.sum("rows").alias("rows"))


def run_health(fetch_log: DataFrame, target: float = 0.98) -> DataFrame:
    """Per API: success rate against the target, failing days and the longest failing streak."""
    ok = F.col("http_status").isin(200, 206)
    per_api = fetch_log.groupBy("api").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(ok).alias("successes"))
    per_ep_day = fetch_log.groupBy("api", "endpoint", "partition_day").agg(F.count_if(ok).alias("__ok"))
    failing = (per_ep_day.filter(F.col("__ok") == 0).select("api", "partition_day").distinct())
    w = Window.partitionBy("api").orderBy("partition_day")
    streaks = (failing.withColumn("__g", F.date_sub("partition_day", F.row_number().over(w)))
               .groupBy("api", "__g").agg(F.count(F.lit(1)).alias("__len"))
               .groupBy("api").agg(F.count(F.lit(1)).alias("__streaks"), F.max("__len").alias("__max")))
    days = failing.groupBy("api").agg(F.count(F.lit(1)).alias("failing_days"))
    rate = F.col("successes") / F.col("requests")
    return (per_api.join(days, "api", "left").join(streaks, "api", "left")
            .select("api", "requests", "successes", rate.alias("success_rate"),
                    (rate >= target).alias("meets_target"),
                    F.coalesce("failing_days", F.lit(0)).cast("bigint").alias("failing_days"),
                    F.coalesce("__max", F.lit(0)).cast("bigint").alias("max_consecutive_failing")))


def _calendar(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))


def missing_partitions(feeds: dict[str, DataFrame], start: dt.date = dt.date(2024, 9, 1),
                       as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Landing days between start and as_of on which a feed table has no row."""
    out = None
    for name, df in feeds.items():
        cal = _calendar(df.sparkSession, start, as_of).select(F.lit(name).alias("source_table"), "day")
        landed = (df.filter(F.col("landed_day").between(F.lit(start), F.lit(as_of)))
                  .select(F.col("landed_day").alias("day")).distinct())
        part = cal.join(landed, "day", "left_anti").select("source_table", "day")
        out = part if out is None else out.unionByName(part)
    return out


def backfill_missing_days(fetch_log: DataFrame, as_of: dt.date = dt.date(2024, 12, 31),
                          start: dt.date = dt.date(2024, 9, 1)) -> DataFrame:
    """api-endpoint days without a successful fetch: 'absent' (no request) or 'failed'."""
    ok = F.col("http_status").isin(200, 206)
    grid = (fetch_log.select("api", "endpoint").distinct()
            .select("api", "endpoint", F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("day")))
    per_day = (fetch_log.filter(F.col("partition_day").between(F.lit(start), F.lit(as_of)))
               .groupBy("api", "endpoint", F.col("partition_day").alias("day"))
               .agg(F.count(F.lit(1)).alias("requests"), F.count_if(ok).alias("__ok")))
    j = grid.join(per_day, ["api", "endpoint", "day"], "left")
    return (j.filter(F.coalesce("__ok", F.lit(0)) == 0)
            .select("api", "endpoint", "day",
                    F.when(F.col("requests").isNull(), "absent").otherwise("failed").alias("reason"),
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"))
            .orderBy("day", "api", "endpoint"))


def lookback_window(feeds: dict[str, DataFrame], day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """For one landing day, records inside, outside or without a readable date per endpoint."""
    out = None
    for name, df in feeds.items():
        feed = FEEDS[name]
        lb = F.create_map(*[x for k, v in feed.lookback.items() for x in (F.lit(k), F.lit(v))])
        ep = feed.endpoint_col()
        d = parse_date(F.substring(F.col(feed.date), 1, 10))
        lo = F.date_sub(F.lit(day), lb[ep])
        inside = d.isNotNull() & (d >= lo) & (d <= F.lit(day))
        part = (df.filter(F.col("landed_day") == F.lit(day))
                .groupBy(F.lit(name).alias("source_table"), ep.alias("endpoint"))
                .agg(F.count_if(inside).alias("inside"), F.count_if(d.isNotNull() & ~inside).alias("outside"),
                     F.count_if(d.isNull()).alias("unreadable")))
        out = part if out is None else out.unionByName(part)
    return out


def _norm(code: str) -> str:
    from waterlens.functions.sqltext import norm

    return norm(code)


# DuckDB reference SQL: coordinate validity per station source.
VALID_STATION_COORDINATES_SQL = """
SELECT source, count(*) AS rows,
  count(*) FILTER (WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90) AS valid,
  count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL) AS null_coordinates,
  count(*) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL
                   AND NOT (longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90)) AS out_of_range
FROM stations GROUP BY source"""

# DuckDB reference SQL: every raw code with its normalised form.
NORMALIZE_STATION_CODES_SQL = f"""
SELECT raw_code, {_norm('raw_code')} AS code FROM (
  SELECT station_code AS raw_code FROM stations UNION SELECT code_bss FROM level_records
  UNION SELECT code_station FROM flow_records UNION SELECT code_station FROM temp_records
  UNION SELECT station_code FROM lab_results UNION SELECT code_station FROM flow_surveys
  UNION SELECT code_station FROM bio_indices UNION SELECT code_point_prelevement FROM withdrawals)
WHERE raw_code IS NOT NULL"""

# DuckDB reference SQL: feed codes no station of the matching source declares.
ORPHAN_STATION_KEYS_SQL = f"""WITH declared AS (
  SELECT DISTINCT source, {_norm('station_code')} AS code FROM stations),
used AS (
  SELECT 'level_records' AS source_table, 'piezo' AS source, {_norm('code_bss')} AS code FROM level_records
  UNION ALL SELECT 'flow_records', 'hydro', {_norm('code_station')} FROM flow_records
  UNION ALL SELECT 'temp_records', 'temperature', {_norm('code_station')} FROM temp_records
  UNION ALL SELECT 'lab_results', source, {_norm('station_code')} FROM lab_results
  UNION ALL SELECT 'flow_surveys', 'onde', {_norm('code_station')} FROM flow_surveys
  UNION ALL SELECT 'bio_indices', 'hydrobio', {_norm('code_station')} FROM bio_indices)
SELECT source_table, code AS station_code, count(*) AS rows FROM used
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM declared d WHERE d.source = used.source AND d.code = used.code)
GROUP BY 1, 2"""

# DuckDB reference SQL: fetch success per API and its failing-day streaks.
RUN_HEALTH_SQL = """WITH per_api AS (
  SELECT api, count(*) AS requests, count(*) FILTER (WHERE http_status IN (200, 206)) AS successes
  FROM fetch_log GROUP BY api),
ep_day AS (
  SELECT api, endpoint, partition_day, count(*) FILTER (WHERE http_status IN (200, 206)) AS ok
  FROM fetch_log GROUP BY 1, 2, 3),
failing AS (SELECT DISTINCT api, partition_day FROM ep_day WHERE ok = 0),
runs AS (
  SELECT api, partition_day - CAST(row_number() OVER (PARTITION BY api ORDER BY partition_day) AS INTEGER) AS g
  FROM failing),
streak AS (SELECT api, max(c) AS m FROM (SELECT api, g, count(*) AS c FROM runs GROUP BY 1, 2) GROUP BY api),
nfail AS (SELECT api, count(*) AS f FROM failing GROUP BY api)
SELECT p.api, requests, successes, successes / requests AS success_rate, successes / requests >= 0.98 AS meets_target,
       coalesce(f, 0) AS failing_days, coalesce(m, 0) AS max_consecutive_failing
FROM per_api p LEFT JOIN nfail USING (api) LEFT JOIN streak USING (api)"""

FEED_TABLES = ("level_records", "flow_records", "temp_records", "lab_results", "flow_surveys", "bio_indices",
               "withdrawals")

# DuckDB reference SQL: landing days without rows per feed, 2024-09-01 to 2024-12-31.
MISSING_PARTITIONS_SQL = "WITH cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-09-01', " \
    "DATE '2025-01-01', INTERVAL 1 DAY) t(d))\n" + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS source_table, day FROM cal WHERE day NOT IN "
        f"(SELECT landed_day FROM {t} WHERE landed_day IS NOT NULL)" for t in FEED_TABLES)

# DuckDB reference SQL: api-endpoint days without a successful fetch.
BACKFILL_MISSING_DAYS_SQL = """WITH cal AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-09-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
pairs AS (SELECT DISTINCT api, endpoint FROM fetch_log),
per AS (SELECT api, endpoint, partition_day AS day, count(*) AS requests,
               count(*) FILTER (WHERE http_status IN (200, 206)) AS ok FROM fetch_log GROUP BY 1, 2, 3)
SELECT p.api, p.endpoint, c.day, CASE WHEN per.requests IS NULL THEN 'absent' ELSE 'failed' END AS reason,
       coalesce(per.requests, 0) AS requests
FROM pairs p CROSS JOIN cal c LEFT JOIN per ON per.api = p.api AND per.endpoint = p.endpoint AND per.day = c.day
WHERE coalesce(per.ok, 0) = 0"""


def _lookback_sql() -> str:
    from waterlens.functions.sqltext import as_date

    parts = []
    for name, feed in FEEDS.items():
        ep = f"'{feed.endpoint}'" if feed.endpoint else "endpoint"
        lb = "CASE " + " ".join(f"WHEN {ep} = '{k}' THEN {v}" for k, v in feed.lookback.items()) + " END"
        d = as_date(f"substr({feed.date}, 1, 10)")
        parts.append(f"""SELECT '{name}' AS source_table, {ep} AS endpoint,
  count(*) FILTER (WHERE {d} BETWEEN DATE '2024-12-31' - CAST({lb} AS INTEGER) AND DATE '2024-12-31') AS inside,
  count(*) FILTER (WHERE {d} IS NOT NULL AND NOT ({d} BETWEEN DATE '2024-12-31' - CAST({lb} AS INTEGER)
                                               AND DATE '2024-12-31')) AS outside,
  count(*) FILTER (WHERE {d} IS NULL) AS unreadable
FROM {name} WHERE landed_day = DATE '2024-12-31' GROUP BY 2""")
    return "\nUNION ALL\n".join(parts)


# DuckDB reference SQL: lookback position of the records landed on 2024-12-31.
LOOKBACK_WINDOW_SQL = _lookback_sql()

# DuckDB reference SQL: key, not-null and length rule violations of station records.
CONSTRAINT_VIOLATIONS_SQL = f"""WITH s AS (SELECT *, {_norm('station_code')} AS station_id FROM stations),
k AS (SELECT *, coalesce(station_id, station_code) AS station_key FROM s),
v AS (
  SELECT 'id_null' AS rule, source, station_key FROM k WHERE station_id IS NULL
  UNION ALL SELECT 'id_length', source, station_key FROM k WHERE length(station_id) > 50
  UNION ALL SELECT 'name_null', source, station_key FROM k WHERE station_name IS NULL
  UNION ALL SELECT 'name_length', source, station_key FROM k WHERE length(station_name) > 200
  UNION ALL SELECT 'water_course_length', source, station_key FROM k WHERE length(water_course) > 200
  UNION ALL SELECT 'aquifer_length', source, station_key FROM k WHERE length(aquifer_name) > 200
  UNION ALL SELECT 'manager_length', source, station_key FROM k WHERE length(manager) > 100
  UNION ALL
  SELECT 'duplicate_key', source, station_id FROM (
    SELECT *, count(DISTINCT (station_code, station_name, longitude, latitude, altitude, water_course, aquifer_name,
                              manager, depth_m, date_maj)) OVER (PARTITION BY landed_day, source, station_id) AS kinds
    FROM s WHERE station_id IS NOT NULL) WHERE kinds > 1)
SELECT rule, source, station_key, count(*) AS rows FROM v GROUP BY 1, 2, 3"""
