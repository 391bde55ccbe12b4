"""The canonical long-form measure table and the code-list based unit work on it.

``canonical_measures`` turns the four measurement feeds into one table of
``(theme, station_code, parameter, ts, value, unit, quality)``; every analytic
job reads it. Unit conversion and enrichment join it to the code lists, which
are a small reference table; the joins are left to the planner, which
broadcasts them when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterlens.functions.codes import normalize_code, trim_all
from waterlens.functions.times import parse_date_and_clock, parse_utc
from waterlens.operators.dedup import keep_latest

MEASURE_COLUMNS = ["theme", "station_code", "parameter", "ts", "value", "unit", "quality", "landed_day"]
QUALITY_THEMES = ("quality_surface", "quality_groundwater")


MEASURE_KEY = ["theme", "station_code", "parameter", "ts"]


def _shape(df: DataFrame, theme, readings, quality, ts, endpoint) -> DataFrame:
    """One row per record and reading (parameter, value, unit).

    Rows are unfolded from an array, so that code and time are read once per record: a filter on plain columns would
    read them a second time.
    """
    rows = [F.struct(
        theme.alias("theme"), normalize_code(df["__code"]).alias("station_code"), parameter.alias("parameter"),
        ts.alias("ts"), value.alias("value"), unit.alias("unit"), quality.alias("quality"),
        "landed_day", "page", "pos", endpoint.alias("__endpoint")) for parameter, value, unit in readings]
    return df.select(F.inline(F.array(*rows)))


def level_measures(level: DataFrame) -> DataFrame:
    """Groundwater levels in canonical shape; a NULL date text falls back to epoch ms."""
    lv = level.withColumnRenamed("code_bss", "__code")
    ts = F.coalesce(parse_utc("date_mesure"),
                    F.when(F.col("date_mesure").isNull(), F.timestamp_millis(F.col("timestamp_mesure"))))
    return _shape(lv, F.lit("piezo"), [(F.lit("level"), F.col("niveau_eau_ngf"), F.lit("m"))],
                  F.col("qualification"), ts, F.col("endpoint"))


def flow_measures(flow: DataFrame) -> DataFrame:
    """River gauges in canonical shape: one 'flow' (m3/s) and one 'height' (m) row per record."""
    fl = flow.withColumnRenamed("code_station", "__code")
    readings = [(F.lit("flow"), F.col("debit") / 1000.0, F.lit("m3/s")),
                (F.lit("height"), F.col("hauteur_eau") / 1000.0, F.lit("m"))]
    return _shape(fl, F.lit("hydro"), readings, F.col("qualite_obs"), parse_utc("date_obs"), F.lit("observations_tr"))


def temperature_measures(temp: DataFrame) -> DataFrame:
    """Water temperature in canonical shape, date and hour joined (NULL hour is midnight)."""
    tp = temp.withColumnRenamed("code_station", "__code")
    return _shape(tp, F.lit("temperature"), [(F.lit("temperature"), F.col("resultat"), F.trim(F.col("symbole_unite")))],
                  F.col("code_qualification"), parse_date_and_clock("date_mesure_temp", "heure_mesure_temp"),
                  F.lit("chronique"))


def lab_measures(lab: DataFrame) -> DataFrame:
    """Laboratory analyses in canonical shape; the theme is the analysis source."""
    lb = lab.withColumnRenamed("station_code", "__code")
    return _shape(lb, F.col("source"), [(trim_all("code_parametre"), F.col("resultat"), F.col("symbole_unite"))],
                  F.col("code_qualification"), parse_utc("date_prelevement"), F.col("endpoint"))


def merge_measures(shaped: DataFrame) -> DataFrame:
    """Drop unusable rows, then keep the latest delivery per (theme, station_code, parameter, ts).

    Rows with a NULL value, a code that normalises to NULL or an unreadable time
    are dropped before merging, so they never hide an earlier good delivery.
    """
    return merge_by_day(shaped).select(*MEASURE_COLUMNS)


def merge_by_day(shaped: DataFrame) -> DataFrame:
    """``merge_measures`` with the UTC day of each measure; rows come gathered and sorted by day, then by key."""
    ok = shaped.filter(F.col("value").isNotNull() & F.col("station_code").isNotNull() & F.col("ts").isNotNull())
    latest = keep_latest(ok.withColumn("day", F.to_date("ts")), MEASURE_KEY, ("__endpoint",), "day")
    return latest.select(*MEASURE_COLUMNS, "day")


def delivered_measures(level: DataFrame | None, flow: DataFrame | None, temp: DataFrame | None,
                       lab: DataFrame | None) -> DataFrame:
    """Every delivered reading of the given feeds in canonical shape (None skips one)."""
    parts = []
    if level is not None:
        parts.append(level_measures(level))
    if flow is not None:
        parts.append(flow_measures(flow))
    if temp is not None:
        parts.append(temperature_measures(temp))
    if lab is not None:
        parts.append(lab_measures(lab))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u


def canonical_measures(level: DataFrame | None, flow: DataFrame | None, temp: DataFrame | None,
                       lab: DataFrame | None) -> DataFrame:
    """One row per (theme, station_code, parameter, ts) over the given feeds (None skips one)."""
    return merge_measures(delivered_measures(level, flow, temp, lab))


def quality_measures(lab: DataFrame) -> DataFrame:
    """canonical_measures of the two laboratory themes (reads only lab_results)."""
    return merge_measures(lab_measures(lab))


def parameter_units(code_lists: DataFrame) -> DataFrame:
    """Per listed parameter code: its reference unit symbol, unit factor and regulatory limit."""
    params = code_lists.filter(F.col("list_name") == "parametres").select(
        trim_all("code").alias("parameter"), trim_all("unite").alias("unit_code"), "limit_value")
    units = code_lists.filter(F.col("list_name") == "unites").select(
        trim_all("code").alias("unit_code"), F.col("symbole").alias("target_unit"))
    per_param = params.groupBy("parameter").agg(
        F.min("unit_code").alias("unit_code"), F.max("limit_value").alias("limit_value"))
    per_unit = units.groupBy("unit_code").agg(F.min("target_unit").alias("target_unit"))
    return per_param.join(per_unit, "unit_code", "left").drop("unit_code")


def unit_factors(code_lists: DataFrame) -> DataFrame:
    """Factor of each unit symbol relative to the common base (trimmed symbol, case-sensitive)."""
    return (code_lists.filter((F.col("list_name") == "unites") & F.col("factor").isNotNull())
            .select(F.trim(F.col("symbole")).alias("sym"), "factor")
            .filter(F.col("sym").isNotNull())
            .groupBy("sym").agg(F.min("factor").alias("factor")))


def convert_units(measures: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Each laboratory result in its parameter's reference unit; unknown conversions flagged.

    status is 'same' when the unit already is the target, 'converted' when both
    units carry a factor, else 'unknown' with a NULL converted value.
    """
    q = measures.filter(F.col("theme").isin(*QUALITY_THEMES))
    pu = parameter_units(code_lists).select("parameter", "target_unit")
    fac = unit_factors(code_lists)
    src = fac.select(F.col("sym").alias("__u"), F.col("factor").alias("__fu"))
    dst = fac.select(F.col("sym").alias("__t"), F.col("factor").alias("__ft"))
    j = (q.join(pu, "parameter", "left")
          .withColumn("__u", F.trim("unit")).withColumn("__t", F.trim("target_unit"))
          .join(src, "__u", "left").join(dst, "__t", "left"))
    same = F.col("__u").isNotNull() & F.col("__t").isNotNull() & (F.col("__u") == F.col("__t"))
    conv = F.col("__fu").isNotNull() & F.col("__ft").isNotNull() & (F.col("__ft") != 0)
    status = F.when(same, "same").when(conv, "converted").otherwise("unknown")
    value = (F.when(same, F.col("value"))
             .when(conv, F.col("value") * F.col("__fu") / F.col("__ft")))
    return j.select("theme", "station_code", "parameter", "ts", "value", "unit", "target_unit",
                    value.alias("converted_value"), status.alias("status"))


def enrich_measures(measures: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Laboratory results with parameter label, default unit, method and fraction labels."""
    q = measures.filter(F.col("theme").isin(*QUALITY_THEMES))
    cl = code_lists.withColumn("__code", trim_all("code"))
    params = (cl.filter(F.col("list_name") == "parametres")
              .groupBy("__code").agg(F.min_by(F.struct(
                  F.col("libelle").alias("parameter_label"), trim_all("unite").alias("unit_code"),
                  trim_all("method_code").alias("method_code"),
                  trim_all("fraction_code").alias("fraction_code")), F.col("libelle")).alias("p"))
              .select(F.col("__code").alias("parameter"), "p.*"))

    def labels(list_name, key, value_col, out):
        return (cl.filter(F.col("list_name") == list_name).groupBy("__code")
                .agg(F.min(value_col).alias(out)).withColumnRenamed("__code", key))

    units = labels("unites", "unit_code", "symbole", "default_unit")
    methods = labels("methodes", "method_code", "libelle", "method_label")
    fractions = labels("fractions", "fraction_code", "libelle", "fraction_label")
    e = (params.join(units, "unit_code", "left").join(methods, "method_code", "left")
         .join(fractions, "fraction_code", "left")
         .select("parameter", "parameter_label", "default_unit", "method_label", "fraction_label",
                 F.lit(True).alias("__m")))
    return q.join(e, "parameter", "left").select(
        "theme", "station_code", "parameter", "ts", "value", "parameter_label", "default_unit",
        "method_label", "fraction_label", F.coalesce(F.col("__m"), F.lit(False)).alias("matched"))


def _canonical_cte() -> str:
    from waterlens.functions.sqltext import date_and_clock, norm, trim_ws, utc

    level_ts = f"coalesce({utc('date_mesure')}, CASE WHEN date_mesure IS NULL THEN epoch_ms(timestamp_mesure) END)"
    return f"""canonical AS (
  SELECT theme, station_code, parameter, ts, value, unit, quality, landed_day FROM (
    SELECT 'piezo' AS theme, {norm('code_bss')} AS station_code, 'level' AS parameter, {level_ts} AS ts,
           niveau_eau_ngf AS value, 'm' AS unit, qualification AS quality, landed_day, page, pos, endpoint AS ep
    FROM level_records
    UNION ALL
    SELECT 'hydro', {norm('code_station')}, 'flow', {utc('date_obs')}, debit / 1000.0, 'm3/s', qualite_obs,
           landed_day, page, pos, 'observations_tr' FROM flow_records
    UNION ALL
    SELECT 'hydro', {norm('code_station')}, 'height', {utc('date_obs')}, hauteur_eau / 1000.0, 'm', qualite_obs,
           landed_day, page, pos, 'observations_tr' FROM flow_records
    UNION ALL
    SELECT 'temperature', {norm('code_station')}, 'temperature',
           {date_and_clock('date_mesure_temp', 'heure_mesure_temp')}, resultat, trim(symbole_unite),
           code_qualification, landed_day, page, pos, 'chronique' FROM temp_records
    UNION ALL
    SELECT source, {norm('station_code')}, {trim_ws('code_parametre')}, {utc('date_prelevement')}, resultat,
           symbole_unite, code_qualification, landed_day, page, pos, endpoint FROM lab_results
  ) WHERE value IS NOT NULL AND station_code IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY theme, station_code, parameter, ts
                             ORDER BY landed_day DESC, page DESC, pos DESC, ep DESC) = 1
)"""


def _converted_cte() -> str:
    from waterlens.functions.sqltext import trim_ws

    return f"""params AS (
  SELECT {trim_ws('code')} AS parameter, min({trim_ws('unite')}) AS unit_code, max(limit_value) AS limit_value
  FROM code_lists WHERE list_name = 'parametres' GROUP BY 1
), units AS (
  SELECT {trim_ws('code')} AS unit_code, min(symbole) AS target_unit FROM code_lists
  WHERE list_name = 'unites' GROUP BY 1
), factors AS (
  SELECT trim(symbole) AS sym, min(factor) AS factor FROM code_lists
  WHERE list_name = 'unites' AND factor IS NOT NULL AND symbole IS NOT NULL GROUP BY 1
), converted AS (
  SELECT c.theme, c.station_code, c.parameter, c.ts, c.value, c.unit, u.target_unit,
    CASE WHEN trim(c.unit) = trim(u.target_unit) THEN c.value
         WHEN fu.factor IS NOT NULL AND ft.factor IS NOT NULL AND ft.factor <> 0 THEN c.value * fu.factor / ft.factor
    END AS converted_value,
    CASE WHEN trim(c.unit) = trim(u.target_unit) THEN 'same'
         WHEN fu.factor IS NOT NULL AND ft.factor IS NOT NULL AND ft.factor <> 0 THEN 'converted'
         ELSE 'unknown' END AS status,
    p.limit_value
  FROM canonical c
  LEFT JOIN params p ON p.parameter = c.parameter
  LEFT JOIN units u ON u.unit_code = p.unit_code
  LEFT JOIN factors fu ON fu.sym = trim(c.unit)
  LEFT JOIN factors ft ON ft.sym = trim(u.target_unit)
  WHERE c.theme IN ('quality_surface', 'quality_groundwater')
)"""


# DuckDB reference SQL: the canonical long-form measure table.
CANONICAL_MEASURES_SQL = f"WITH {_canonical_cte()} SELECT * FROM canonical"

# DuckDB reference SQL: laboratory results in their parameter's reference unit.
CONVERT_UNITS_SQL = (f"WITH {_canonical_cte()}, {_converted_cte()} SELECT theme, station_code, parameter, ts, "
                     "value, unit, target_unit, converted_value, status FROM converted")

def _enrich_sql() -> str:
    from waterlens.functions.sqltext import trim_ws

    return f"""WITH {_canonical_cte()}, cl AS (SELECT *, {trim_ws('code')} AS c FROM code_lists),
p AS (SELECT c AS parameter, arg_min(libelle, libelle) AS parameter_label,
             arg_min({trim_ws('unite')}, libelle) AS unit_code, arg_min({trim_ws('method_code')}, libelle) AS mc,
             arg_min({trim_ws('fraction_code')}, libelle) AS fc
      FROM cl WHERE list_name = 'parametres' GROUP BY c),
u AS (SELECT c, min(symbole) AS s FROM cl WHERE list_name = 'unites' GROUP BY c),
m AS (SELECT c, min(libelle) AS l FROM cl WHERE list_name = 'methodes' GROUP BY c),
f AS (SELECT c, min(libelle) AS l FROM cl WHERE list_name = 'fractions' GROUP BY c)
SELECT k.theme, k.station_code, k.parameter, k.ts, k.value, p.parameter_label, u.s AS default_unit,
       m.l AS method_label, f.l AS fraction_label, p.parameter IS NOT NULL AS matched
FROM canonical k LEFT JOIN p ON p.parameter = k.parameter LEFT JOIN u ON u.c = p.unit_code
LEFT JOIN m ON m.c = p.mc LEFT JOIN f ON f.c = p.fc
WHERE k.theme IN ('quality_surface', 'quality_groundwater')"""


# DuckDB reference SQL: laboratory results with their code-list labels.
ENRICH_MEASURES_SQL = _enrich_sql()
