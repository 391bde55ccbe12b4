"""Silver loads: landed feed records merged into keyed, typed tables.

Every load follows the same three steps, run as one Spark plan:

1. quarantine records that lack a required field;
2. inside each landing (and endpoint) keep the first record per raw code and day
   in arrival order, as the feed was asked for ascending time;
3. normalise the station code, read the time as UTC, and merge: per output key
   the record of the latest landing wins (then the largest page and position).

Step 2 and step 3 are two ``row_number() == 1`` windows whose keys include a
day, so a station that carries a large share of the rows still spreads over
many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterlens.functions.codes import normalize_code, trim_all, valid_coordinates
from waterlens.functions.times import day_prefix, parse_date, parse_date_and_clock, parse_utc, utc_day
from waterlens.operators.dedup import arrival_order, keep_first, keep_latest
from waterlens.sources.feeds import FEEDS, Feed


@dataclass
class LoadResult:
    """A silver table and the records set aside while building it."""

    silver: DataFrame
    quarantine: DataFrame


def _all_present(fields) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in fields], F.lit(True))


def _any_missing(fields) -> Column:
    return ~_all_present(fields)


def first_in_landing(df: DataFrame, feed: Feed, required=None) -> DataFrame:
    """Records carrying the required fields, first per raw code and day within each landing."""
    req = feed.required if required is None else required
    date_key = F.col(feed.date) if feed.whole_date else day_prefix(feed.date)
    keys = [F.col("landed_day"), feed.endpoint_col(), F.col(feed.code), date_key] + [
        F.col(c) for c in feed.dedup_extra]
    return keep_first(df.filter(_all_present(req)), keys, arrival_order(), ["landed_day", feed.code])


def _quarantine(df: DataFrame, feed: Feed, required, kept_unreadable: DataFrame) -> DataFrame:
    missing = df.filter(_any_missing(required)).select(
        F.lit(feed.table).alias("source_table"), "landed_day", feed.endpoint_col().alias("endpoint"),
        "page", "pos", F.lit("missing_field").alias("reason"))
    bad_time = kept_unreadable.select(
        F.lit(feed.table).alias("source_table"), "landed_day", feed.endpoint_col().alias("endpoint"),
        "page", "pos", F.lit("unreadable_time").alias("reason"))
    return missing.unionByName(bad_time)


def stage(df: DataFrame, feed: Feed, time_expr: Column, time_name: str, required=None) -> DataFrame:
    """Records a landing keeps, with normalised station_id and parsed time (unusable rows removed)."""
    req = feed.required if required is None else required
    read = F.struct(time_expr.alias(time_name), normalize_code(feed.code).alias("station_id"))
    # unfolded from an array, code and time are read once: a filter on plain columns would read them a second time
    kept = first_in_landing(df, feed, req).select("*", F.inline(F.array(read)))
    return kept.filter(F.col(time_name).isNotNull() & F.col("station_id").isNotNull())


def _load(df: DataFrame, feed: Feed, time_expr: Column, time_name: str, key: list[str],
          columns: list[Column], required=None, tiebreak=()) -> LoadResult:
    req = feed.required if required is None else required
    kept = first_in_landing(df, feed, req).withColumn("__t", time_expr)
    by_day = time_name == "timestamp"
    part = utc_day(time_name) if by_day else F.trunc(time_name, "month")
    staged = stage(df, feed, time_expr, time_name, required).withColumn("__part", part)
    silver = keep_latest(staged, key, tiebreak, "__part").select(*columns, "__part")
    if by_day:  # the same day, known to be sorted by
        silver = silver.withColumn("day", F.col("__part"))
    return LoadResult(silver.drop("__part"), _quarantine(df, feed, req, kept.filter(F.col("__t").isNull())))


def piezo_columns() -> list[Column]:
    """Silver groundwater columns from a staged level record."""
    return [F.col("station_id"), F.col("timestamp"), utc_day("timestamp").alias("day"),
            F.col("niveau_eau_ngf").alias("water_level"), F.col("mode_obtention").alias("measurement_method"),
            F.col("qualification").alias("quality_code"), F.col("landed_day")]


@dataclass(frozen=True)
class SilverTable:
    """How one observation feed becomes its silver table.

    ``key`` names the merge key before ``columns`` are chosen, ``output_key`` the
    same key in the output where it differs; ``day`` is the output column that
    stored tables are partitioned by.
    """

    feed: str
    time: Callable[[], Column]
    key: tuple
    columns: Callable[[], list]
    tiebreak: tuple = ()
    prepare: Callable[[DataFrame], DataFrame] = staticmethod(lambda df: df)
    time_name: str = "timestamp"
    day: str = "day"
    required: tuple | None = None
    output_key: tuple | None = None

    def load(self, df: DataFrame, extra: tuple = ()) -> LoadResult:
        return _load(self.prepare(df), FEEDS[self.feed], self.time(), self.time_name, list(self.key),
                     [*self.columns(), *extra], self.required, self.tiebreak)

    def staged(self, df: DataFrame) -> DataFrame:
        """Kept records of whole landings in silver shape, with their day and arrival position for merging."""
        st = stage(self.prepare(df), FEEDS[self.feed], self.time(), self.time_name, self.required)
        return st.select(*self.columns(), "page", "pos", *self.tiebreak).withColumn("day", F.col(self.day))


def _hydro_columns() -> list[Column]:
    return [F.col("station_id"), F.col("timestamp"), utc_day("timestamp").alias("day"),
            (F.col("debit") / 1000.0).alias("flow_rate"), (F.col("hauteur_eau") / 1000.0).alias("water_height"),
            F.col("qualite_obs").alias("quality_code"), F.col("landed_day")]


def _temperature_columns() -> list[Column]:
    return [F.col("station_id"), F.col("timestamp"), utc_day("timestamp").alias("day"),
            F.col("resultat").alias("temperature"), F.col("code_qualification").alias("quality_code"),
            F.col("landed_day")]


def _quality_columns() -> list[Column]:
    return [F.col("source"), F.col("station_id"), F.col("timestamp"), utc_day("timestamp").alias("day"),
            F.col("parameter_code"), F.col("libelle_parametre").alias("parameter_name"),
            F.col("resultat").alias("value"), F.col("symbole_unite").alias("unit"),
            F.col("code_remarque").alias("remark_code"),
            F.col("limite_quantification").alias("quantification_limit"),
            F.col("limite_detection").alias("detection_limit"), F.col("code_methode").alias("method_code"),
            F.col("nom_laboratoire").alias("laboratory"), F.col("code_qualification").alias("quality_code"),
            F.col("landed_day")]


FLOW_CODES = ("1", "2", "3", "4")  # visible flow, no visible flow, dry, not observable


def _survey_columns() -> list[Column]:
    code = F.trim(F.col("code_ecoulement"))
    return [F.col("station_id"), F.col("obs_date"), F.col("code_campagne").alias("campaign_code"),
            F.col("type_campagne").alias("campaign_type"), F.when(code.isin(*FLOW_CODES), code).alias("flow_code"),
            F.col("libelle_ecoulement").alias("flow_label"), F.col("landed_day")]


def _bio_columns() -> list[Column]:
    return [F.col("station_id"), F.col("index_code"), F.col("operation_date"),
            F.col("code_operation").alias("operation_code"), F.col("libelle_indice").alias("index_label"),
            F.col("resultat_indice").alias("value"), F.col("code_qualification").alias("quality_code"),
            F.col("landed_day")]


def _withdrawal_columns() -> list[Column]:
    return [F.col("station_id").alias("point_id"), F.col("period_start"),
            parse_date("date_fin_periode").alias("period_end"), F.col("annee").cast("int").alias("year"),
            F.col("volume").alias("volume_m3"), F.col("code_usage").alias("usage_code"),
            F.col("code_type_milieu").alias("environment"), F.col("longitude"), F.col("latitude"),
            F.col("landed_day")]


SILVER_TABLES = {
    "piezo": SilverTable("level_records", lambda: parse_utc("date_mesure"), ("station_id", "timestamp"),
                         piezo_columns, ("endpoint",)),
    "hydro": SilverTable("flow_records", lambda: parse_utc("date_obs"), ("station_id", "timestamp"),
                         _hydro_columns),
    "temperature": SilverTable("temp_records", lambda: parse_date_and_clock("date_mesure_temp", "heure_mesure_temp"),
                               ("station_id", "timestamp"), _temperature_columns),
    "quality": SilverTable("lab_results", lambda: parse_utc("date_prelevement"),
                           ("source", "station_id", "timestamp", "parameter_code"), _quality_columns, ("endpoint",),
                           lambda df: df.withColumn("parameter_code", trim_all("code_parametre"))),
    "flow_surveys": SilverTable("flow_surveys", lambda: parse_date("date_obs"), ("station_id", "obs_date"),
                                _survey_columns, time_name="obs_date", day="obs_date"),
    "bio_indices": SilverTable("bio_indices", lambda: parse_date("date_operation"),
                               ("station_id", "index_code", "operation_date"), _bio_columns,
                               prepare=lambda df: df.withColumn("index_code", trim_all("code_indice")),
                               time_name="operation_date", day="operation_date",
                               required=("code_station", "code_indice", "date_operation")),
    "withdrawals": SilverTable("withdrawals", lambda: parse_date("date_debut_periode"),
                               ("station_id", "period_start"), _withdrawal_columns, time_name="period_start",
                               day="period_start", output_key=("point_id", "period_start")),
}

# Output column names of each silver observation table.
SILVER_COLUMNS = {
    "piezo": ["station_id", "timestamp", "day", "water_level", "measurement_method", "quality_code", "landed_day"],
    "hydro": ["station_id", "timestamp", "day", "flow_rate", "water_height", "quality_code", "landed_day"],
    "temperature": ["station_id", "timestamp", "day", "temperature", "quality_code", "landed_day"],
    "quality": ["source", "station_id", "timestamp", "day", "parameter_code", "parameter_name", "value", "unit",
                "remark_code", "quantification_limit", "detection_limit", "method_code", "laboratory",
                "quality_code", "landed_day"],
    "flow_surveys": ["station_id", "obs_date", "campaign_code", "campaign_type", "flow_code", "flow_label",
                     "landed_day"],
    "bio_indices": ["station_id", "index_code", "operation_date", "operation_code", "index_label", "value",
                    "quality_code", "landed_day"],
    "withdrawals": ["point_id", "period_start", "period_end", "year", "volume_m3", "usage_code", "environment",
                    "longitude", "latitude", "landed_day"],
}


def load_piezo(level_records: DataFrame) -> LoadResult:
    """Groundwater levels keyed by (station_id, timestamp), partitioned by UTC day."""
    return SILVER_TABLES["piezo"].load(level_records)


def load_hydro(flow_records: DataFrame) -> LoadResult:
    """River gauges: height mm -> m, flow L/s -> m3/s, keyed by (station_id, timestamp)."""
    return SILVER_TABLES["hydro"].load(flow_records)


def load_temperature(temp_records: DataFrame) -> LoadResult:
    """Water temperature: the date and hour fields joined into one UTC timestamp."""
    return SILVER_TABLES["temperature"].load(temp_records)


def load_quality(lab_results: DataFrame) -> LoadResult:
    """Surface and groundwater analyses keyed by (source, station_id, timestamp, parameter_code)."""
    return SILVER_TABLES["quality"].load(lab_results)


def load_flow_surveys(flow_surveys: DataFrame) -> LoadResult:
    """Low-flow survey observations per (station_id, obs_date); invalid flow codes set aside."""
    feed = FEEDS["flow_surveys"]
    res = SILVER_TABLES["flow_surveys"].load(flow_surveys, (F.col("page"), F.col("pos")))
    invalid = res.silver.filter(F.col("flow_code").isNull()).select(
        F.lit(feed.table).alias("source_table"), "landed_day", F.lit(feed.endpoint).alias("endpoint"),
        "page", "pos", F.lit("invalid_flow_code").alias("reason"))
    return LoadResult(res.silver.drop("page", "pos"), res.quarantine.unionByName(invalid))


def load_bio_indices(bio_indices: DataFrame) -> LoadResult:
    """Biological index results per (station_id, index_code, operation_date)."""
    return SILVER_TABLES["bio_indices"].load(bio_indices)


def load_withdrawals(withdrawals: DataFrame) -> LoadResult:
    """Declared withdrawals per (point_id, period_start): first of a landing, latest landing overall."""
    return SILVER_TABLES["withdrawals"].load(withdrawals)


STATION_COLUMNS = ["station_name", "longitude", "latitude", "altitude", "water_course", "aquifer_name",
                   "manager", "depth_m", "date_maj"]


def station_preference() -> list[Column]:
    """Which record of a station wins within one landing."""
    return [F.col("date_maj").desc_nulls_last(), F.col("station_code").asc(), F.col("station_name").asc_nulls_last()]


def load_stations(stations: DataFrame) -> DataFrame:
    """One row per (source, station_id); the latest landing's record wins, NULLs included.

    Ties break on the latest ``date_maj``, then the smallest raw code and name.
    ``first_landed`` keeps the key's creation day; ``last_landed`` moves on update.
    """
    from pyspark.sql import Window

    df = stations.withColumn("station_id", normalize_code("station_code")).filter(
        F.col("station_id").isNotNull())
    key = Window.partitionBy("source", "station_id")
    order = key.orderBy(F.col("landed_day").desc(), *station_preference())
    ranked = (df.withColumn("first_landed", F.min("landed_day").over(key))
                .withColumn("last_landed", F.max("landed_day").over(key))
                .withColumn("__rn", F.row_number().over(order))
                .filter("__rn = 1"))
    return ranked.select(
        "source", "station_id", *STATION_COLUMNS,
        valid_coordinates("longitude", "latitude").alias("valid_coordinates"),
        "first_landed", "last_landed")


def located_stations(stations: DataFrame) -> DataFrame:
    """Merged stations whose coordinates are valid: the points of every spatial job."""
    return load_stations(stations).filter("valid_coordinates")


# DuckDB reference SQL for the groundwater load, over the landed tables as views.
LOAD_PIEZO_OBSERVATIONS_SQL = """
WITH first_in_landing AS (
  SELECT *, row_number() OVER (
      PARTITION BY landed_day, endpoint, code_bss, substr(date_mesure, 1, 10) ORDER BY page, pos) AS rn
  FROM level_records WHERE code_bss IS NOT NULL AND date_mesure IS NOT NULL
), kept AS (
  SELECT *,
    CASE WHEN length(upper(regexp_replace(code_bss, '^\\s+|\\s+$', '', 'g'))) >= 3
         THEN upper(regexp_replace(code_bss, '^\\s+|\\s+$', '', 'g')) END AS station_id,
    CAST(TRY_CAST(date_mesure AS TIMESTAMPTZ) AS TIMESTAMP) AS ts
  FROM first_in_landing WHERE rn = 1
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, ts
      ORDER BY landed_day DESC, page DESC, pos DESC, endpoint DESC) AS rn2
  FROM kept WHERE station_id IS NOT NULL AND ts IS NOT NULL
)
SELECT station_id, ts AS "timestamp", CAST(ts AS DATE) AS day, niveau_eau_ngf AS water_level,
       mode_obtention AS measurement_method, qualification AS quality_code, landed_day
FROM latest WHERE rn2 = 1
"""

# DuckDB reference SQL for the merged station table.
LOAD_STATIONS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN length(upper(regexp_replace(station_code, '^\\s+|\\s+$', '', 'g'))) >= 3
                 THEN upper(regexp_replace(station_code, '^\\s+|\\s+$', '', 'g')) END AS station_id
  FROM stations
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source, station_id
      ORDER BY landed_day DESC, date_maj DESC NULLS LAST, station_code ASC, station_name ASC NULLS LAST) AS rn,
    min(landed_day) OVER (PARTITION BY source, station_id) AS first_landed,
    max(landed_day) OVER (PARTITION BY source, station_id) AS last_landed
  FROM s WHERE station_id IS NOT NULL
)
SELECT source, station_id, station_name, longitude, latitude, altitude, water_course, aquifer_name, manager,
       depth_m, CAST(date_maj AS TIMESTAMP) AS date_maj,
       coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90, false) AS valid_coordinates,
       first_landed, last_landed
FROM r WHERE rn = 1
"""


def _silver_sql(table: str, code: str, date_key: str, required: str, time_expr: str, time_name: str, key: str,
                select: str, endpoint: str = "'-'", extra: str = "", tiebreak: str = "") -> str:
    from waterlens.functions.sqltext import first_in_landing, norm

    return f"""SELECT {select} FROM (
  SELECT *, {norm(code)} AS station_id, {time_expr} AS {time_name}
  FROM {first_in_landing(table, code, date_key, required, endpoint, extra)})
WHERE station_id IS NOT NULL AND {time_name} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY landed_day DESC, page DESC, pos DESC{tiebreak}) = 1"""


def _reference_sql() -> dict[str, str]:
    from waterlens.functions.sqltext import as_date, date_and_clock, trim_ws, utc

    return {
        "hydro": _silver_sql(
            "flow_records", "code_station", "substr(date_obs, 1, 10)",
            "code_station IS NOT NULL AND date_obs IS NOT NULL", utc("date_obs"), '"timestamp"',
            'station_id, "timestamp"',
            'station_id, "timestamp", CAST("timestamp" AS DATE) AS day, debit / 1000.0 AS flow_rate, '
            "hauteur_eau / 1000.0 AS water_height, qualite_obs AS quality_code, landed_day"),
        "temperature": _silver_sql(
            "temp_records", "code_station", "date_mesure_temp",
            "code_station IS NOT NULL AND date_mesure_temp IS NOT NULL",
            date_and_clock("date_mesure_temp", "heure_mesure_temp"), '"timestamp"', 'station_id, "timestamp"',
            'station_id, "timestamp", CAST("timestamp" AS DATE) AS day, resultat AS temperature, '
            "code_qualification AS quality_code, landed_day"),
        "quality": _silver_sql(
            f"(SELECT *, {trim_ws('code_parametre')} AS parameter_code FROM lab_results)", "station_code",
            "substr(date_prelevement, 1, 10)", "station_code IS NOT NULL AND date_prelevement IS NOT NULL",
            utc("date_prelevement"), '"timestamp"', 'source, station_id, "timestamp", parameter_code',
            'source, station_id, "timestamp", CAST("timestamp" AS DATE) AS day, parameter_code, '
            "libelle_parametre AS parameter_name, resultat AS value, symbole_unite AS unit, "
            "code_remarque AS remark_code, limite_quantification AS quantification_limit, "
            "limite_detection AS detection_limit, code_methode AS method_code, nom_laboratoire AS laboratory, "
            "code_qualification AS quality_code, landed_day",
            endpoint="endpoint", extra="code_parametre,", tiebreak=", endpoint DESC"),
        "flow_surveys": _silver_sql(
            "flow_surveys", "code_station", "substr(date_obs, 1, 10)",
            "code_station IS NOT NULL AND date_obs IS NOT NULL", as_date("date_obs"), "obs_date",
            "station_id, obs_date",
            "station_id, obs_date, code_campagne AS campaign_code, type_campagne AS campaign_type, "
            "CASE WHEN trim(code_ecoulement) IN ('1', '2', '3', '4') THEN trim(code_ecoulement) END AS flow_code, "
            "libelle_ecoulement AS flow_label, landed_day"),
        "bio": _silver_sql(
            f"(SELECT *, {trim_ws('code_indice')} AS index_code FROM bio_indices)", "code_station",
            "substr(date_operation, 1, 10)",
            "code_station IS NOT NULL AND code_indice IS NOT NULL AND date_operation IS NOT NULL",
            as_date("date_operation"), "operation_date", "station_id, index_code, operation_date",
            "station_id, index_code, operation_date, code_operation AS operation_code, "
            "libelle_indice AS index_label, resultat_indice AS value, code_qualification AS quality_code, landed_day",
            extra="code_indice,"),
        "withdrawals": _silver_sql(
            "withdrawals", "code_point_prelevement", "date_debut_periode",
            "code_point_prelevement IS NOT NULL AND date_debut_periode IS NOT NULL",
            as_date("date_debut_periode"), "period_start", "station_id, period_start",
            f"station_id AS point_id, period_start, {as_date('date_fin_periode')} AS period_end, "
            "CAST(annee AS INTEGER) AS year, volume AS volume_m3, code_usage AS usage_code, "
            "code_type_milieu AS environment, longitude, latitude, landed_day"),
    }


_REF = _reference_sql()
# DuckDB reference SQL for the other silver loads.
LOAD_HYDRO_OBSERVATIONS_SQL = _REF["hydro"]
LOAD_TEMPERATURE_OBSERVATIONS_SQL = _REF["temperature"]
LOAD_QUALITY_ANALYSES_SQL = _REF["quality"]
LOAD_FLOW_SURVEYS_SQL = _REF["flow_surveys"]
LOAD_BIO_INDICES_SQL = _REF["bio"]
LOAD_WITHDRAWALS_SQL = _REF["withdrawals"]
