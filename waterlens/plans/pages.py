"""Measures read back from stored API response bodies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterlens.operators.partial_upsert import supplied
from waterlens.plans import measures as M

# Record fields that the measure rules read, with their types, per api.
PAGE_FIELDS = {
    "piezo": {"code_bss": "string", "date_mesure": "string", "timestamp_mesure": "bigint",
              "niveau_eau_ngf": "double", "qualification": "string"},
    "hydro": {"code_station": "string", "date_obs": "string", "debit": "double", "hauteur_eau": "double",
              "qualite_obs": "string"},
    "temperature": {"code_station": "string", "date_mesure_temp": "string", "heure_mesure_temp": "string",
                    "resultat": "double", "symbole_unite": "string", "code_qualification": "string"},
    "quality_surface": {"code_station": "string", "date_prelevement": "string", "code_parametre": "string",
                        "resultat": "double", "symbole_unite": "string", "code_qualification": "string"},
    "quality_groundwater": {"code_bss": "string", "date_debut_prelevement": "string", "code_parametre": "string",
                            "resultat": "double", "symbole_unite": "string", "code_qualification": "string"},
}
# The laboratory endpoints name station and date differently; measures use one name.
PAGE_RENAMES = {
    "quality_surface": {"code_station": "station_code"},
    "quality_groundwater": {"code_bss": "station_code", "date_debut_prelevement": "date_prelevement"},
}
PAGE_RULES = {"piezo": M.level_measures, "hydro": M.flow_measures, "temperature": M.temperature_measures,
              "quality_surface": M.lab_measures, "quality_groundwater": M.lab_measures}


@dataclass
class PageLoad:
    """Measures of the accepted pages, and what was set aside on the way."""

    measures: DataFrame
    rejected_pages: DataFrame
    rejected_records: DataFrame


def _parsed(pages: DataFrame) -> DataFrame:
    """Pages with their ``data`` list as an array of variants, and why a body is unusable."""
    body = F.try_parse_json("body")
    listed = F.try_variant_get(body, "$.data", "array<variant>")
    reason = (F.when(body.isNull(), "not_json")
              .when(~F.schema_of_variant(body).startswith("OBJECT"), "not_object")
              .when(listed.isNull(), "no_data_list"))
    return pages.withColumn("records", listed).withColumn("reason", reason)


def load_pages(pages: DataFrame) -> PageLoad:
    """Every measurement in the stored bodies, one row per theme, station, parameter and time.

    A body counts when it is a JSON object with a ``data`` list; others are set
    aside whole. List elements that are not objects and records without station,
    readable time or (laboratory) parameter are set aside singly. Of repeated
    measurements the latest landing wins, then the largest page, response and
    list position.
    """
    parsed = _parsed(pages)
    rejected = parsed.filter(F.col("reason").isNotNull()).select(
        "response_id", "api", "endpoint", "landed_day", "page", "reason", "body")
    records = parsed.filter(F.col("reason").isNull()).select(
        "response_id", "api", "endpoint", "landed_day", "page", F.posexplode("records").alias("position", "record"))
    is_object = F.coalesce(F.schema_of_variant("record").startswith("OBJECT"), F.lit(False))
    place = F.struct("response_id", "position")
    bad = [records.filter(~is_object).select("api", "landed_day", "page", place.alias("pos"),
                                             F.lit("not_object").alias("reason"))]
    shaped = []
    for api, fields in PAGE_FIELDS.items():
        names = PAGE_RENAMES.get(api, {})
        one = records.filter((F.col("api") == api) & is_object).select(
            "landed_day", "page", place.alias("pos"), "endpoint", F.col("api").alias("source"),
            *[F.try_variant_get("record", f"$.{f}", kind).alias(names.get(f, f)) for f, kind in fields.items()])
        rows = PAGE_RULES[api](one)
        usable = F.col("station_code").isNotNull() & F.col("ts").isNotNull() & F.col("parameter").isNotNull()
        shaped.append(rows.filter(usable))
        bad.append(rows.filter(~usable).select(F.lit(api).alias("api"), "landed_day", "page", "pos",
                                               F.lit("missing_key").alias("reason")).distinct())
    merged, set_aside = shaped[0], bad[0]
    for df in shaped[1:]:
        merged = merged.unionByName(df)
    for df in bad[1:]:
        set_aside = set_aside.unionByName(df)
    return PageLoad(M.merge_measures(merged), rejected,
                    set_aside.select("api", "landed_day", "page", "pos.response_id", "pos.position", "reason"))


# Record fields behind the columns of the partial table, per api.
PARTIAL_FIELDS = {
    "piezo": {"value": "niveau_eau_ngf", "quality": "qualification"},
    "hydro": {"value": "debit", "height": "hauteur_eau", "quality": "qualite_obs"},
} | dict.fromkeys(("temperature", "quality_surface", "quality_groundwater"),
                  {"value": "resultat", "unit": "symbole_unite", "quality": "code_qualification"})
PARTIAL_COLUMNS = {"value": "double", "height": "double", "unit": "string", "quality": "string"}
PARTIAL_KEY = ["api", "station_code", "parameter_code", "ts", "month"]


@dataclass
class PartialRecords:
    """Updates of single fields, and the bodies and records that hold none."""

    updates: DataFrame
    rejected_pages: DataFrame
    rejected_records: DataFrame


def partial_records(pages: DataFrame) -> PartialRecords:
    """Every record in the stored bodies as an update of the fields that it carries.

    A body is a JSON list, or an object whose ``data`` is one. Records need a station, a readable time and, from a
    laboratory, a parameter; a value they may lack. ``arrived`` orders the updates.
    """
    body = F.try_parse_json("body")
    listed = F.coalesce(F.try_variant_get(body, "$.data", "array<variant>"), F.try_variant_get(body, "$", "array<variant>"))
    parsed = pages.withColumn("records", listed)
    records = parsed.where("records is not null").select(
        "response_id", "api", "endpoint", "landed_day", "page", F.posexplode("records").alias("position", "record"))
    is_object = F.coalesce(F.schema_of_variant("record").startswith("OBJECT"), F.lit(False))
    updates, rejected = None, records.where(~is_object)
    for api, fields in PAGE_FIELDS.items():
        names, carried = PAGE_RENAMES.get(api, {}), PARTIAL_FIELDS[api]
        settings = [supplied(F.try_variant_get("record", f"$.{carried.get(c, c)}", kind),
                             F.try_variant_get("record", f"$.{carried[c]}", "variant").isNotNull() if c in carried else F.lit(False)).alias(c)
                    for c, kind in PARTIAL_COLUMNS.items()]
        rows = records.where((F.col("api") == api) & is_object).select(
            "landed_day", "page", F.struct("response_id", "position", "record", *settings).alias("pos"), "endpoint", F.col("api").alias("source"),
            *[F.try_variant_get("record", f"$.{f}", kind).alias(names.get(f, f)) for f, kind in fields.items()])
        rows = PAGE_RULES[api](rows).where(F.col("parameter").isNull() | (F.col("parameter") != "height") | (F.col("theme") != "hydro"))
        usable = F.col("station_code").isNotNull() & F.col("ts").isNotNull() & F.col("parameter").isNotNull()
        code = F.col("parameter") if api.startswith("quality") else F.lit("")
        found = rows.where(usable).select(
            F.lit(api).alias("api"), "station_code", code.alias("parameter_code"), "ts", F.trunc("ts", "month").alias("month"),
            F.struct("landed_day", "page", "pos.response_id", "pos.position").alias("arrived"), *(f"pos.{c}" for c in PARTIAL_COLUMNS))
        updates = found if updates is None else updates.unionByName(found)
        rejected = rejected.unionByName(rows.where(~usable).select(
            "pos.response_id", F.lit(api).alias("api"), F.col("__endpoint").alias("endpoint"), "landed_day", "page", "pos.position", "pos.record"))
    return PartialRecords(updates, parsed.where("records is null").drop("records"),
                          rejected.withColumn("record", F.to_json("record")))
