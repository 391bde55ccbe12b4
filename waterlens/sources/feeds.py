"""The landed feed tables and the per-feed rules that drive landing and loading.

Each feed is one Parquet table of delivered records, in arrival order
``(landed_day, [endpoint,] page, pos)``. The spec below says which column holds
the station code and the date, which API and endpoint the rows belong to, which
fields a record must carry, and how far back a landing may reach.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Feed:
    table: str
    api: str | None            # fixed API name, or None when the `source` column holds it
    endpoint: str | None       # fixed endpoint, or None when the `endpoint` column holds it
    code: str                  # raw station / point code column
    date: str                  # date text column
    dedup_extra: tuple = ()    # further dedup key columns besides code and day
    whole_date: bool = False   # dedup on the whole date text instead of its day
    required: tuple = ()       # fields a record must carry (key presence: not NULL)
    lookback: dict = field(default_factory=dict)   # endpoint -> days
    station_source: str | None = None  # matching `stations.source`, None when `source` column

    def api_col(self) -> Column:
        return F.lit(self.api) if self.api else F.col("source")

    def endpoint_col(self) -> Column:
        return F.lit(self.endpoint) if self.endpoint else F.col("endpoint")

    def station_source_col(self) -> Column:
        return F.lit(self.station_source) if self.station_source else F.col("source")


# Endpoint lookbacks in days, by feed and endpoint.
FEEDS: dict[str, Feed] = {
    "level_records": Feed(
        "level_records", "piezo", None, "code_bss", "date_mesure",
        required=("code_bss", "date_mesure"),
        lookback={"chroniques_tr": 30, "chroniques": 365}, station_source="piezo"),
    "flow_records": Feed(
        "flow_records", "hydro", "observations_tr", "code_station", "date_obs",
        required=("code_station", "date_obs"),
        lookback={"observations_tr": 7}, station_source="hydro"),
    "temp_records": Feed(
        "temp_records", "temperature", "chronique", "code_station", "date_mesure_temp",
        whole_date=True, required=("code_station", "date_mesure_temp"),
        lookback={"chronique": 365}, station_source="temperature"),
    "lab_results": Feed(
        "lab_results", None, None, "station_code", "date_prelevement",
        dedup_extra=("code_parametre",), required=("station_code", "date_prelevement"),
        lookback={"analyse_pc": 180, "analyses": 365}, station_source=None),
    "flow_surveys": Feed(
        "flow_surveys", "onde", "observations", "code_station", "date_obs",
        required=("code_station", "date_obs"),
        lookback={"observations": 120}, station_source="onde"),
    "bio_indices": Feed(
        "bio_indices", "hydrobiologie", "indices", "code_station", "date_operation",
        dedup_extra=("code_indice",), required=(),
        lookback={"indices": 365}, station_source="hydrobio"),
    "withdrawals": Feed(
        "withdrawals", "prelevements", "chroniques", "code_point_prelevement", "date_debut_periode",
        whole_date=True, required=("code_point_prelevement", "date_debut_periode"),
        lookback={"chroniques": 365}, station_source=None),
}

MEASUREMENT_FEEDS = ("level_records", "flow_records", "temp_records", "lab_results")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
