"""What every landing changed in the stored silver tables.

Instead of merging landing after landing, the rows that each landing gives are
kept side by side and compared along their key, so the whole history is one
shuffle per table however many landings there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterlens.operators.dedup import keep_latest
from waterlens.plans import registry as REG
from waterlens.plans import silver as S

# Name of the load job of each silver observation table.
LOAD_JOBS = {"piezo": "load_piezo_observations", "hydro": "load_hydro_observations",
             "temperature": "load_temperature_observations", "quality": "load_quality_analyses",
             "flow_surveys": "load_flow_surveys", "bio_indices": "load_bio_indices", "withdrawals": "load_withdrawals"}


def table_landings(name: str, feed: DataFrame) -> tuple[DataFrame, list[str]]:
    """The silver rows that each landing alone gives, and the table's key."""
    table = S.SILVER_TABLES[name]
    key = list(table.output_key or table.key)
    rows = keep_latest(table.staged(feed), ["landed_day", *key], table.tiebreak)
    return rows.select(*S.SILVER_COLUMNS[name]), key


def station_table_landings(stations: DataFrame) -> tuple[DataFrame, list[str]]:
    """The station rows that each landing alone gives, and their key."""
    return (REG.station_landings(stations).select("source", "station_id", *S.STATION_COLUMNS, "landed_day"),
            ["source", "station_id"])


def merge_report(name: str, landings: DataFrame, key: list[str]) -> DataFrame:
    """Rows inserted, updated and unchanged by each landing of one table.

    A row is compared with the latest earlier landing that holds its key, all
    columns but the landing day, NULL equal to NULL.
    """
    compared = [c for c in landings.columns if c not in ("landed_day", *key)]
    row = F.struct(*compared)
    before = F.lag(row).over(Window.partitionBy(*key).orderBy("landed_day"))
    return (landings.select("landed_day", row.alias("__row"), before.alias("__before"))
            .groupBy(F.lit(name).alias("table_name"), "landed_day")
            .agg(F.count_if(F.col("__before").isNull()).alias("inserted"),
                 F.count_if(F.col("__before").isNotNull() & ~F.col("__row").eqNullSafe(F.col("__before")))
                 .alias("updated"),
                 F.count_if(F.col("__row").eqNullSafe(F.col("__before"))).alias("unchanged")))
