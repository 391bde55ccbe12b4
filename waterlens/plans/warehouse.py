"""The stored silver tables that analytics read.

Landed feeds are loaded once: each silver table is written by day, rows of a station together, with the records set aside
beside it. Jobs then read only the days and columns they ask for. A table is loaded again when its feeds have changed.

Set ``waterlens.lake.dir`` to keep the tables between sessions; without it they lie in the session's shared folder. With
``waterlens.lake.buckets`` above 0, tables are also bucketed by station, so that joins and aggregates on the station need
no shuffle. That takes so many files a day, so it suits lakes whose days hold gigabytes.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterlens.plans import measures as M
from waterlens.plans import silver as S
from waterlens.session import ensure_utc, shared_dir
from waterlens.sources.feeds import MEASUREMENT_FEEDS, Tables

LOADS: dict[str, Callable[[DataFrame], S.LoadResult]] = {
    "piezo": S.load_piezo, "hydro": S.load_hydro, "temperature": S.load_temperature, "quality": S.load_quality,
    "flow_surveys": S.load_flow_surveys, "bio_indices": S.load_bio_indices, "withdrawals": S.load_withdrawals}
#: Silver tables with readings for every day; the others hold few rows a day and are stored by month.
DAILY = ("piezo", "hydro", "temperature", "quality")


class SilverStore:
    """The stored silver tables of the landed feeds under ``root``."""

    def __init__(self, spark: SparkSession, root: str, lake_root: str | None = None, buckets: int | None = None):
        ensure_utc(spark)
        self.spark, self.feeds = spark, Tables(spark, root)
        self.lake = lake_root or spark.conf.get("waterlens.lake.dir", None) or (
            f"{shared_dir(spark)}/waterlens/lake-{spark.sparkContext.applicationId}")
        self.buckets = int(spark.conf.get("waterlens.lake.buckets", "0")) if buckets is None else buckets

    def silver(self, name: str) -> DataFrame:
        """A silver observation table, by its name in ``SILVER_TABLES``."""
        table = S.SILVER_TABLES[name]
        part, day = ("day", table.day) if name in DAILY else ("month", f"trunc({table.day}, 'month')")
        key = list(table.output_key or table.key)
        path = self._path(name, [table.feed])
        load = LOADS[name](self.feeds[table.feed])
        if not self._complete(f"{path}/quarantine"):
            load.quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
        stored = self._stored(load.silver.withColumn(part, F.expr(day)), f"{path}/table", part, key)
        return stored.select(*S.SILVER_COLUMNS[name])

    def quarantine(self, name: str) -> DataFrame:
        """The records set aside while a silver table was loaded."""
        self.silver(name)
        return self.spark.read.parquet(f"{self._path(name, [S.SILVER_TABLES[name].feed])}/quarantine")

    def measures(self, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """The canonical measures of all four measurement feeds; with dates, only from ``start`` to before ``end``.

        Only the days asked for are read.
        """
        feeds = [self.feeds[name] for name in MEASUREMENT_FEEDS]
        rows = M.merge_by_day(M.delivered_measures(*feeds))
        path = self._path("measures", MEASUREMENT_FEEDS)
        stored = self._stored(rows, f"{path}/table", "day", M.MEASURE_KEY)
        if start is not None:
            stored = stored.where(F.col("day") >= F.lit(start))
        if end is not None:
            stored = stored.where(F.col("day") < F.lit(end))
        return stored.select(*M.MEASURE_COLUMNS)

    def _stored(self, rows: DataFrame, path: str, part: str, key: Sequence[str]) -> DataFrame:
        """Write ``rows``, which loads have gathered by ``part``, unless that is done, and read them back."""
        if self.buckets:
            return self._bucketed(rows, path, part, key)
        if not self._complete(path):
            ordered = rows.sortWithinPartitions(part, *key)
            ordered.write.mode("overwrite").partitionBy(part).parquet(path)  # marks the table as complete
        return self.spark.read.schema(rows.schema).parquet(path)

    def _bucketed(self, rows: DataFrame, path: str, part: str, key: Sequence[str]) -> DataFrame:
        station = next(c for c in key if c in ("station_id", "station_code", "point_id"))
        rows = rows.select(*[c for c in rows.columns if c != part], part)
        table = f"waterlens_{hashlib.sha256(path.encode()).hexdigest()[:16]}_{self.buckets}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        path, complete = f"{path}-{self.buckets}", self._complete(f"{path}-{self.buckets}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({part}) "
                       f"CLUSTERED BY ({station}) SORTED BY ({station}) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        if not complete:
            rows.repartition(part).write.insertInto(table, overwrite=True)
        return self.spark.table(table)

    def _path(self, name: str, feeds: Sequence[str]) -> str:
        """A folder for the present state of the feeds: it changes with their size, file count or time of change."""
        state = []
        for feed in feeds:
            path = self._hadoop_path(f"{self.feeds.root.rstrip('/')}/{feed}.parquet")
            system = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            held = system.getContentSummary(path)
            state += [path.toString(), held.getLength(), held.getFileCount(), system.getFileStatus(path).getModificationTime()]
        return f"{self.lake}/silver/{name}/{hashlib.sha256(repr(state).encode()).hexdigest()[:16]}"

    def _complete(self, path: str) -> bool:
        mark = self._hadoop_path(f"{path}/_SUCCESS")
        return mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)

    def _hadoop_path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
