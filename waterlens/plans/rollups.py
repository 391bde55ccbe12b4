"""Daily, monthly and yearly statistics of every measured series, kept up to date landing by landing.

Delivered measures are stored as they land and never rewritten. A landing changes the months that it holds measures of,
however old they are: the latest deliveries of those months give their days and months anew in one shuffle, and the years
above them are put together from stored months. Nothing else is read or written. Of a period with a single measure, only
that measure is stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterlens.operators.dedup import keep_latest
from waterlens.operators.storage import is_complete
from waterlens.plans import measures as M
from waterlens.plans.timeseries import SERIES

MEASURE_KEY = [*SERIES, "ts"]
#: What the statistics of a period are made of; times are days since the epoch.
PARTS = ["n", "mean_ts", "mean_value", "var_ts", "var_value", "cov", "min_value", "max_value", "first", "last"]
ROLLUP_COLUMNS = [*SERIES, "grain", "period_start", "n", "mean_value", "sd", "min_value", "max_value", "first_value", "last_value",
                  "slope_per_day"]
STATE = "theme string, station_code string, parameter string, period_start date, n long, mean_ts double, mean_value double, " \
        "var_ts double, var_value double, cov double, min_value double, max_value double, first struct<ts: timestamp, value: double>, " \
        "last struct<ts: timestamp, value: double>, grain string, part date"


def landed_measures(level: DataFrame, flow: DataFrame, temp: DataFrame, lab: DataFrame) -> DataFrame:
    """Every usable delivered measure of the feeds, with its place in the deliveries."""
    rows = M.level_measures(level).unionByName(M.flow_measures(flow)).unionByName(M.temperature_measures(temp)).unionByName(M.lab_measures(lab))
    usable = F.col("value").isNotNull() & F.col("station_code").isNotNull() & F.col("ts").isNotNull()
    return rows.where(usable).select(*MEASURE_KEY, "value", "landed_day", "page", "pos", "__endpoint")


def period_parts(measures: DataFrame) -> DataFrame:
    """Statistics of every series, UTC day and calendar month; ``part`` is the month that a period lies in."""
    x, n = F.unix_micros("ts") / 8.64e10, F.count(F.lit(1))
    periods = F.array(F.struct(F.lit("day").alias("grain"), F.to_date("ts").alias("period_start")),
                      F.struct(F.lit("month").alias("grain"), F.col("month").alias("period_start")))
    return measures.select("*", F.inline(periods)).groupBy("month", *SERIES, "grain", "period_start").agg(
        n.alias("n"), F.avg(x).alias("mean_ts"), F.avg("value").alias("mean_value"), (F.var_pop(x) * n).alias("var_ts"),
        (F.var_pop("value") * n).alias("var_value"), (F.covar_pop(x, "value") * n).alias("cov"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.struct(F.min("ts").alias("ts"), F.min_by("value", "ts").alias("value")).alias("first"),
        F.struct(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")).alias("last")).withColumnRenamed("month", "part")


def _add(a: Column, b: Column) -> Column:
    """Statistics of two periods together."""
    n = a["n"] + b["n"]
    share, by_ts, by_value = a["n"] * b["n"] / n, b["mean_ts"] - a["mean_ts"], b["mean_value"] - a["mean_value"]
    return F.struct(
        n.alias("n"), (a["mean_ts"] + by_ts * b["n"] / n).alias("mean_ts"), (a["mean_value"] + by_value * b["n"] / n).alias("mean_value"),
        (a["var_ts"] + b["var_ts"] + by_ts * by_ts * share).alias("var_ts"),
        (a["var_value"] + b["var_value"] + by_value * by_value * share).alias("var_value"),
        (a["cov"] + b["cov"] + by_ts * by_value * share).alias("cov"), F.least(a["min_value"], b["min_value"]).alias("min_value"),
        F.greatest(a["max_value"], b["max_value"]).alias("max_value"), F.least(a["first"], b["first"]).alias("first"),
        F.greatest(a["last"], b["last"]).alias("last"))


def combined(parts: DataFrame, *keys: str | Column) -> DataFrame:
    """Add the statistics of several periods up; a group has one row per series and period, at most a year's days."""
    rows = F.array_sort(F.collect_list(F.struct("period_start", F.struct(*PARTS).alias("s"))))
    found = parts.groupBy(*SERIES, *keys).agg(F.transform(rows, lambda r: r["s"]).alias("all"))
    total = F.aggregate(F.slice("all", 2, F.size("all")), F.col("all")[0], _add)
    return found.withColumn("total", total).select(*[c for c in found.columns if c != "all"], "total.*")


def slope() -> Column:
    """Least-squares slope of value by day; NULL for a single measure."""
    return F.when(F.col("var_ts") > 0, F.col("cov") / F.col("var_ts"))


class SeriesRollups:
    """The stored statistics and the measures they come from, under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir
        self._measures, self._parts = f"{state_dir}/measures", f"{state_dir}/rollups"

    def merge(self, landed: DataFrame) -> None:
        """Take in landed measures (see ``landed_measures``). A repeated or interrupted merge ends in the same state."""
        landed = landed.withColumn("month", F.trunc("ts", "month"))
        content = landed.groupBy("month").agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*landed.columns))).collect()
        if not content:
            return
        months = sorted(r[0] for r in content)
        # named by its content, so that a repeated merge finds its measures stored
        batch = f"{self._measures}/batch={hashlib.sha256(repr(sorted(map(tuple, content))).encode()).hexdigest()[:16]}"
        if not is_complete(self.spark, batch):
            landed.write.mode("overwrite").partitionBy("month").parquet(batch)

        delivered = self._read(self._measures, landed.schema).where(F.col("month").isin(months)).select(*landed.columns)
        # a series' month stays together, so what follows needs no other shuffle, and few tasks write to the same month
        gathered = delivered.repartitionByRange("month", *SERIES)
        self._write(period_parts(keep_latest(gathered, ["month", *MEASURE_KEY], ("__endpoint",))))

        start, years = F.trunc("period_start", "year"), sorted({m.replace(month=1) for m in months})
        held = self.parts("month").where(F.trunc("part", "year").isin(years)).withColumn("start", start)
        whole = combined(held, "start").withColumnRenamed("start", "period_start")
        self._write(whole.withColumns({"grain": F.lit("year"), "part": F.col("period_start")}))

    def _write(self, parts: DataFrame) -> None:
        """Replace the stored periods of the grains and parts present; tasks write what they hold."""
        parts = parts.withColumns({c: F.when(F.col("n") > 1, F.col(c)) for c in PARTS if c not in ("n", "first")})
        (parts.sortWithinPartitions("grain", "part", *SERIES).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("grain", "part").parquet(self._parts))

    def _read(self, path: str, schema) -> DataFrame:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def parts(self, grain: str) -> DataFrame:
        """The stored statistics of one grain, as they add up."""
        return self._all_parts().where(F.col("grain") == grain)

    def _all_parts(self) -> DataFrame:
        rows, value = self._read(self._parts, self.spark.createDataFrame([], STATE).schema), F.col("first.value")
        single = {"mean_ts": F.unix_micros("first.ts") / 8.64e10, "last": F.col("first")} | dict.fromkeys(
            ("mean_value", "min_value", "max_value"), value) | dict.fromkeys(("var_ts", "var_value", "cov"), F.lit(0.0))
        return rows.withColumns({c: F.when(F.col("n") > 1, F.col(c)).otherwise(v) for c, v in single.items()})

    def table(self) -> DataFrame:
        """One row per series, grain ('day', 'month', 'year') and period."""
        rows = self._all_parts()
        sd = F.when(F.col("n") > 1, F.sqrt(F.col("var_value") / (F.greatest(F.col("n"), F.lit(2)) - 1)))
        return rows.withColumns({"sd": sd, "slope_per_day": slope(), "first_value": F.col("first.value"),
                                 "last_value": F.col("last.value")}).select(*ROLLUP_COLUMNS)

    def bucket_stats(self, theme: str, parameter: str, start: dt.date, end: dt.date) -> DataFrame:
        """Daily count, mean, minimum and maximum per station, without reading a measure."""
        return self._days(theme, parameter, start, end).select(
            "station_code", F.col("period_start").alias("day"), "n", "mean_value", "min_value", "max_value")

    def trends(self, theme: str, parameter: str, start: dt.date, end: dt.date) -> DataFrame:
        """Slope per day, fit and count per station over whole days, without reading a measure."""
        rows = combined(self._days(theme, parameter, start, end))
        fit = F.when((F.col("var_ts") > 0) & (F.col("var_value") > 0), F.col("cov") * F.col("cov") / F.col("var_ts") / F.col("var_value"))
        return rows.select("station_code", "n", slope().alias("slope_per_day"), fit.alias("r2"))

    def _days(self, theme: str, parameter: str, start: dt.date, end: dt.date) -> DataFrame:
        day = F.col("period_start")
        return self.parts("day").where(F.col("part") >= F.lit(start.replace(day=1))).where(
            (F.col("theme") == theme) & (F.col("parameter") == parameter) & (day >= F.lit(start)) & (day < F.lit(end)))
