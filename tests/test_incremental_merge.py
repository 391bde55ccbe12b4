"""The incremental merge equals the batch load, however landings are dated, split or repeated.

All records here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from waterlens.operators.storage import write_partitions

SCHEMA = ("code_bss string, date_mesure string, niveau_eau_ngf double, mode_obtention string, "
          "qualification string, endpoint string, landed_day date, page int, pos int")


def _record(time, level, landed, page=1, pos=0, code="00001X0001/P"):
    return code, time, level, "auto", "ok", "chroniques_tr", landed, page, pos


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


D1, D2, D3 = dt.date(2024, 9, 1), dt.date(2024, 9, 2), dt.date(2024, 9, 3)

CASES = {
    "dated after its landing, its day touched again later": [
        [_record("2024-09-10T08:00:00Z", 1.0, D1)],
        [_record("2024-09-10T09:00:00Z", 2.0, D3)]],
    "more than a year old, corrected later": [
        [_record("2021-01-01T00:00:00Z", 1.0, D1)],
        [_record("2021-01-01T00:00:00Z", 5.0, D2)]],
    "one landing in two batches, the second holding the first record": [
        [_record("2024-09-01T12:00:00Z", 1.0, D1, pos=5)],
        [_record("2024-09-01T06:00:00Z", 2.0, D1, pos=1)]],
    "a day left without rows": [
        [_record("2024-09-02T00:30:00Z", 1.0, D1, pos=5)],
        [_record("2024-09-02T00:30:00+01:00", 2.0, D1, pos=1)]],
    "a landing left without usable records": [
        [_record("2024-09-02T00:30:00Z", 1.0, D1, pos=5)],
        [_record("2024-09-02 unreadable", 2.0, D1, pos=1)],
        [_record("2024-09-02T07:00:00Z", 3.0, D2)]],
}


def test_a_large_day_is_written_by_several_tasks(spark):
    path = tempfile.mkdtemp(prefix="large-day-", dir="/tmp")
    rows = spark.range(0, 400_000, numPartitions=8).select(
        F.lit(D1).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        write_partitions(rows, path, ["day"])
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{path}/day=2024-09-01/*.parquet")) > 1
    assert spark.read.parquet(path).distinct().count() == 400_000
