"""The stored silver tables: equal to the loads, read by day, joined by station without a shuffle."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from waterlens import queries as Q
from waterlens.functions.codes import normalize_code, trim_all
from waterlens.plans import measures as M
from waterlens.plans import timeseries as T
from waterlens.plans.warehouse import LOADS, SilverStore
from waterlens.sources.feeds import MEASUREMENT_FEEDS


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def store(spark, root):
    return SilverStore(spark, root)


def rows(df):
    """Rows in a fixed order, numbers to eight digits."""
    return sorted(repr([float(f"{v:.8g}") if isinstance(v, float) else v for v in row]) for row in df.collect())


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("name", sorted(LOADS))
def test_stored_tables_equal_loads(store, name):
    load = LOADS[name](store.feeds[{"piezo": "level_records", "hydro": "flow_records", "temperature": "temp_records",
                                    "quality": "lab_results"}.get(name, name)])
    assert rows(store.silver(name)) == rows(load.silver.select(*store.silver(name).columns))
    assert rows(store.quarantine(name)) == rows(load.quarantine)


def test_only_the_days_asked_for_are_read(store):
    start, end = dt.date(2024, 12, 2), dt.date(2025, 1, 1)
    trends = T.level_trends(store.measures(start, end), days=30)
    assert re.search(r"PartitionFilters: \[[^\]]*day#\d+ >= 2024-12-02", plan(trends))
    every = M.canonical_measures(*[store.feeds[name] for name in MEASUREMENT_FEEDS])
    assert rows(trends) == rows(T.level_trends(every, days=30))
    assert rows(store.measures()) == rows(every)


def test_tables_are_loaded_again_when_feeds_change(spark, tmp_path, root):
    landed = spark.read.parquet(f"{root}/withdrawals.parquet")
    days = sorted(r[0] for r in landed.select("landed_day").distinct().collect())
    first = landed.where(F.col("landed_day") < days[len(days) // 2])
    first.write.parquet(f"{tmp_path}/feeds/withdrawals.parquet")
    store = SilverStore(spark, f"{tmp_path}/feeds", f"file://{tmp_path}/lake")
    before = set(store.silver("withdrawals").inputFiles())
    assert set(store.silver("withdrawals").inputFiles()) == before
    landed.subtract(first).write.mode("append").parquet(f"{tmp_path}/feeds/withdrawals.parquet")
    after = store.silver("withdrawals")
    assert not before & set(after.inputFiles())
    assert rows(after) == rows(LOADS["withdrawals"](landed).silver)


def test_bucketed_tables_join_without_shuffle(spark, root, store, tmp_path):
    bucketed = SilverStore(spark, root, f"file://{tmp_path}", buckets=3).silver("withdrawals")
    assert rows(bucketed) == rows(store.silver("withdrawals"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        total = bucketed.groupBy("point_id").agg(F.sum("volume_m3").alias("total"))
        shares = bucketed.join(total, "point_id").select("point_id", "period_start", "volume_m3", "total")
        assert "Exchange" not in plan(shares)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_loads_do_not_sort_input_files(spark):
    """Sorting whole files before the shuffle spills on large feeds; gathered parts are small."""
    level = spark.createDataFrame(
        [("AAA", f"2024-12-{day}", None, 1.0, None, None, dt.date(2024, 12, 31), "chroniques", 1, day) for day in range(10, 30)],
        "code_bss string, date_mesure string, timestamp_mesure long, niveau_eau_ngf double, mode_obtention string, "
        "qualification string, landed_day date, endpoint string, page int, pos int")
    for load, shuffles in ((LOADS["piezo"](level).silver, 2), (M.canonical_measures(level, None, None, None), 1)):
        parts = load._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
        assert len(parts) == shuffles + 1 and "Sort" not in parts[-1] and "WindowGroupLimit" not in parts[-1]
        assert load.count() == 20


def test_loads_read_codes_and_times_once(spark, store):
    """A filter on a parsed column would parse every record twice."""
    level = store.feeds.level_records
    for load in (LOADS["piezo"](level).silver, M.canonical_measures(level, None, None, None)):
        steps = load._jdf.queryExecution().executedPlan().toString().splitlines()
        assert sum("RLIKE" in step for step in steps) == 1
        assert not any("RLIKE" in step for step in steps if "Filter" in step)


def test_stored_rows_are_sorted_once(store):
    """Merged rows are in the order of the stored table already."""
    level = store.feeds.level_records
    silver = LOADS["piezo"](level).silver.sortWithinPartitions("day", "station_id", "timestamp")
    measures = M.merge_by_day(M.delivered_measures(level, None, None, None)).sortWithinPartitions("day", *M.MEASURE_KEY)
    for rows_to_store, sorts in ((silver, 2), (measures, 1)):
        assert len(re.findall(r"\bSort \[", rows_to_store._jdf.queryExecution().executedPlan().toString())) == sorts


def test_codes_with_and_without_outer_space(spark):
    """The codes are made up for the test."""
    codes = ["AB1/X", "ab1", " AB1 ", "AB\n", "ABC\n", "A B", " AB", "AB", "", None, "ßa", "A\x1cB\x1c", "x`{~"]
    got = spark.createDataFrame([(c,) for c in codes], "c string").select(normalize_code("c"), trim_all("c")).collect()
    assert [r[0] for r in got] == ["AB1/X", "AB1", "AB1", None, "ABC", "A B", None, None, None, None, "SSA", "A\x1cB", "X`{~"]
    assert [r[1] for r in got] == ["AB1/X", "ab1", "AB1", "AB", "ABC", "A B", "AB", "AB", "", None, "ßa", "A\x1cB", "x`{~"]


def test_only_the_sources_asked_for_are_loaded(spark, tmp_path):
    """Stations and readings are made up for the test; no other feed has landed."""
    day = dt.date(2024, 12, 31)
    spark.createDataFrame(
        [("AAA", "2024-12-31T20:00:00Z", None, 1.0, None, None, day, "chroniques", 1, 1)],
        "code_bss string, date_mesure string, timestamp_mesure long, niveau_eau_ngf double, mode_obtention string, "
        "qualification string, landed_day date, endpoint string, page int, pos int").write.parquet(f"{tmp_path}/level_records.parquet")
    spark.createDataFrame(
        [("piezo", code, None, 2.0, 45.0, None, None, None, None, None, dt.datetime(2024, 1, 1), day) for code in ("AAA", "BBB")],
        "source string, station_code string, station_name string, longitude double, latitude double, altitude double, water_course string, "
        "aquifer_name string, manager string, depth_m double, date_maj timestamp, landed_day date").write.parquet(f"{tmp_path}/stations.parquet")
    got = Q.station_freshness(spark, str(tmp_path), sources=("piezo",)).collect()
    assert [(r.station_id, r.hours_since, r.stale) for r in got] == [("AAA", 4.0, False), ("BBB", None, True)]
