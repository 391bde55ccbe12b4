"""Jobs that read raw responses and keep histories, against plain-Python recomputations."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from waterlens import queries as Q
from waterlens.functions.geometry import EARTH_RADIUS_KM
from waterlens.operators.spatial_join import point_pairs_within
from waterlens.plans.pages import load_pages
from waterlens.plans.registry import VERSIONED


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(data_dir, request):
    return os.path.join(data_dir, request.param)


def _km(lon1, lat1, lon2, lat2):
    a, b, c, d = map(math.radians, (lon1, lat1, lon2, lat2))
    h = math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_point_pairs_cross_the_date_line_and_the_poles(spark):
    places = [("a", 179.99, 0.0), ("b", -179.99, 0.0), ("c", 10.0, 89.99), ("d", -170.0, 89.99), ("e", 0.0, -90.0),
              ("f", 120.0, -89.99), ("g", 2.0, 48.0), ("h", 2.01, 48.0), ("i", 5.0, 48.0)]
    left = spark.createDataFrame(places, "a string, lon_a double, lat_a double")
    right = spark.createDataFrame(places, "b string, lon_b double, lat_b double")
    for km in (0.0, 3.0, 250.0, 20100.0):
        got = {(r.a, r.b) for r in point_pairs_within(left, right, km).collect()}
        assert got == {(p[0], q[0]) for p in places for q in places if _km(*p[1:], *q[1:]) <= km}


def test_filled_days(spark, root):
    t = Q.measures(spark, root).filter(F.col("theme").isin("piezo", "hydro", "temperature"))
    days = defaultdict(lambda: defaultdict(list))
    for r in t.select("theme", "station_code", "parameter", F.to_date("ts").alias("d"), "value").collect():
        days[tuple(r)[:3]][r.d].append(r.value)
    want = {}
    for key, by_day in days.items():
        known = sorted(by_day)
        mean = {d: math.fsum(v) / len(v) for d, v in by_day.items()}
        for a, b in zip(known, known[1:] + [None]):
            want[(*key, a)] = (mean[a], True, 0)
            for k in range(1, (b - a).days if b else 1):
                want[(*key, a + timedelta(k))] = (
                    mean[a] + (mean[b] - mean[a]) * k / (b - a).days, False, (b - a).days)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in Q.fill_daily_series(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][1:] == w[1:] and math.isclose(got[k][0], w[0], rel_tol=1e-9, abs_tol=1e-9)
               for k, w in want.items())


def test_station_versions(spark, root):
    rows = Q.station_history(spark, root).orderBy("source", "station_id", "version").collect()
    current = {(r.source, r.station_id): r for r in Q.load_stations(spark, root).collect()}
    assert {(r.source, r.station_id) for r in rows} == set(current)
    for before, r in zip([None, *rows], rows):
        if r.version == 1:
            assert r.changed == []
        else:
            assert before.valid_to == r.valid_from and before.version == r.version - 1
            assert r.changed == sorted(c for c in VERSIONED if before[c] != r[c]) != []
        if r.valid_to is None:
            last = current[r.source, r.station_id]
            assert [r[c] for c in VERSIONED] == [last[c] for c in VERSIONED]


def test_completed_positions(spark, root):
    stations = {(r.source, r.station_id): r for r in Q.load_stations(spark, root).collect()}
    rows = Q.complete_station_positions(spark, root).collect()
    assert len(rows) == len(stations)
    for r in rows:
        own = stations[r.source, r.station_id]
        assert (r.origin == "delivered") == own.valid_coordinates
        if own.valid_coordinates:
            assert (r.longitude, r.latitude) == (own.longitude, own.latitude)
        assert (r.origin == "none") == (r.longitude is None)
    offsets = sorted(r.offset_m for r in rows if r.offset_m is not None)
    assert not offsets or offsets[len(offsets) // 2] < 2  # the registry rounds to the metre


def test_merge_report_adds_up(spark, root, tmp_path):
    rows = Q.silver_merge_report(spark, root, str(tmp_path)).collect()
    tables = {r.table_name for r in rows}
    assert len(tables) == 8 and len({(r.table_name, r.landed_day) for r in rows}) == len(rows)
    for name in tables:
        stored, job = spark.read.parquet(f"{tmp_path}/silver/{name}"), getattr(Q, name)(spark, root)
        assert stored.count() == sum(r.inserted for r in rows if r.table_name == name)
        assert job.exceptAll(stored.select(job.columns)).isEmpty()


def test_graph_has_no_loose_ends(spark, root, tmp_path):
    nodes = Q.knowledge_graph_export(spark, root, str(tmp_path))
    relations = spark.read.parquet(f"{tmp_path}/relations")
    ids = nodes.select("id")
    assert ids.distinct().count() == nodes.count()
    for end in ("src", "dst"):
        assert relations.join(ids, relations[end] == ids.id, "left_anti").isEmpty()
    assert nodes.filter("label = 'Observation'").count() == Q.measures(spark, root).count()


def test_summary_by_source_agrees_with_the_station_summary(spark, root):
    plain = {(r.source, r.station_id): r for r in Q.station_summary(spark, root).collect()}
    rows = Q.station_summary_by_source(spark, root).collect()
    first = {"piezo": "level", "hydro": "flow", "temperature": "temperature", "quality_surface": "7340",
             "quality_groundwater": "7340"}
    compared = [r for r in rows if first[r.source] == r.parameter]
    assert len(compared) == sum(s in first for s, _ in plain)
    for r in compared:
        p = plain[r.source, r.station_id]
        assert (r.last_ts, r.last_value, r.neighbours, r.similar) == (p.last_ts, p.last_value, p.neighbours, p.similar)


def test_page_bodies(spark):
    # made-up response bodies for the test
    level = {"code_bss": " 00001x0001/f", "date_mesure": "2024-09-01T00:00:00Z", "niveau_eau_ngf": "12.5"}
    pages = [(1, json.dumps({"count": 1, "data": [level]})),
             (2, json.dumps({"data": [{"niveau_eau_ngf": 13, "date_mesure": level["date_mesure"],
                                       "code_bss": "00001X0001/F"}, 7, {"niveau_eau_ngf": 1}]}, indent=2)),
             (3, "[1]"), (4, '{"data": 5}'), (5, '{"data": [{'), (6, None), (7, "<html/>")]
    df = spark.createDataFrame([(i, "piezo", "chroniques", date(2024, 9, 2), 1, b) for i, b in pages],
                               "response_id long, api string, endpoint string, landed_day date, page int, body string")
    load = load_pages(df)
    assert [(r.station_code, r.value) for r in load.measures.collect()] == [("00001X0001/F", 13.0)]
    assert {r.response_id: r.reason for r in load.rejected_pages.collect()} == {
        3: "not_object", 4: "no_data_list", 5: "not_json", 6: "not_json", 7: "not_json"}
    assert sorted((r.position, r.reason) for r in load.rejected_records.collect()) == [
        (1, "not_object"), (2, "missing_key")]


def _document(crs, *features):
    members = "".join(
        f"<w:member><e:f><e:code>{c}</e:code><e:nom> {n} </e:nom><e:geom><g:Polygon srsName='{crs}'><g:exterior>"
        f"<g:LinearRing><g:posList>{p}</g:posList></g:LinearRing></g:exterior></g:Polygon></e:geom></e:f></w:member>"
        for c, n, p in features)
    return f"<w:FeatureCollection xmlns:w='urn:w' xmlns:e='urn:e' xmlns:g='urn:g'>{members}</w:FeatureCollection>"


def test_observation_graph_models_every_measure(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    edges = Q.observation_graph(spark, root)
    results = edges.filter("type = 'hasResult'")
    assert results.count() == results.select("src").distinct().count() == Q.measures(spark, root).count()
    assert edges.distinct().count() == edges.count()
