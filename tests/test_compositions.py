"""Composite jobs recomputed in plain Python from the outputs of their (separately checked) parts."""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from waterlens import queries as Q


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def test_low_flow_watch_and_withdrawal_pressure(spark, root):
    from test_spatial_jobs import inside, parse

    import pyarrow.parquet as pq

    areas = pq.read_table(os.path.join(root, "areas.parquet")).to_pylist()
    deps = sorted((a["area_id"], parse(a["geom_wkt"])) for a in areas
                  if a["layer"] == "admin" and a["type_limite"] == "departement")
    dep_of = {}
    for s in Q.located(spark, root).filter("source = 'onde'").collect():
        hits = [i for i, g in deps if g and inside((s.longitude, s.latitude), g)]
        if hits:
            dep_of[s.station_id] = hits[0]
    want = {}
    for r in Q.load_flow_surveys(spark, root).collect():
        d = dep_of.get(r.station_id)
        if d is None:
            continue
        w = want.setdefault((d, r.campaign_code), [set(), 0, 0, 0])
        w[0].add(r.station_id)
        if r.flow_code is not None:
            w[1] += 1
            w[2] += r.flow_code == "3"
            w[3] += r.flow_code in ("2", "3")
    got = {(r.department_id, r.campaign_code): r for r in Q.low_flow_watch(spark, root).collect()}
    assert set(got) == set(want) and want
    for k, (sites, valid, dry, low) in want.items():
        g = got[k]
        assert (g.sites, g.valid) == (len(sites), valid)
        assert _close(g.dry_share, dry / valid if valid else None) and _close(g.low_flow_share, low / valid if valid else None)

    bodies = [(a["area_id"], parse(a["geom_wkt"]), a["superficie_km2"]) for a in areas if a["layer"] == "water_body"]
    wp = {}
    for r in Q.load_withdrawals(spark, root).collect():
        if r.longitude is None or r.latitude is None or not (-180 <= r.longitude <= 180 and -90 <= r.latitude <= 90):
            continue
        for aid, g, sup in bodies:
            if g and inside((r.longitude, r.latitude), g):
                w = wp.setdefault((aid, r.year), [set(), 0, None, sup])
                w[0].add(r.point_id)
                w[1] += 1
                if r.volume_m3 is not None:
                    w[2] = (w[2] or 0.0) + r.volume_m3
    got = {(r.area_id, r.year): r for r in Q.withdrawal_pressure_by_water_body(spark, root).collect()}
    assert set(got) == set(wp) and wp
    for k, (pts, n, vol, sup) in wp.items():
        g = got[k]
        assert (g.points, g.declarations) == (len(pts), n) and _close(g.total_volume_m3, vol)
        assert _close(g.volume_per_km2, vol / sup if vol is not None and sup else None)


def test_basin_aggregates_and_coverage(spark, root):
    georef = {(r.source, r.station_id): r.water_body_id for r in Q.georeference_stations(spark, root).collect()}
    import pyarrow.parquet as pq

    basin_of = {a["area_id"]: a["bassin_district"] for a in pq.read_table(os.path.join(root, "areas.parquet")).to_pylist()
                if a["layer"] == "water_body"}
    conv = {(r.theme, r.station_code, r.parameter, r.ts): r for r in Q.convert_units(spark, root).collect()}
    want = defaultdict(list)
    measures = Q.measures(spark, root).collect()
    for m in measures:
        body = georef.get((m.theme, m.station_code))
        basin = basin_of.get(body) if body else None
        if basin is None:
            continue
        if m.theme in ("quality_surface", "quality_groundwater"):
            c = conv[(m.theme, m.station_code, m.parameter, m.ts)]
            if c.status == "unknown":
                continue
            v = c.converted_value
        else:
            v = m.value
        want[(basin, m.theme, m.parameter, m.ts.date())].append(v)
    got = {(r.bassin_district, r.theme, r.parameter, r.day): r for r in Q.basin_aggregates(spark, root).collect()}
    assert set(got) == set(want)
    for k, vs in want.items():
        g = got[k]
        assert g.n == len(vs) and _close(g.mean_value, sum(vs) / len(vs)) and g.min_value == min(vs) and g.max_value == max(vs)

    import datetime as dt

    stations = Q.load_stations(spark, root).collect()
    by_source = defaultdict(set)
    for s in stations:
        by_source[s.source].add(s.station_id)
    lo, hi = dt.date(2024, 9, 1), dt.date(2024, 12, 31)
    rep, days, rows, complete = defaultdict(set), defaultdict(set), defaultdict(int), defaultdict(int)
    for m in measures:
        if m.station_code in by_source.get(m.theme, ()) and lo <= m.ts.date() <= hi:
            rep[m.theme].add(m.station_code)
            days[m.theme].add((m.station_code, m.ts.date()))
            rows[m.theme] += 1
            complete[m.theme] += m.quality is not None
    got = {r.source: r for r in Q.coverage_metrics(spark, root).collect()}
    assert set(got) == set(by_source)
    for src, ids in by_source.items():
        g = got[src]
        assert (g.stations, g.reporting, g.station_days) == (len(ids), len(rep[src]), len(days[src]))
        assert _close(g.station_day_share, len(days[src]) / (len(ids) * 122))
        assert _close(g.complete_share, complete[src] / rows[src] if rows[src] else None)


def test_similar_stations(spark, root):
    georef = {r.station_id: r.water_body_id for r in Q.georeference_stations(spark, root).collect()
              if r.source == "quality_groundwater" and r.water_body_id is not None}
    props, meths = defaultdict(set), defaultdict(set)
    for r in Q.load_quality_analyses(spark, root).filter(F.col("source") == "quality_groundwater").collect():
        if r.station_id in georef:
            props[r.station_id].add(r.parameter_code)
            if r.method_code is not None:
                meths[r.station_id].add(r.method_code)
    want = {}
    for a in georef:
        for b in georef:
            if a != b and georef[a] == georef[b]:
                sp, sm = props[a] & props[b], meths[a] & meths[b]
                if sp and sm:
                    want[(a, b)] = (georef[a], sorted(sp), sorted(sm))
    got = {(r.station_a, r.station_b): (r.water_body_id, list(r.shared_properties), list(r.shared_methods))
           for r in Q.similar_stations(spark, root).collect()}
    assert got == want and want


def test_graph_metrics(spark, root):
    edges = {(f"{r.src_label}:{r.src_code}", f"{r.dst_label}:{r.dst_code}") for r in Q.thesaurus_graph(spark, root).collect()}
    from waterlens.plans import graphs as GP

    vertices = {f"{r.label}:{r.code}" for r in GP.thesaurus_vertices(Q._t(spark, root).code_lists).collect()}
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    e = sum(len(n) for n in adj.values()) // 2
    v = len(vertices)
    tri = sum(1 for a in adj for b in adj[a] for c in adj[b] if a < b < c and c in adj[a])
    triples = sum(len(n) * (len(n) - 1) / 2 for n in adj.values())
    dist_sum = pairs = 0
    comps, seen = 0, set()
    for s in vertices:
        if s not in seen:
            comps += 1
        d = {s: 0}
        q = deque([s])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in d:
                    d[y] = d[x] + 1
                    q.append(y)
        if s not in seen:
            seen |= set(d)
        dist_sum += sum(d.values())
        pairs += len(d) - 1
    g = Q.graph_metrics(spark, root).first()
    assert (g.vertices, g.edges, g.components) == (v, e, comps)
    assert _close(g.density, 2 * e / (v * (v - 1))) and _close(g.transitivity, 3 * tri / triples if triples else 0.0)
    assert _close(g.mean_path_length, dist_sum / pairs)


def test_station_summary_and_profiles(spark, root):
    import datetime as dt

    from test_spatial_jobs import hav

    located = Q.located(spark, root).collect()
    georef = {(r.source, r.station_id): r.water_body_id for r in Q.georeference_stations(spark, root).collect()}
    similar = defaultdict(int)
    for r in Q.similar_stations(spark, root).collect():
        similar[r.station_a] += 1
    main = {"piezo": "level", "hydro": "flow", "temperature": "temperature", "quality_surface": "7340",
            "quality_groundwater": "7340"}
    keys = {(s.source, s.station_id) for s in located}
    ms = defaultdict(list)
    for m in Q.measures(spark, root).collect():
        if (m.theme, m.station_code) in keys:
            ms[(m.theme, m.station_code)].append(m)
    as_of, week = dt.datetime(2025, 1, 1), dt.datetime(2024, 12, 25)
    got = {(r.source, r.station_id): r for r in Q.station_summary(spark, root).collect()}
    assert set(got) == keys
    for s in located:
        k = (s.source, s.station_id)
        rows = [m for m in ms[k] if m.ts < as_of]
        mains = [m for m in rows if m.parameter == main.get(s.source)]
        g = got[k]
        last = max(mains, key=lambda m: m.ts) if mains else None
        assert (g.last_ts, g.last_value) == ((last.ts, last.value) if last else (None, None))
        wk = [m for m in mains if m.ts >= week]
        if len({m.ts for m in wk}) >= 2:
            xs = [(m.ts - as_of).total_seconds() / 86400 for m in wk]
            ys = [m.value for m in wk]
            mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
            slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
            assert math.isclose(g.trend_7d, slope, rel_tol=1e-6, abs_tol=1e-9)
        else:
            assert g.trend_7d is None
        assert g.aquifer_id == georef.get(k)
        assert g.properties == (len({m.parameter for m in rows}) if rows else None)
        assert g.similar == (similar.get(s.station_id, 0) if s.source == "quality_groundwater" else 0)
        nb = sum(1 for o in located if (o.source, o.station_id) != k
                 and hav((s.longitude, s.latitude), (o.longitude, o.latitude)) <= 10.0)
        assert g.neighbours == nb

    prof = {(r.source, r.station_id): r for r in Q.station_profiles(spark, root).collect()}
    assert set(prof) == keys
    lo = dt.datetime(2024, 12, 2)
    for s in located:
        k = (s.source, s.station_id)
        p = prof[k]
        recent = sorted((m.ts, m.parameter, m.value) for m in ms[k] if lo <= m.ts < as_of)
        assert [(x.ts, x.parameter, x.value) for x in p.recent] == recent
        assert list(p.properties) == sorted({m.parameter for m in ms[k]})
        nbs = sorted((hav((s.longitude, s.latitude), (o.longitude, o.latitude)), o.source, o.station_id)
                     for o in located if (o.source, o.station_id) != k)
        nbs = [(src, sid) for d, src, sid in nbs if d <= 10.0]
        assert [(x.source, x.station_id) for x in p.neighbours] == nbs
