"""Iterative graph operators against plain Python on made-up graphs."""

from __future__ import annotations

import random

from waterlens.operators import graph as GR
from waterlens.plans.graphs import graph_metrics


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(7)
    nodes = [f"n{i:04d}" for i in range(400)]
    chain = [(nodes[i], nodes[i + 1]) for i in range(150)]            # a 150-hop path
    rand = [(rng.choice(nodes[200:]), rng.choice(nodes[200:])) for _ in range(150)]
    edges = chain + rand
    want = _union_find(nodes, edges)
    v = spark.createDataFrame([(n,) for n in nodes], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in GR.connected_components(v, e, max_rounds=20).collect()}
    assert got == want


def test_closure_depths(spark):
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("x", "c"), ("d", "b")], "child string, parent string")
    got = {(r.node, r.ancestor): r.depth for r in GR.transitive_closure(e, 10).collect()}
    assert got[("a", "d")] == 3 and got[("x", "b")] == 3 and ("b", "b") not in got
    assert {k for k in got if k[0] == "a"} == {("a", "b"), ("a", "c"), ("a", "d")}


def test_shortest_paths_and_triangles(spark):
    v = spark.createDataFrame([(x,) for x in "abcde"], "id string")
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "src string, dst string")
    d = {(r.source, r.target): r.dist for r in GR.shortest_path_lengths(v, e).collect()}
    assert d[("a", "d")] == 2 and d[("d", "b")] == 2 and ("a", "e") not in d and len(d) == 12
    assert GR.triangle_count(e).first()[0] == 1


def test_path_length_totals_equal_the_lengths_of_all_pairs(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(150)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(12)] + [(rng.choice(nodes[20:]), rng.choice(nodes[20:])) for _ in range(150)]
    v = spark.createDataFrame([(n,) for n in nodes], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    lengths = [r.dist for r in GR.shortest_path_lengths(v, e).collect()]
    assert GR.path_length_totals(v, e) == GR.path_length_totals(v, e, words=1) == (len(lengths), sum(lengths))
    assert GR.path_length_totals(v, e.limit(0)) == (0, 0)


def test_path_length_totals_count_vertices_with_the_same_neighbours(spark):
    edges = [(f"leaf{i % 7}-{i}", f"hub{i % 7}") for i in range(150)] + [(f"hub{i}", f"hub{i + 1}") for i in range(5)]
    edges += [(f"both{i}", hub) for i in range(70) for hub in ("hub0", "hub6")]
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in {x for edge in edges for x in edge} | {"alone"}], "id string")
    lengths = [r.dist for r in GR.shortest_path_lengths(v, e).collect()]
    assert GR.path_length_totals(v, e) == (len(lengths), sum(lengths))


def test_path_lengths_need_few_columns(spark, monkeypatch):
    widths, cut = [], GR._cut
    monkeypatch.setattr(GR, "_cut", lambda df: widths.append(len(df.columns)) or cut(df))
    edges = [(f"n{i}", f"n{i + 1}") for i in range(0, 2200, 2)]
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for edge in edges for x in edge], "id string")
    assert GR.path_length_totals(v, e) == (2200, 2200) and max(widths) < 10


def test_graph_metrics_do_not_join_the_lists_again(spark):
    v = spark.createDataFrame([("Unit", "1"), ("Parameter", "1"), ("Parameter", "2"), ("Unit", "2")], "label string, code string")
    e = spark.createDataFrame([("Parameter", "1", "Unit", "1"), ("Parameter", "2", "Unit", "1")],
                              "src_label string, src_code string, dst_label string, dst_code string")
    got = graph_metrics(v, e)
    assert "src_label" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert tuple(got.first()) == (4, 2, 2 / 6, 0.0, 2, 8 / 6)
