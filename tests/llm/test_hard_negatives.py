"""Hard negatives against all inner products. The vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from waterlens.llm import hard_negatives
from waterlens.llm.hard_negatives import bit_planes, inner_products, mine_hard_negatives, subset_sums

SCHEMA = "vec_id long, label int, embedding array<double>, score int, list string"


def expected(rows: list[tuple], anchors: set) -> list[tuple]:
    best = {}
    for vec_id, label, vector, *_ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            best[vec_id] = min(best.get(vec_id, row), row)
    found = []
    for anchor in anchors & set(best):
        label, vector = best[anchor]
        scores = {k: sum(a * b for a, b in zip(vector, v)) for k, (_, v) in best.items()}
        order = sorted(best, key=lambda k: (-scores[k], k))
        for positive in [k for k in order if best[k][0] == label and k != anchor][:5]:
            top = scores[positive]
            others = [k for k in order if best[k][0] != label and 50 * top <= 100 * scores[k] <= 95 * top][:3]
            found += [(anchor, positive, n, k, top, scores[k]) for n, k in enumerate(others, 1)]
    return sorted(found)


@pytest.mark.parametrize("width, large", [(1, 3), (13, 300), (64, 1 << 20)])
def test_table_lookups_are_inner_products(width, large):
    rng = np.random.default_rng(width)
    rows, anchors = rng.integers(-large, large, (50, width)), rng.integers(-large, large, (7, width))
    assert (inner_products(subset_sums(anchors), bit_planes(rows)) == rows @ anchors.T).all()


@pytest.mark.parametrize("block", [hard_negatives.ANCHOR_BLOCK, 9])
def test_equal_brute_force_with_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    rows = [(k, int(rng.integers(4)), (centres[k % 4] + rng.normal(size=12) * 0.6).tolist(), 0, "x") for k in range(300)]
    rows += [(k, *rows[k][1:]) for k in (0, 10, 11)] + [(20, 9, rows[21][2], 0, "x")]  # repeated, and one id with two vectors
    rows += [(300 + k, 1, rows[5][2], 0, "tie") for k in range(8)]
    rows += [(400, None, rows[1][2], 0, ""), (401, 1, None, 0, ""), (None, 1, rows[1][2], 0, ""), (402, 1, [None] * 12, 0, ""),
             (403, 1, [float("nan")] * 12, 0, ""), (404, 1, [float("inf")] * 12, 0, ""), (405, 1, [0.0] * 12, 0, ""), (406, 2, [5.0] * 3, 0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(table, table.where(F.col("vec_id") % 10 == 0))
    want = expected(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})
    assert want and sorted(map(tuple, got.collect())) == want


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, 1, [1.0], 0, "")], SCHEMA)
    assert mine_hard_negatives(table, table.limit(0)).count() == 0
    assert mine_hard_negatives(table, table).count() == 0
    assert mine_hard_negatives(table.limit(0), table).count() == 0
