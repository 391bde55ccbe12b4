"""The tables that jobs store beside their result, read back."""

from __future__ import annotations

import os

import pytest

from waterlens import queries as Q


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("job, table", [("georeference_stations", "located_stations"), ("parse_layer_features", "layer_features"),
                                        ("flag_outliers", "quality_flags"), ("thesaurus_graph", "edges"), ("sensor_graph", "edges")])
def test_results_are_stored(spark, root, tmp_path, job, table):
    result = getattr(Q, job)(spark, root, lake_root=f"file://{tmp_path}")
    assert result.count() == spark.read.parquet(f"file://{tmp_path}/{table}").count() > 0


def test_graph_vertices_are_the_ends_of_edges(spark, root, tmp_path):
    edges = Q.sensor_graph(spark, root, f"file://{tmp_path}").collect()
    vertices = {r.id: r.label for r in spark.read.parquet(f"file://{tmp_path}/vertices").collect()}
    assert vertices.keys() == {e.src for e in edges} | {e.dst for e in edges}
    assert all(name.startswith(f"{label}:") for name, label in vertices.items())


def test_unreadable_geometry_is_set_aside(spark, root, tmp_path):
    features = Q.parse_layer_features(spark, root, f"file://{tmp_path}")
    assert spark.read.parquet(f"file://{tmp_path}/quarantine").count() == features.where("geom is null").count()
