"""The stages of the corpus pipeline on rows without an id or with a repeated one. All texts are made up for the tests."""

from __future__ import annotations

from corpus_pipeline import drop_leaks, keep_first_of_near_duplicates

DOCS = "doc_id long, text string"


def text(name: str) -> str:
    return " ".join(f"{name}{k}" for k in range(40))


def test_near_duplicates_keep_unnamed_rows_and_all_texts_of_an_id(spark):
    rows = [(1, text("a")), (1, text("b")), (2, text("a")), (None, text("a")), (None, text("c")), (None, text("d")), (3, None)]
    docs = spark.createDataFrame(rows + rows[:1], DOCS)
    got = keep_first_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [rows[0], rows[1], *rows[4:]]))


def test_leaks_take_only_their_own_row(spark, tmp_path):
    spark.createDataFrame([(0, text("leak"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, text("a")), (1, text("leak")), (None, text("leak")), (None, text("b"))]
    got = drop_leaks(spark, spark.createDataFrame(rows, DOCS), str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [rows[0], rows[3]]))
