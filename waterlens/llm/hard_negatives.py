"""Hard negatives for contrastive training: rows that score close to an anchor's positives but carry another label.

Scores are exact integer inner products by the method of the Four Russians. For every eight dimensions of an anchor, a
table holds the sums of all 256 subsets of its components. A candidate's components, cut into bit planes, give one
byte per plane and eight dimensions, which picks the right subset sum; shifted by their planes' weights and added up,
the sums are the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterlens.llm.store import stored
from waterlens.session import job_dir

#: Anchors sent to the tasks at a time; each such block is scored against the whole table.
ANCHOR_BLOCK = 16384
#: Anchors and candidates scored together in a task, so that tables and scores stay in the processor's cache.
TABLE_ANCHORS = 256
SCORED_ROWS = 2048

NOTHING = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions and every byte, the sum of the components that the byte's bits name: (group, byte, anchor)."""
    count, width = anchors.shape
    groups = np.zeros((-(-width // 8), 8, count), anchors.dtype)
    groups.reshape(-1, count)[:width] = anchors.T
    sums = np.zeros((len(groups), 256, count), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(rows: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The weight of every bit of the components, and that bit of each row packed by eight dimensions."""
    bits = max(int(rows.max(initial=0)).bit_length(), int(~rows.min(initial=0)).bit_length())
    planes = [(1 << bit, np.packbits((rows >> bit & 1).astype(np.uint8), axis=1, bitorder="little")) for bit in range(bits)]
    return planes + [(-(1 << bits), np.packbits(rows < 0, axis=1, bitorder="little"))]


def inner_products(sums: np.ndarray, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Scores of every row against every anchor."""
    total = 0
    for weight, packed in planes:
        plane = sums[0][packed[:, 0]]
        for group in range(1, len(sums)):
            plane += sums[group][packed[:, group]]
        plane *= np.array(weight & (1 << 64) - 1, np.uint64).astype(sums.dtype)
        total = plane + total
    return total


def _clean(vectors: DataFrame) -> DataFrame:
    """One row per vec_id with whole components: vec_id, label, x."""
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.struct(F.col("label").cast("long").alias("label"), F.transform(values, lambda x: F.floor(x * 256)).alias("x")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(rows: pa.RecordBatch | pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and components by ascending id; short vectors go on with zeros."""
    lists = rows.column("x")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    order = np.argsort(ids)
    return ids[order], labels[order], matrix[order]


class _Best:
    """The highest scores seen so far in every list, ties to the smaller id."""

    def __init__(self, lists: int, places: int):
        self.scores, self.ids = np.full((lists, places), NOTHING), np.zeros((lists, places), np.int64)

    def add(self, part: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a row of ``scores`` for each list in ``part``; ``ids`` ascend. Changes ``scores``."""
        found, lists = [], np.arange(len(scores))
        for _ in range(self.scores.shape[1]):
            at = scores.argmax(1)
            found.append((scores[lists, at], ids[at]))
            scores[lists, at] = NOTHING
        all_scores = np.hstack([self.scores[part], np.stack([s for s, _ in found], 1)])
        all_ids = np.hstack([self.ids[part], np.stack([i for _, i in found], 1)])
        order = np.lexsort((all_ids, ~all_scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[part], self.ids[part] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)

    def batch(self) -> pa.RecordBatch:
        lists, places = np.nonzero(self.scores != NOTHING)
        return pa.RecordBatch.from_arrays([pa.array(lists), pa.array(self.ids[lists, places]), pa.array(self.scores[lists, places])],
                                          ["list", "vec_id", "score"])


def _scored(batches: Iterator[pa.RecordBatch], anchors: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of scores: the anchors' slice, ids and labels of the candidates, and one row of scores per anchor."""
    for batch in batches:
        for first in range(0, len(batch), SCORED_ROWS):
            ids, labels, rows = _matrix(batch.slice(first, SCORED_ROWS), anchors.shape[1])
            planes = bit_planes(rows)
            for k in range(0, len(anchors), TABLE_ANCHORS):
                part = slice(k, min(k + TABLE_ANCHORS, len(anchors)))
                yield part, ids, labels, np.ascontiguousarray(inner_products(subset_sums(anchors[part]), planes).T)


def _best_rows(found: DataFrame, places: int) -> DataFrame:
    """The best of all tasks: list, rank, vec_id, score."""
    best = Window.partitionBy("list").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= places)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95) -> DataFrame:
    """Hard negatives of every row of ``anchors``, some rows of ``vectors`` (vec_id, label, embedding).

    Components count as floor(256 * x); a row's score is its inner product with the anchor, and higher scores come
    first, ties by smaller vec_id. An anchor's positives are the first rows of its own label, itself left out. For each
    positive, its hard negatives are the first rows of other labels with ``least`` to ``most`` percent of its score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; positives without
    such rows, or with a score below zero, have none. Rows take no part without vec_id, label or vector, or with null or
    non-finite components. Of rows that repeat a vec_id, the one with the smallest label and vector counts. Short
    vectors go on with zeros. Sums beyond 64 bits wrap around as Spark's do.
    """
    spark = vectors.sparkSession
    names = "list long, vec_id long, score long"
    rows = stored(_clean(vectors), "vectors")
    asked = rows.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi")
    count, width = asked.count(), rows.agg(F.max(F.size("x"))).first()[0] or 1
    blocks, path = -(-count // ANCHOR_BLOCK), job_dir(spark, "hard-negatives")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(path)
    for block in range(blocks):
        own = _matrix(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow(), width)
        own = spark.sparkContext.broadcast(own)

        def nearest_alike(batches: Iterator[pa.RecordBatch], own=own) -> Iterator[pa.RecordBatch]:
            ids, labels, components = own.value
            best = _Best(len(ids), positives)
            for part, row_ids, row_labels, scores in _scored(batches, components):
                scores[(labels[part, None] != row_labels) | (ids[part, None] == row_ids)] = NOTHING
                best.add(part, scores, row_ids)
            yield best.batch()

        alike = _best_rows(rows.mapInArrow(nearest_alike, names), positives).toArrow()
        alike = spark.sparkContext.broadcast(tuple(alike.column(c).to_numpy() for c in ("list", "rank", "vec_id", "score")))

        def nearest_others(batches: Iterator[pa.RecordBatch], own=own, alike=alike) -> Iterator[pa.RecordBatch]:
            (ids, labels, components), (anchor, rank, _, score) = own.value, alike.value
            score_of = np.full((positives, len(ids)), -1)
            score_of[rank - 1, anchor] = score
            best = [_Best(len(ids), negatives) for _ in range(positives)]
            for part, row_ids, row_labels, scores in _scored(batches, components):
                scores[labels[part, None] == row_labels] = NOTHING
                for place, near in enumerate(score_of[:, part, None]):
                    low, high = -(-near * least // 100), near * most // 100
                    best[place].add(part, np.where((scores >= low) & (scores <= high) & (near >= 0), scores, NOTHING), row_ids)
            for place, lists in enumerate(best):
                found = lists.batch()
                yield found.set_column(0, "list", pa.array(found.column("list").to_numpy() * positives + place))

        others = _best_rows(rows.mapInArrow(nearest_others, names), negatives)
        pairs = spark.createDataFrame(pa.table({
            "list": alike.value[0] * positives + alike.value[1] - 1, "anchor_id": own.value[0][alike.value[0]],
            "positive_id": alike.value[2], "positive_score": alike.value[3]}))
        others.join(pairs, "list").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
        own.destroy()
        alike.destroy()
    return spark.read.schema(result).parquet(path)
