"""Approximate nearest neighbours by multi-index hashing.

Learned rotations turn vectors into binary codes whose Hamming distance follows the angle. The code is cut into
bytes and each byte is indexed. Two codes at a distance of at most r differ in at most r / bytes bits in some byte
(the pigeonhole principle), so probing every byte's index within that small radius finds every code within r.
What is found is ranked by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waterlens.llm.sampling import hashed_sample

#: Vectors that the rotations and the search radius are learned from.
SAMPLE_ROWS = 8192
#: Queries sent to the tasks at a time; every block of queries searches the whole index.
QUERY_BLOCK = 65536

_BITS = np.array([bin(x).count("1") for x in range(256)], np.uint8)
_APART = _BITS[np.arange(256)[:, None] ^ np.arange(256)]


class BinaryCodes:
    """Codes from rotations that bring the sample's vectors close to the corners of a cube."""

    def __init__(self, sample: np.ndarray, rotations: int = 2, rounds: int = 30, seed: int = 0):
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.mean = unit.mean(0)
        centred, random, found = unit - self.mean, np.random.default_rng(seed), []
        for _ in range(rotations):
            rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
            for _ in range(rounds):
                left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
                rotation = left @ right
            found.append(rotation)
        self.rotation = np.hstack(found)

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.mean) @ self.rotation > 0, axis=1)

    def radius(self, sample: np.ndarray, neighbours: int, share: float = 0.98) -> int:
        """Distance within which ``share`` of the sample's own nearest neighbours lie.

        Neighbours in the whole table are nearer than in a sample, so the share found there is larger.
        """
        unit, codes = sample / np.linalg.norm(sample, axis=1, keepdims=True), self(sample)
        cosines = unit[:256] @ unit.T
        cosines[np.arange(len(cosines)), np.arange(len(cosines))] = -2
        nearest = np.argsort(-cosines, axis=1)[:, :neighbours]
        apart = _BITS[codes[:256, None] ^ codes[nearest]].sum(2)
        return int(np.ceil(np.quantile(apart, share)))


class MultiIndex:
    """The rows of one task, indexed by every byte of their codes: a bitmap of rows for each byte value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.maps = [np.packbits(column == np.arange(256)[:, None], axis=1) for column in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code is at most ``radius`` bits away."""
        seen = np.bitwise_or.reduce([np.bitwise_or.reduce(rows[_APART[value] <= radius // len(code)])
                                     for rows, value in zip(self.maps, code)])
        found = np.flatnonzero(np.unpackbits(seen, count=len(self.codes)))
        return found[np.bitwise_count(self.codes[found] ^ code).sum(1, dtype=np.int32) <= radius]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 5) -> DataFrame:
    """For each row of ``queries``, the rows of ``vectors`` with the largest cosine.

    Both have vec_id and embedding (an array of numbers of one length). Returns query_id, rank (from 1), vec_id and
    score, nearest first, ties to the smaller vec_id; a query's own vec_id is never its neighbour. If fewer than
    ``neighbours`` rows lie in the search radius, it widens until there are enough. Vectors that are null, zero,
    or hold null or non-finite components take no part, nor do rows without an id; of rows that repeat an
    id, the nearest counts.
    """
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score double"
    sample = _matrix(hashed_sample(_clean(vectors), "vec_id", SAMPLE_ROWS).limit(2 * SAMPLE_ROWS).toArrow())[1]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = BinaryCodes(sample)
    radius = codes.radius(sample, neighbours)

    queries = _clean(queries).distinct()
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        asked = spark.sparkContext.broadcast(_matrix(asked))
        found = found.union(_clean(vectors).mapInArrow(
            lambda batches, asked=asked: _search(batches, asked.value, codes, radius, neighbours), schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).select("*", F.row_number().over(best).alias("rank"))
    return found.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def _clean(vectors: DataFrame) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).where(sound & F.col("vec_id").isNotNull())


def _matrix(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lists = table.column("embedding")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return table.column("vec_id").to_numpy(), values.reshape(len(lists), -1) if len(lists) else np.zeros((0, 0))


def _search(batches: Iterator[pa.RecordBatch], asked: tuple, codes: BinaryCodes, radius: int, neighbours: int) -> Iterator[pa.RecordBatch]:
    query_ids, queries = asked
    query_codes, query_norms = codes(queries), np.linalg.norm(queries, axis=1)
    for batch in batches:
        ids, rows = _matrix(batch)
        if not len(ids):
            continue
        repeated = len(np.unique(ids)) < len(ids)
        index, norms, out = MultiIndex(codes(rows)), np.linalg.norm(rows, axis=1), []
        for query_id, query, code, norm in zip(query_ids, queries, query_codes, query_norms):
            reach = radius
            while True:
                near = index.within(code, reach)
                near = near[ids[near] != query_id]
                if len(np.unique(ids[near]) if repeated else near) >= neighbours or reach >= 8 * len(code):
                    break
                reach += len(code)
            scores = np.clip(np.einsum("ij,j->i", rows[near], query) / (norms[near] * norm), -1, 1)
            if len(near) > neighbours and not repeated:  # repeats of one id must not take up the places of others
                least = np.partition(scores, -neighbours)[-neighbours]
                near, scores = near[scores >= least], scores[scores >= least]
            order = np.lexsort((ids[near], -scores))
            order = order[np.sort(np.unique(ids[near][order], return_index=True)[1])][:neighbours]
            out.append((np.full(len(order), query_id), ids[near][order], scores[order]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])
