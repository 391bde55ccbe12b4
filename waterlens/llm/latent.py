"""Latent semantic spaces by distributed randomised SVD.

The leading right singular vectors of a huge TF-IDF matrix X span nearly the same space as X'XR for a random R
with few columns. Every task adds up its rows' share of that product; the sums, one small vector per term, are
added across tasks and made orthonormal on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Terms whose vectors travel together when the tasks' sums are added.
BLOCK_TERMS = 512


def random_directions(terms: int, rank: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(terms, rank)).astype(np.float32)


def summed_rows(texts: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray], terms: int, width: int) -> np.ndarray:
    """Add up the (terms, width) matrices that ``partial`` makes of each partition.

    The matrices are cut into blocks of terms, and each block is added up as it streams into one task, so no
    task and not the driver ever holds more than one matrix.
    """
    def cut(batches):
        matrix = partial(batches)
        blocks = [k for k in range(0, terms, BLOCK_TERMS) if matrix[k:k + BLOCK_TERMS].any()]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(
            [matrix[k:k + BLOCK_TERMS].astype(np.float64).tobytes() for k in blocks], pa.binary())], ["block", "sums"])

    def add(batches):
        total = {}
        for batch in batches:
            for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums")):
                sums = np.frombuffer(sums.as_buffer(), np.float64)
                total[block] = total[block] + sums if block in total else sums
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
            [v.tobytes() for v in total.values()], pa.binary())], ["block", "sums"])

    schema, result = "block int, sums binary", np.zeros((terms, width))
    for block, sums in texts.mapInArrow(cut, schema).repartition("block").mapInArrow(add, schema).collect():
        result[block:block + BLOCK_TERMS] += np.frombuffer(sums, np.float64).reshape(-1, width)
    return result


def orthonormal(sums: np.ndarray) -> np.ndarray:
    """Orthonormal basis of the columns' span, without directions that hold nothing."""
    left, sizes, _ = np.linalg.svd(sums, full_matrices=False)
    return left[:, sizes > 1e-9 * max(sizes.max(initial=0), 1e-300)].astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
