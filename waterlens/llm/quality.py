"""Quality classifier: nearest labelled documents vote in a latent semantic space.

A document's terms are its words, and the looks of its words: the kind of their first and last character, their
length, and whether they repeat the word before. Their TF-IDF weights are projected into a latent space; every
document is compared with all labelled vectors at once, and the most similar ones vote by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterlens.llm.latent import orthonormal, random_directions, summed_rows, unit
from waterlens.llm.sampling import hashed_sample
from waterlens.llm.text import text_pieces, word_hashes, word_spans

#: Labelled documents that vote, and how many of them vote on one document.
LABELLED_ROWS, NEIGHBOURS = 4096, 24
RANK = 64

#: Kind of a character: 0 other letter or byte, 1 a-z, 2 A-Z, 3 digit, 4 .,;:'" and the like, 5 any other sign.
KIND = np.zeros(256, np.int64)
KIND[33:127] = 5
KIND[[ord(c) for c in ".,;:'\"()-?"]] = 4
KIND[48:58], KIND[65:91], KIND[97:123] = 3, 2, 1

WORD_TERMS, LOOK_TERMS = 2048, 6 * 6 * 8 * 2
TERMS = WORD_TERMS + LOOK_TERMS


def term_weights(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first row, matrix of one row of term weights per text): square roots of counts, scaled to length 1."""
    for first, offsets, data in text_pieces(column):
        hashes, rows = word_hashes(data, offsets)
        begin, end, _ = word_spans(data, offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
        again = np.zeros(len(hashes), np.int64)
        again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        length = np.minimum(np.log2(end - begin).astype(np.int64), 7)
        look = ((KIND[data[begin]] * 6 + KIND[data[end - 1]]) * 8 + length) * 2 + again
        cells = len(offsets[1:]) * TERMS
        counts = np.bincount(row * TERMS + (hashes >> np.uint64(53)).astype(np.int64), minlength=cells)
        counts += np.bincount(row * TERMS + WORD_TERMS + look, minlength=cells)
        yield first, unit(np.sqrt(counts.reshape(-1, TERMS).astype(np.float32)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """This partition's share of X'XR, and the number of documents with each term."""
    directions, sums = random_directions(TERMS, RANK), np.zeros((TERMS, RANK + 2))
    for batch in batches:
        for _, weights in term_weights(batch.column("text")):
            sums[:, :RANK] += weights.T @ (weights @ directions)
            sums[:, RANK] += np.count_nonzero(weights, axis=0)
            sums[:, RANK + 1] += len(weights)
    return sums


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, rows: int = LABELLED_ROWS) -> DataFrame:
    """Score the quality of every whole text of ``docs`` (doc_id, text) as ``labels`` (doc_id, quality) marks it.

    The latent space comes from all documents; at most about ``rows`` labelled ones vote, never those where
    ``held_out`` holds. Returns the columns of ``docs`` with held_out, score (0 to 1, the share of the votes for
    quality 1) and predicted (1 if the score is at least 0.5). A null or wordless text gets the labels' mean, and
    without any usable label every score is 1, so that a filter keeps what it cannot judge. An id labelled several
    times counts once, by its mean label. Existing columns of the three new names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("held_out", "score", "predicted")
    held_out = F.lit(False) if held_out is None else held_out
    known = labels.where("doc_id is not null and quality is not null").where(~held_out).groupBy("doc_id").agg(
        F.avg("quality").cast("double").alias("quality"))
    voters = hashed_sample(known, "doc_id", rows)

    sums = summed_rows(docs.select(F.col("text").cast("string")), _sketch, TERMS, RANK + 2)
    documents = max(1.0, sums[:, RANK + 1].max(initial=0))
    rarity = np.log(1 + documents / np.maximum(sums[:, RANK], 1)).astype(np.float32)
    projection = rarity[:, None] * orthonormal(rarity[:, None] * sums[:, :RANK])

    def place(batches):
        for batch in batches:
            for first, weights in term_weights(batch.column("text")):
                vectors = unit(weights @ projection).astype(np.float32)
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(first, len(vectors)), pa.array(
                    [v.tobytes() for v in vectors], pa.binary())], ["quality", "vector"])

    voters = docs.select("doc_id", F.col("text").cast("string")).join(voters, "doc_id").select("text", "quality")
    voters = voters.mapInArrow(place, "quality double, vector binary").limit(4 * rows).toArrow()
    votes = voters.column("quality").to_numpy().astype(np.float32)
    vectors = np.frombuffer(b"".join(voters.column("vector").to_pylist()), np.float32).reshape(len(votes), -1) if len(votes) else None
    shipped, names = spark.sparkContext.broadcast((votes, vectors)), docs.columns

    def score(batches):
        votes, vectors = shipped.value
        for batch in batches:
            scores = np.ones(batch.num_rows)
            for first, weights in term_weights(batch.column("_whole")) if len(votes) else ():
                cosines = unit(weights @ projection) @ vectors.T
                nearest = np.argpartition(-cosines, min(NEIGHBOURS, len(votes)) - 1, axis=1)[:, :NEIGHBOURS]
                share = np.maximum(np.take_along_axis(cosines, nearest, 1), 0) ** 8
                total = share.sum(1)
                scores[first:first + len(weights)] = np.where(
                    total > 0, (share * votes[nearest]).sum(1) / np.maximum(total, 1e-30), votes.mean())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), batch.column("held_out"), pa.array(np.clip(scores, 0, 1))],
                [*names, "held_out", "score"])

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    scored = docs.withColumn("held_out", held_out).withColumn("_whole", F.col("text").cast("string")).mapInArrow(
        score, f"{kinds}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
