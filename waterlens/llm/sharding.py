"""Sharding by rendezvous hashing: every record ranks all shards by a hash and goes to the first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard are numbered in this many parts by hash, so that no task numbers a whole shard.
NUMBERING_PARTS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that wins the record: shard j scores -weight / ln(u), u in (0, 1) from key and j.

    Only the key and the shards decide. A shard gets records in proportion to its weight, and a further shard
    takes over the records it wins while all others stay. A null key is a key like any other.
    """
    scores = []
    for shard, weight in enumerate(weights):
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((-F.lit(float(weight)) / F.log(unit)).alias("score"), F.lit(-shard).alias("shard")))
    return (-F.array_max(F.array(*scores))["shard"]).cast("int") if len(scores) > 1 else F.lit(0)


def with_slots(rows: DataFrame, group: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` without gaps from 0.

    The order is by a hash of the ``order`` columns, then by these columns; rows equal in all of them are
    interchangeable, so the numbering is the same in every run.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "_part").count().select(
        group, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_part").orderBy(*order)
    return rows.join(parts, [group, "_part"]).withColumn(
        slot, F.col("_before") + F.row_number().over(within) - 1).drop("_part", "_before")


def shard_documents(docs: DataFrame, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to a shard by its doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 8; a null text has none), text_crc32, law ('key'), shard,
    slot (gapless from 0 within the shard) and grown_shard (where the row goes once a shard of ``next_weight`` is
    added: its own shard or the new one). Repeated rows each get a slot; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, next_weight]).alias("grown_shard"))
    return with_slots(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
