"""Corpus preparation: from raw documents to sharded training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterlens.llm.decontamination import find_leaks
from waterlens.llm.mixing import mix_sources
from waterlens.llm.ngram_join import near_duplicates
from waterlens.llm.quality import score_quality
from waterlens.llm.sharding import rendezvous_shard, with_slots
from waterlens.llm.store import stored

SHARDS = 24


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return score_quality(docs, labels).where("predicted = 1").select(docs.columns)


def _row_key(docs: DataFrame) -> Column:
    """A number for every row, also where doc_id is null or repeated; only rows that are equal throughout share it."""
    return F.xxhash64(*docs.columns, *(F.col(name).isNull() for name in docs.columns))


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of every group of near duplicates.

    Rows without a doc_id are documents too and come last in their group; so are rows that share a doc_id but hold
    different texts. Rows that are equal throughout count once.
    """
    keyed = docs.withColumn("_row", _row_key(docs))
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    ids = keyed.select("_row", "doc_id").distinct()
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(ids, "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    firsts = members.groupBy("component_id").agg(first.alias("first")).select(F.col("first._row").alias("_row"))
    return keyed.join(firsts, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages."""
    keyed = docs.withColumn("_row", _row_key(docs))
    leaks = find_leaks(keyed.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix of sources: documents as often as their source's target weight asks for."""
    mixed = mix_sources(docs).where("taken > 0")
    copies = F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")))
    return mixed.select(*docs.columns, copies.alias("_copy")).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    placed = docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS))
    return with_slots(placed, "shard", ["doc_id"])


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_first_of_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
