"""The corpus operators over a folder of tables, as ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterlens.llm.byte_pairs import decoded_text, encode_texts, read_vocabulary
from waterlens.llm.decontamination import find_leaks
from waterlens.llm.hamming_search import nearest_vectors
from waterlens.llm.language import identify_languages
from waterlens.llm.mixing import mix_sources
from waterlens.llm.ngram_join import near_duplicates
from waterlens.llm.private_data import KINDS, find_private_data
from waterlens.llm.quality import score_quality
from waterlens.llm.repeats import remove_repeats
from waterlens.llm.sharding import shard_documents
from waterlens.llm.snapshots import format_chats


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(_table(spark, root, "documents"), words=3, percent=90)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents dealt to 24 equal shards by their id."""
    return shard_documents(_table(spark, root, "documents"), [1.0] * 24)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mix_sources(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations without their earlier snapshots, as training text."""
    return format_chats(_table(spark, root, "conversations"))


def _remainder(divisor: int) -> Column:
    """A fixed split of the documents by their id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = _table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    return identify_languages(_table(spark, root, "documents"), _remainder(4) == 2)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, _table(spark, root, "labels"), _remainder(3) == 1)
    return scored.select("doc_id", "held_out", "score", "predicted")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passages."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings that repeat earlier text."""
    cut = remove_repeats(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and a digest of what the patterns find, and all spans."""
    found = find_private_data(_table(spark, root, "documents"))
    usual = F.filter("spans", lambda span: span["usual"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(counted, KINDS),
        F.sha2(joined(usual).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of what they decode to."""
    vocabulary = read_vocabulary(spark)
    encoded = encode_texts(_table(spark, root, "documents"), vocabulary)
    written = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
                          F.sha2(decoded_text("ids", vocabulary), 256).alias("decoded_sha256"))
