"""Upserts that change only the columns an update supplies.

An update holds one struct per column: a missing struct means that the column is not supplied, a struct with a NULL in it
that it is set to NULL. The stored table remembers when each column was last set, so updates may come in any order, twice
or in parts, and end in the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterlens.operators.storage import write_partitions
from waterlens.session import job_dir


def supplied(value: Column, given: Column) -> Column:
    """A column of an update: ``value`` where it is ``given``, else nothing."""
    return F.when(given, F.struct(value.alias("value")))


def apply_updates(updates: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """One row per key with each column's last setting: a struct of the ``order`` it was set at and its value."""
    return updates.groupBy(*keys).agg(*(
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("at"), F.col(f"{c}.value").alias("value")))).alias(c)
        for c in columns), F.min(order).alias("first_update"), F.max(order).alias("last_update"))


def _newest(settings: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return settings.groupBy(*keys).agg(*(F.max(c).alias(c) for c in columns), F.min("first_update").alias("first_update"),
                                       F.max("last_update").alias("last_update"))


def upsert(updates: DataFrame, path: str, keys: Sequence[str], order: str, columns: Sequence[str], partition: str) -> None:
    """Merge ``updates`` into the table at ``path``, stored by ``partition``, one of the keys.

    ``order`` is a column that tells later updates from earlier ones. Only partitions that the updates touch are read and
    written.
    """
    spark = updates.sparkSession
    changes = apply_updates(updates, keys, order, columns)
    staged = f"{job_dir(spark, 'upsert')}/changes"
    changes.write.parquet(staged)
    changes = spark.read.schema(changes.schema).parquet(staged)
    touched = [r[0] for r in changes.select(partition).distinct().collect()]
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        held = spark.read.schema(changes.schema).parquet(path).where(F.col(partition).isin(touched))
        merged = f"{job_dir(spark, 'upsert')}/merged"
        _newest(changes.unionByName(held), keys, columns).write.parquet(merged)
        changes = spark.read.schema(changes.schema).parquet(merged)
    write_partitions(changes, path, [partition], [k for k in keys if k != partition])


def current_rows(settings: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The table's rows as they now stand; a column that was never set is NULL."""
    return settings.select(*keys, *(F.col(f"{c}.value").alias(c) for c in columns), "first_update", "last_update")
