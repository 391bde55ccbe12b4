"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from waterlens.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the stored table.

    Later steps then read one fixed copy: a lost executor costs a re-read, not a recomputation, and every
    reader sees the same rows.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)



@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stored`` for large tables that one step reads: the copy is deleted when the block ends."""
    context, path = df.sparkSession.sparkContext, job_dir(df.sparkSession, name)
    df.write.parquet(path)
    yield df.sparkSession.read.schema(df.schema).parquet(path)
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
