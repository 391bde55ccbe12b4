"""Writing partitioned tables whose partitions are replaced as a whole."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def write_partitions(df: DataFrame, path: str, partitions: Sequence[str], sort_by: Sequence[str] = (),
                     file_format: str = "parquet", compression: str | None = None) -> None:
    """Replace the partitions present in ``df`` and leave the others alone.

    Rows are gathered by partition value so that a small partition is one file.
    The rebalance hint lets Spark split a value holding more than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` over several tasks, so a
    large day is never written by one task. Without ``compression``, the format's own default holds.
    """
    (df.hint("rebalance", *partitions).sortWithinPartitions(*partitions, *sort_by)
     .write.mode("overwrite").options(partitionOverwriteMode="dynamic", **({"compression": compression} if compression else {}))
     .partitionBy(*partitions).format(file_format).save(path))


def with_blanks(df: DataFrame, partition: str, values: Iterable) -> DataFrame:
    """``df`` with one row of NULLs per partition value.

    Spark replaces only partitions that get a row; the blank row makes it also
    replace a partition in which nothing is left. Readers drop rows without key.
    """
    rows = [(v,) for v in values]
    if not rows:
        return df
    kind = df.schema[partition].dataType.simpleString()
    blanks = df.sparkSession.createDataFrame(rows, f"{partition} {kind}")
    return df.unionByName(blanks, allowMissingColumns=True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)
