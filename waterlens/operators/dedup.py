"""Keep one row per key: first in arrival order, or latest delivery wins.

Both are ``row_number() == 1`` windows; Spark plans them with a partial
window-group limit before the shuffle, so only candidate rows cross the network.
That limit sorts whole input files. Loads of large feeds therefore name the
columns to gather rows by: then only the gathered, smaller parts are sorted.
Keys always include the day, so one busy station does not become one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def keep_first(df: DataFrame, keys: Sequence, order: Sequence[Column], gather: Sequence[str] = ()) -> DataFrame:
    """The first row of each key group under ``order``; ``gather`` names keys to shuffle by."""
    if gather:
        df = df.repartition(*gather)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def arrival_order(with_endpoint: bool = False) -> list[Column]:
    """(page, pos) ascending: the order records arrived inside one landing."""
    cols = [F.col("page").asc(), F.col("pos").asc()]
    return cols


def latest_delivery(extra: Sequence[str] = ()) -> list[Column]:
    """Latest landed_day, then largest page, then pos (later delivery wins)."""
    return [F.col("landed_day").desc(), F.col("page").desc(), F.col("pos").desc()] + [
        F.col(c).desc_nulls_last() for c in extra]


def keep_latest(df: DataFrame, keys: Sequence, extra: Sequence[str] = (), part: str | None = None) -> DataFrame:
    """One row per key from the latest delivery.

    ``part`` names a column with a period that follows from the key. Rows then come out gathered by it and in the order of
    period and key, so that they can be stored by period without another sort.
    """
    if part is None:
        return keep_first(df, keys, latest_delivery(extra))
    return keep_first(df, [part, *keys], latest_delivery(extra), [part])
