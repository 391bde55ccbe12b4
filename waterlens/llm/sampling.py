"""Bounded samples for fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str | Column, most: int) -> DataFrame:
    """The rows whose key is among the ``most`` smallest by hash: the same choice in every run.

    Only the keys are read to find the limit. Rows that share a key come together.
    """
    order = F.xxhash64(F.lit("sample"), key)
    last = rows.select(order.alias("order")).orderBy("order").limit(most).agg(F.max("order")).first()[0]
    return rows.where(order <= F.lit(last)) if last is not None else rows.limit(0)
