"""Row selection helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key when its rows are sorted by ``order``.

    Planned as ``row_number() = 1`` over a window partitioned by the key: Spark sorts
    each task's rows and keeps one per key before the shuffle, then once more after
    it, so many rows of one key never travel together.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def spread_by(df: DataFrame, key: str, n_rows: int, task_rows: int = 100_000) -> DataFrame:
    """``df`` partitioned by ``key``, with one partition for every ``task_rows`` of ``n_rows`` rows.

    Left alone, Spark sizes partitions by their compressed bytes.  Rows that compress well
    or are taken apart later need many times as much memory, so their number is bounded.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // task_rows))
    return df.repartition(parts, key)
