"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martflow.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once below the shared folder and read it back.

    Later steps then start from files that outlive executors, instead of computing the
    table again, and the planner knows its size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
