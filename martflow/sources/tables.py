"""Parquet tables of the retail and game workload, one table per folder entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Only the columns and rows a plan uses are read: Catalyst prunes the Parquet
    schema and pushes filters into the scan.
    """
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its Parquet files.

    New files that land under the table path are picked up by later triggers; the
    schema is taken from the files present now, as a file stream needs it declared.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob lets the file source watch a single-file table as well as a folder.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
