"""Key/value text reports: one 'key TAB value' line per result row.

A report goes into a new folder named by a prefix and the job's launch time in epoch
seconds.  The write refuses to touch an existing folder, so a report is never
overwritten or mixed with an earlier one.  Lines are written by Spark's text writer,
one part file per task; with an ordering the plan range-partitions and sorts first,
so the part files read in name order are globally ordered.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.layouts import plain_text


def launch_epoch() -> int:
    """Launch time of a job in whole epoch seconds."""
    return int(time.time())


def report_folder(prefix: str, epoch: int | None = None) -> str:
    return f"{prefix}{launch_epoch() if epoch is None else epoch}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def key_value_lines(df: DataFrame, key: Column | str, value: Column | str | None = None) -> DataFrame:
    """The report lines of ``df``: key, a TAB and the value, or the key alone."""
    k = plain_text(key)
    line = k if value is None else F.concat(k, F.lit("\t"), plain_text(value))
    return df.select(line.alias("value"))


def write_key_value(df: DataFrame, key: Column | str, value: Column | str | None, prefix: str,
                    epoch: int | None = None, order_by: Sequence[Column | str] | None = None) -> str:
    """Write ``df`` as key/value lines into ``<prefix><epoch seconds>`` and return that folder.

    ``order_by`` sorts the lines across part files (a ranked or sorted report);
    without it lines come in no promised order.  Fails, writing nothing, when the
    folder exists.
    """
    folder = report_folder(prefix, epoch)
    if path_exists(df.sparkSession, folder):
        raise FileExistsError(f"report folder already exists: {folder}")
    src = df.orderBy(*order_by) if order_by else df
    key_value_lines(src, key, value).write.mode("errorifexists").text(folder)
    return folder


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a written report, column ``line``."""
    return spark.read.text(folder).withColumnRenamed("value", "line")
