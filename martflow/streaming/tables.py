"""Restart-safe streaming sinks built from micro-batches.

Running aggregates are emitted in ``update`` mode: each micro-batch carries the
groups whose values changed.  They are appended to a change log partitioned by
batch id, and each batch overwrites only its own partition, so a batch replayed
after a failure rewrites the same rows instead of adding them twice.  The current
value of a group is its row from the latest batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions.rows import first_per_key
from martflow.sources import versions

BATCH_COLUMN = "batch_id"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed groups to ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    return write


SNAPSHOT_PREFIX = "upto_batch="


def _snapshot(spark: SparkSession, snapshots: str | None) -> tuple[DataFrame | None, int]:
    """The newest committed snapshot and the last batch it covers (-1 when there is none)."""
    done = versions.committed_versions(spark, snapshots, SNAPSHOT_PREFIX) if snapshots else []
    if not done:
        return None, -1
    return spark.read.parquet(versions.version_path(snapshots, SNAPSHOT_PREFIX, done[-1])), done[-1]


def _combined(spark: SparkSession, path: str, snapshots: str | None) -> tuple[DataFrame | None, int]:
    from martflow.sources.keyvalue import path_exists

    base, upto = _snapshot(spark, snapshots)
    newer = None
    if path_exists(spark, path):
        # Partition pruning keeps the read to batches after the snapshot.
        newer = spark.read.parquet(path).where(F.col(BATCH_COLUMN) > upto)
    if base is None:
        return newer, upto
    base = base.withColumn(BATCH_COLUMN, F.lit(upto))
    return (base if newer is None else base.unionByName(newer)), upto


def latest_values(spark: SparkSession, path: str, keys: Sequence[str], schema=None,
                  snapshots: str | None = None) -> DataFrame:
    """Current value of every group: its row from the latest batch that changed it.

    With ``snapshots`` the newest compacted snapshot stands in for all batches it
    covers, so only later change partitions are read.  ``schema`` (the aggregate's)
    gives an empty result when nothing has been written yet.
    """
    log, _ = _combined(spark, path, snapshots)
    if log is None:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    return first_per_key(log, keys, [F.col(BATCH_COLUMN).desc()]).select(*keys, *values)


def compact_changelog(spark: SparkSession, path: str, snapshots: str, keys: Sequence[str]) -> int:
    """Write the current value of every group as a new snapshot; return the last batch it covers.

    The snapshot is the previous snapshot merged with the change partitions written
    after it, up to the newest batch whose write committed, so it can run while the
    stream keeps writing.  Nothing is removed: earlier snapshots and change
    partitions stay, but readers given ``snapshots`` no longer read them.
    """
    base, upto = _snapshot(spark, snapshots)
    committed = versions.committed_versions(spark, path, f"{BATCH_COLUMN}=")
    last = max((b for b in committed if b > upto), default=None)
    if last is None:
        return upto
    newer = spark.read.parquet(path).where((F.col(BATCH_COLUMN) > upto) & (F.col(BATCH_COLUMN) <= last))
    log = newer if base is None else base.withColumn(BATCH_COLUMN, F.lit(upto)).unionByName(newer)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    current = first_per_key(log, keys, [F.col(BATCH_COLUMN).desc()]).select(*keys, *values)
    current.write.mode("overwrite").parquet(versions.version_path(snapshots, SNAPSHOT_PREFIX, last))
    return last


def run_update_aggregate(aggregate: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                         query_name: str | None = None) -> StreamingQuery:
    """Start a running aggregate writing its changes to the change log at ``sink``.

    With ``available_now`` the query processes everything present and stops; a rerun
    resumes from the checkpoint and reprocesses nothing it already committed.
    """
    writer = (aggregate.writeStream.outputMode("update")
              .foreachBatch(changelog_writer(sink))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
