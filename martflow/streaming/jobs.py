"""Streaming jobs over delivered events: purchases, words, event periods and sessions.

Each builder takes a streaming DataFrame (any source: files, a message bus) and
returns either a running aggregate or, for the ingest, a query handle.  Running
aggregates keep their state in the state store under the query's checkpoint on the
shared folder; the purchase ingest keeps no state of its own: the table it appends
to, partitioned by purchase date, is what later micro-batches check copies against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from martflow.operators import games
from martflow.operators.words import clean_words
from martflow.streaming.tables import BATCH_COLUMN as BATCH

# A purchase counts only when delivered at most this long after it was made.
MAX_LATENESS = "72 hours"


def word_counts(lines: DataFrame) -> DataFrame:
    """Running counts of normalised words over streamed text lines."""
    return clean_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def event_period_counts(event_purchases: DataFrame) -> DataFrame:
    """Running per-event purchase counts before, during and after each event."""
    return games.event_purchases_by_period(event_purchases)


def player_session_stats(sessions: DataFrame) -> DataFrame:
    """Running per-player session statistics; a repeated session id counts once."""
    once = sessions.dropDuplicates(["session_id"])
    return (once.groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.coalesce(F.sum("n_purchases"), F.lit(0)).cast("bigint").alias("total_purchases"),
                 F.avg("session_minutes").alias("avg_minutes"),
                 F.avg(F.col("n_games").cast("double")).alias("avg_games")))


def first_deliveries(purchases: DataFrame) -> DataFrame:
    """Running first delivery of each purchase id, whatever the order in which copies arrive."""
    values = [c for c in games.PURCHASE_COLUMNS if c != "purchase_id"]
    first = F.min(F.struct("received_ts", *(c for c in values if c != "received_ts")))
    return purchases.groupBy("purchase_id").agg(first.alias("first")).select("purchase_id", *(f"first.{c}" for c in values))


PURCHASE_DAY_KEYS = ["purchase_date", "player_id", "purchase_type"]


def on_time(purchases: DataFrame, max_lateness: str = MAX_LATENESS) -> DataFrame:
    """Purchases delivered at most ``max_lateness`` after they were made."""
    return purchases.where(F.col("received_ts") <= F.col("purchase_ts") + F.expr(f"INTERVAL {max_lateness}"))


def daily_purchase_totals(purchases: DataFrame) -> DataFrame:
    """(purchase_date, player_id, purchase_type) counts and exact amounts of unique purchases."""
    return (purchases.groupBy(*PURCHASE_DAY_KEYS)
            .agg(F.count(F.lit(1)).alias("n_purchases"),
                 F.sum("amount").cast("decimal(38,4)").alias("total_amount")))


def purchase_ingest_writer(spark: SparkSession, target: str, daily_changes: str | None = None,
                           max_lateness: str = MAX_LATENESS):
    """``foreachBatch`` function appending each purchase once to the table at ``target``.

    Within a micro-batch the earliest-received copy of each purchase is kept; the
    stream arrives in delivery order, so that is the purchase's first delivery.
    Copies written by earlier batches are found by a semi-join of the table with the
    batch's ids and removed, whatever date they carry; the lookup reads the id column of
    files whose ids overlap with the batch's.  The table is partitioned by batch id and
    purchase date.  Files are sized by a rebalance of the batch on the
    purchase date, so adaptive execution splits a large day and merges small ones.  A batch replayed after a failure ignores
    its own earlier output and overwrites its own partition, so the sink is
    exactly-once.

    With ``daily_changes`` the batch also writes the daily totals of its new on-time
    purchases there; totals are additive, so summing all batches gives the result.
    """
    from martflow.sources.keyvalue import path_exists

    def write(batch: DataFrame, batch_id: int) -> None:
        first = games.unique_purchases(batch).withColumn("purchase_date", games.utc_date("purchase_ts")).persist()
        new = first
        try:
            if path_exists(spark, target):
                # The schema is declared: a stop within the first batch leaves a table without files.
                low, high = first.agg(F.min("purchase_id"), F.max("purchase_id")).first()
                schema = StructType([*first.schema, StructField(BATCH, LongType())])
                seen = (spark.read.schema(schema).parquet(target)
                        .where(F.col("purchase_id").between(low, high) & (F.col(BATCH) != batch_id))
                        .select("purchase_id").join(first.select("purchase_id"), "purchase_id", "left_semi"))
                new = first.join(seen, "purchase_id", "left_anti")
            new = new.persist()
            (new.hint("rebalance", "purchase_date").write.mode("overwrite").partitionBy("purchase_date")
             .parquet(f"{target}/{BATCH}={batch_id}"))
            if daily_changes:
                (daily_purchase_totals(on_time(new, max_lateness))
                 .write.mode("overwrite").parquet(f"{daily_changes}/{BATCH}={batch_id}"))
        finally:
            new.unpersist()
            first.unpersist()
    return write


def run_purchase_ingest(spark: SparkSession, purchases: DataFrame, target: str, checkpoint: str,
                        daily_changes: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the deduplicating append of delivered purchases into the table at ``target``."""
    writer = (purchases.writeStream.foreachBatch(purchase_ingest_writer(spark, target, daily_changes))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested_purchases(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*games.PURCHASE_COLUMNS)


def read_daily_totals(spark: SparkSession, daily_changes: str) -> DataFrame:
    """Daily purchase totals summed over all batches written so far."""
    return (spark.read.parquet(daily_changes).groupBy(*PURCHASE_DAY_KEYS)
            .agg(F.sum("n_purchases").cast("bigint").alias("n_purchases"),
                 F.sum("total_amount").cast("decimal(38,4)").alias("total_amount")))
