"""Streaming jobs: a restart in the middle of the stream gives the same final result as one run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from martflow.operators import games, words
from martflow.sources.tables import read_table
from martflow.streaming import jobs as sjobs
from martflow.streaming import tables as stables


def _split_into_files(df, folder, order_col, n_files, only=None):
    """Write ``df`` as ``n_files`` Parquet files in ``order_col`` order, one per arriving batch.

    ``only`` limits the write to some of the files, to deliver the rest later.
    """
    keys = sorted(r[0] for r in df.select(order_col).distinct().collect())
    bounds = [keys[len(keys) * i // n_files] for i in range(1, n_files)]
    bucket = F.lit(n_files)
    for i, b in reversed(list(enumerate(bounds, start=1))):
        bucket = F.when(F.col(order_col) < F.lit(b), F.lit(i)).otherwise(bucket)
    ranked = df.withColumn("_bucket", bucket)
    for b in (only or range(1, n_files + 1)):
        ranked.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.parquet(os.path.join(folder, f"part{b:03d}"))


def _stream(spark, folder, schema, max_files=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files)) \
        .option("recursiveFileLookup", "true").parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_purchase_ingest_restarts_without_loss_or_repeat(spark, odd_dir, scratch_dir):
    gp = read_table(spark, odd_dir, "game_purchases")
    src = os.path.join(scratch_dir, "src")
    target, ck, daily = (os.path.join(scratch_dir, x) for x in ("table", "ck", "daily"))
    _split_into_files(gp, src, "received_ts", 4, only=[1, 2])
    sjobs.run_purchase_ingest(spark, _stream(spark, src, gp.schema), target, ck, daily).awaitTermination()
    # Replaying batch 1 with the rows it had (as after a failure before its commit) changes nothing.
    second = spark.read.parquet(os.path.join(src, "part002"))
    sjobs.purchase_ingest_writer(spark, target, daily)(second, 1)
    _split_into_files(gp, src, "received_ts", 4, only=[3, 4])
    sjobs.run_purchase_ingest(spark, _stream(spark, src, gp.schema), target, ck, daily).awaitTermination()
    got = sjobs.read_ingested_purchases(spark, target)
    assert got.count() == gp.select("purchase_id").distinct().count()
    assert _rows(got) == _rows(games.unique_purchases(gp).select(*games.PURCHASE_COLUMNS))
    totals = sjobs.read_daily_totals(spark, daily)
    expected = sjobs.daily_purchase_totals(sjobs.on_time(games.unique_purchases(gp))
                                           .withColumn("purchase_date", games.utc_date("purchase_ts")))
    assert _rows(totals) == _rows(expected)


def test_word_count_stream_survives_restart(spark, small_dir, scratch_dir):
    tl = read_table(spark, small_dir, "text_lines")
    src = os.path.join(scratch_dir, "src")
    _split_into_files(tl, src, "line_no", 3)
    sink, ck = os.path.join(scratch_dir, "changes"), os.path.join(scratch_dir, "ck")
    agg = sjobs.word_counts(_stream(spark, src, tl.schema))
    q = (agg.writeStream.outputMode("update").foreachBatch(stables.changelog_writer(sink))
         .option("checkpointLocation", ck).trigger(processingTime="0 seconds").start())
    q.processAllAvailable()
    q.stop()
    q = stables.run_update_aggregate(sjobs.word_counts(_stream(spark, src, tl.schema)), sink, ck)
    q.awaitTermination()
    got = stables.latest_values(spark, sink, ["word"])
    assert _rows(got) == _rows(words.word_count(tl))


def test_compacted_changelog_gives_the_same_counts(spark, small_dir, scratch_dir):
    tl = read_table(spark, small_dir, "text_lines")
    src = os.path.join(scratch_dir, "src")
    sink, ck, snaps = (os.path.join(scratch_dir, x) for x in ("changes", "ck", "snapshots"))
    _split_into_files(tl, src, "line_no", 3, only=[1, 2])
    stables.run_update_aggregate(sjobs.word_counts(_stream(spark, src, tl.schema)), sink, ck).awaitTermination()
    upto = stables.compact_changelog(spark, sink, snaps, ["word"])
    assert upto == 1
    assert stables.compact_changelog(spark, sink, snaps, ["word"]) == 1
    _split_into_files(tl, src, "line_no", 3, only=[3])
    stables.run_update_aggregate(sjobs.word_counts(_stream(spark, src, tl.schema)), sink, ck).awaitTermination()
    with_snapshot = stables.latest_values(spark, sink, ["word"], snapshots=snaps)
    assert _rows(with_snapshot) == _rows(stables.latest_values(spark, sink, ["word"])) == _rows(words.word_count(tl))
    assert stables.compact_changelog(spark, sink, snaps, ["word"]) == 2
    assert _rows(stables.latest_values(spark, sink, ["word"], snapshots=snaps)) == _rows(words.word_count(tl))


def _group_lines(df):
    by_file = {}
    for r in sorted((r.file_name, r.line_no, r.line) for r in df.collect()):
        by_file.setdefault(r[0], []).append((r[1], r[2]))
    return by_file


def test_purchase_ingest_survives_a_stop_in_its_first_batch_and_reused_ids(spark, odd_dir, scratch_dir):
    # One delivery per received day; in these rows some ids come again with another purchase date.
    purchases = read_table(spark, odd_dir, "game_purchases")
    target = os.path.join(scratch_dir, "table")
    os.makedirs(os.path.join(target, "_temporary", "0"))  # what a stop within the first batch leaves
    write = sjobs.purchase_ingest_writer(spark, target)
    day = F.dayofyear("received_ts") % 4
    for batch in range(4):
        write(purchases.where(day == batch), batch)
    write(purchases.where(day == 3), 3)  # replayed after a stop
    rows = sjobs.read_ingested_purchases(spark, target)
    assert rows.count() == purchases.select("purchase_id").distinct().count() == rows.select("purchase_id").distinct().count()
