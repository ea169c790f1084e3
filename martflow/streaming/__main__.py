"""Run a streaming job against a landing folder of Parquet files, resumable from its root.

    python -m martflow.streaming <job> <source_folder> <root> [--once] [--every "1 minute"]
        [--files-per-trigger N] [--master URL]

Jobs: ``purchases`` (exactly-once purchase table and daily totals), ``words`` and
``feed`` (both also over plain text files with ``--format text``: prose files, or raw
export CSV files whose lines are numbered per file),
``event_periods``, ``sessions``, ``feed`` (order feed load).  Files landing in the
source folder are picked up by later triggers; the checkpoint under ``root`` records
what was processed, so stopping and restarting neither loses nor repeats input.
``--once`` processes what is there and stops.
"""

from __future__ import annotations

import argparse
import sys

from martflow.plans import feed_load
from martflow.session import build_session
from martflow.streaming import jobs, tables

AGGREGATES = {
    "words": (jobs.word_counts, ["word"]),
    "event_periods": (jobs.event_period_counts, ["event_id"]),
    "sessions": (jobs.player_session_stats, ["player_id"]),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martflow.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["purchases", "feed", *AGGREGATES])
    parser.add_argument("source")
    parser.add_argument("root")
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--every", default="1 minute")
    parser.add_argument("--files-per-trigger", type=int, default=None)
    parser.add_argument("--compact-every", type=int, default=3600,
                        help="seconds between change-log compactions of running aggregates")
    parser.add_argument("--master", default=None)
    parser.add_argument("--format", choices=["parquet", "text"], default="parquet",
                        help="text: plain files, one row per line (words and feed jobs)")
    args = parser.parse_args(argv)
    if args.format == "text" and args.job not in ("words", "feed"):
        parser.error("--format text only applies to the words and feed jobs")

    spark = build_session(args.master, app_name=f"martflow-stream-{args.job}")
    if args.job == "feed" and args.format == "text":
        query = feed_load.run_feed_load_from_files(spark, args.source, args.root.rstrip("/"),
                                                   available_now=args.once,
                                                   max_files_per_trigger=args.files_per_trigger)
        query.awaitTermination()
        return 0
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if args.files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(args.files_per_trigger))
    if args.format == "text":
        stream = reader.text(args.source).withColumnRenamed("value", "line")
    else:
        stream = reader.schema(spark.read.parquet(args.source).schema).parquet(args.source)
    root = args.root.rstrip("/")

    if args.job == "purchases":
        writer = (stream.writeStream
                  .foreachBatch(jobs.purchase_ingest_writer(spark, f"{root}/purchases", f"{root}/daily_changes"))
                  .option("checkpointLocation", f"{root}/_checkpoint"))
    elif args.job == "feed":
        writer = (stream.writeStream.foreachBatch(feed_load.feed_batch_writer(root))
                  .option("checkpointLocation", f"{root}/_checkpoint"))
    else:
        build, _ = AGGREGATES[args.job]
        writer = (build(stream).writeStream.outputMode("update")
                  .foreachBatch(tables.changelog_writer(f"{root}/changes"))
                  .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if args.once else writer.trigger(processingTime=args.every)
    query = writer.start()
    if args.job not in AGGREGATES:
        query.awaitTermination()
        return 0
    keys = AGGREGATES[args.job][1]
    # Fold committed change batches into a snapshot now and then, and once at the end.
    while not query.awaitTermination(args.compact_every):
        tables.compact_changelog(spark, f"{root}/changes", f"{root}/snapshots", keys)
    tables.compact_changelog(spark, f"{root}/changes", f"{root}/snapshots", keys)
    return 0


if __name__ == "__main__":
    sys.exit(main())
