"""Run one job from the command line.

    python -m martflow <job> <table_folder> [--master local[8]] [--show N] [--out PATH] [--explain]
    python -m martflow --list

``job`` is a function name in ``martflow.plans.jobs``.  The result is shown, or
written as Parquet to ``--out`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from martflow.plans import jobs
from martflow.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan first")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in known or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing table folder")
    spark = build_session(args.master)
    result = known[args.job](spark, args.tables)
    if args.explain:
        result.explain("formatted")
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
