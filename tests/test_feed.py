"""Order feed parsing checked against a line-by-line parse with Python's csv module."""

from __future__ import annotations

import csv
import os
import datetime as dt
import re
from decimal import Decimal

import pytest
from martflow.sources.tables import read_table

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
MDY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})")


def _date(s):
    m = MDY.fullmatch(s or "")
    if not m:
        return None
    try:
        return dt.date(2000 + int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def _dec(s):
    t = (s or "").strip(" ")
    return Decimal(t).quantize(Decimal("0.0001")) if DECIMAL.fullmatch(t) else None


def _int(s):
    t = (s or "").strip(" ")
    return int(t) if INTEGER.fullmatch(t) else None


def feed_unquote(x: str) -> str:
    return x[1:-1].replace('""', '"') if len(x) >= 2 and x[0] == x[-1] == '"' else x


def brute_force(line: str):
    """(n_fields, unquoted fields, reason) of one raw line."""
    raw = line.split(",")  # field count is over raw pieces re-joined inside quotes below
    fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False)) if line else [""]
    pieces, buf, quotes = [], [], 0
    for piece in raw:
        buf.append(piece)
        quotes += piece.count('"')
        if quotes % 2 == 0:
            pieces.append(",".join(buf))
            buf, quotes = [], 0
    if buf:
        pieces.append(",".join(buf))
    n = len(pieces)
    while n and pieces[n - 1] == "":
        n -= 1
    if not line.strip("".join(chr(c) for c in range(33))):
        n = 0
    if not line.strip(" \t\r\n\x0b\x0c"):
        reason = "blank"
    elif n < 21:
        reason = "too_few_fields"
    elif not INTEGER.fullmatch(fields[0]):
        reason = "bad_row_id"
    elif _date(fields[2]) is None or _date(fields[3]) is None:
        reason = "bad_date"
    elif None in (_dec(fields[17]), _dec(fields[19]), _dec(fields[20]), _int(fields[18])):
        reason = "bad_number"
    else:
        reason = None
    return n, fields, reason


def test_export_files_read_back_with_line_numbers(spark, small_dir, scratch_dir):
    from martflow.sources.delimited import scan_export_lines

    fd = read_table(spark, small_dir, "order_feed")
    rows = sorted((r.file_name, r.line_no, r.line) for r in fd.collect())
    by_file = {}
    for name, no, line in rows:
        by_file.setdefault(name, []).append((no, line))
    for name, numbered in by_file.items():
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        assert [n for n, _ in numbered] == list(range(len(numbered)))
        with open(path, "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for _, line in numbered))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16k")  # several blocks per file, so numbering crosses splits
    try:
        got = sorted((r.file_name, r.line_no, r.line) for r in scan_export_lines(spark, scratch_dir).collect())
    finally:
        spark.conf.set(key, before)
    assert got == rows
