"""Report jobs write the promised text layouts, in order where order is promised."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.operators import retail, words
from martflow.plans import reports
from martflow.sources.tables import read_table


def part_lines(folder: str) -> list[str]:
    """Lines of all part files, files taken in name order."""
    out = []
    for path in sorted(glob.glob(os.path.join(folder.removeprefix("file:"), "part-*"))):
        with open(path, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_customer_profit_report_lines_and_drop_count(spark, small_dir, scratch_dir):
    ol = read_table(spark, small_dir, "order_lines")
    rep = reports.customer_profit_report(spark, ol, os.path.join(scratch_dir, "profit-"), epoch=1700000000)
    assert rep.folder.endswith("profit-1700000000")
    totals = {r.customer_id: r.total_profit for r in retail.profit_totals(ol).collect()}
    lines = part_lines(rep.folder)
    assert len(lines) == len(totals)
    for line in lines:
        key, value = line.split("\t")
        assert Decimal(value) == totals[key] and len(value.split(".")[1]) == 4
    invalid = ol.where(~F.trim("profit").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$") | F.col("profit").isNull()).count()
    assert rep.dropped == {"invalid_profit": invalid}
    with pytest.raises(FileExistsError):
        reports.customer_profit_report(spark, ol, os.path.join(scratch_dir, "profit-"), epoch=1700000000)


def test_non_integer_k_fails_before_reading(spark, scratch_dir):
    # The table folder does not exist: the check on k must come first.
    missing = spark.read.format("parquet").option("path", os.path.join(scratch_dir, "nothing"))
    with pytest.raises(ValueError):
        reports.top_customers_report(spark, missing, os.path.join(scratch_dir, "top-"), k="ten")


@pytest.fixture()
def uncoalesced(spark):
    """Keep every shuffle partition, so small sorted outputs still span several files."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def test_distinct_names_are_bare_lines(spark, small_dir, scratch_dir):
    ol = read_table(spark, small_dir, "order_lines")
    rep = reports.distinct_customer_report(spark, ol, os.path.join(scratch_dir, "names-"))
    lines = part_lines(rep.folder)
    assert all("\t" not in line for line in lines)
    assert sorted(lines) == sorted(r.customer_name for r in retail.distinct_customers(ol).collect())


def test_word_count_report_keeps_words_seen_twice(spark, small_dir, scratch_dir):
    tl = read_table(spark, small_dir, "text_lines")
    rep = reports.word_count_report(spark, tl, os.path.join(scratch_dir, "wc-"))
    got = dict(line.split("\t") for line in part_lines(rep.folder))
    expected = {r.word: str(r.n) for r in words.word_count(tl, min_count=2).collect()}
    assert got == expected


def test_grouping_report_sections(spark, small_dir, scratch_dir):
    ol = read_table(spark, small_dir, "order_lines")
    rep = reports.sales_grouping_report(spark, ol, os.path.join(scratch_dir, "grp-"))
    lines = part_lines(rep.folder)
    kinds = {line.split(":")[0] for line in lines}
    assert kinds == {"DateState", "DateCategory", "Order"}
    order_line = next(line for line in lines if line.startswith("Order:"))
    assert order_line.split("\t")[1].startswith("distinctProducts:") and ",totalQuantity:" in order_line
    assert len(lines) == rep.result.count()
    assert set(rep.dropped) == {"invalid_sales", "invalid_order_date", "invalid_quantity"}


def test_datamart_reports_write_five_folders(spark, small_dir, scratch_dir):
    t = {n: read_table(spark, small_dir, n) for n in
         ("game_purchases", "player_sessions", "event_purchases", "character_sessions")}
    folders = reports.game_datamart_reports(spark, t["game_purchases"], t["player_sessions"],
                                            t["event_purchases"], t["character_sessions"],
                                            os.path.join(scratch_dir, "dm-"), epoch=1700000000)
    assert list(folders) == ["daily_purchases", "player_sessions", "event_periods", "character_sessions",
                             "win_rates"]
    counts = {r.report: r.n_lines for r in reports.report_line_counts(spark, folders).collect()}
    assert counts["event_periods"] == t["event_purchases"].select("event_id").distinct().count()
    assert counts["character_sessions"] == counts["win_rates"]
    first = part_lines(folders["event_periods"])[0].split("\t")
    assert len(first[1].split(",")) == 3
