"""Purchases and sessions over time, product pairs, line history and the sales forecast."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.models.sales import sales_forecast_by_category, weekly_sales
from martflow.operators import baskets, play_history
from martflow.sources.tables import read_table
from martflow.streaming import jobs as sjobs
from martflow.streaming import tables as stables

PURCHASES = "purchase_id bigint, purchase_ts timestamp, received_ts timestamp, player_id string, purchase_type string, amount decimal(18,4)"
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def busy_player_rows(seed=1, n=3000):
    """Made-up purchases and sessions; one player has half of them, and many fall on the same minute."""
    rng = random.Random(seed)
    at = lambda: START + dt.timedelta(minutes=rng.randint(0, 14 * 1440))
    player = lambda: "busy" if rng.random() < 0.5 else f"p{rng.randint(1, 40)}"
    purchases = []
    for i in range(n):
        bought = at()
        purchases.append((i, bought, bought + dt.timedelta(hours=rng.choice([0, 1, 72, 73])), player(), "gems", rng.choice([None, Decimal(1), Decimal(-2)])))
    return purchases, [(i, player(), at()) for i in range(n // 2)]


def test_last_session_of_a_busy_player(spark):
    purchases, sessions = busy_player_rows()
    got = play_history.purchase_last_session(
        spark.createDataFrame(purchases + purchases[:50], PURCHASES),
        spark.createDataFrame(sessions + sessions[:50], "session_id bigint, player_id string, session_start timestamp")).collect()
    want = {p[0]: max(((s[2], s[0]) for s in sessions if s[1] == p[3] and s[2] <= p[1]), default=(None, None))[1] for p in purchases}
    assert len(got) == len(want) and {r.purchase_id: r.session_id for r in got} == want


def bursts(purchases, minutes=30):
    """Bursts by walking each player's on-time purchases in order."""
    out = []
    ordered = sorted((p[3], p[1], p[5]) for p in ((*p[:5], p[5] or 0) for p in purchases) if p[2] <= p[1] + dt.timedelta(hours=72))
    for player, rows in itertools.groupby(ordered, key=lambda r: r[0]):
        last = None
        for _, ts, amount in rows:
            if last is None or ts - last >= dt.timedelta(minutes=minutes):
                out.append([player, ts, ts, 0, 0])
            last = ts
            out[-1][2:] = [ts, out[-1][3] + 1, out[-1][4] + amount]
    return sorted(map(tuple, out))


def _bursts_of(df):
    utc = lambda ts: ts.astimezone(dt.timezone.utc)
    return sorted((r.player_id, utc(r.burst_start), utc(r.burst_end), r.n_purchases, int(r.total_amount or 0)) for r in df.collect())


def test_streamed_bursts_do_not_depend_on_arrival(spark, tmp_path):
    purchases, _ = busy_player_rows(2, 1200)
    # A later delivery with another time and player, which must not win however early it arrives.
    copies = [(i, ts + dt.timedelta(minutes=7), got + dt.timedelta(days=9), "other", kind, Decimal(5)) for i, ts, got, _, kind, _ in purchases[:200]]
    arriving = copies + purchases
    random.Random(3).shuffle(arriving)
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    schema = spark.createDataFrame([], PURCHASES).schema
    for k in range(3):  # each file arrives after the stream has stopped
        spark.createDataFrame(arriving[k::3], PURCHASES).coalesce(1).write.parquet(f"{source}/{k}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
        stables.run_update_aggregate(sjobs.first_deliveries(stream), sink, checkpoint).awaitTermination()
    first = stables.latest_values(spark, sink, ["purchase_id"])
    assert _bursts_of(play_history.purchase_bursts(sjobs.on_time(first))) == bursts(purchases)


def test_burst_without_amounts_has_no_total(spark):
    rows = [(1, START, START, "p", None, None), (2, START + dt.timedelta(minutes=30), START, "p", None, Decimal(1))]
    got = {r.burst_start.astimezone(dt.timezone.utc): r.total_amount for r in play_history.purchase_bursts(spark.createDataFrame(rows, PURCHASES)).collect()}
    assert got == {START: None, START + dt.timedelta(minutes=30): 1}


def test_retention_laws(spark, odd_dir):
    sessions = read_table(spark, odd_dir, "player_sessions")
    first = play_history.player_retention_by_cohort(sessions.union(sessions)).where("weeks_since = 0")
    assert first.where("retention <> 1").count() == 0
    assert first.agg(F.sum("cohort_size")).first()[0] == sessions.select("player_id").distinct().count()


@pytest.mark.parametrize("block", [3, 1000])
def test_pairs_of_a_large_order(spark, block):
    rng = random.Random(5)
    bought = [("large", f"p{i}") for i in range(60)] + [(f"o{i}", f"p{rng.randint(0, 90)}") for i in range(200) for _ in range(4)]
    held = {o: {p for q, p in bought if q == o} for o, _ in bought}
    want = Counter(pair for products in held.values() for pair in itertools.combinations(sorted(products), 2))
    rows = baskets.basket_pairs(baskets.baskets(spark.createDataFrame(bought * 2, "order_id string, product_id string")), block)
    assert {(r.product_a, r.product_b): r["count"] for r in rows.groupBy("product_a", "product_b").count().collect()} == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sales_forecast_beats_repeating_and_sees_no_later_rows(spark, request, folder):
    lines = read_table(spark, request.getfixturevalue(folder), "order_lines")
    actual = {(r.category, r.week_start): r.sales for r in weekly_sales(lines).collect()}
    forecast = {(r.category, r.week_start): r.forecast_sales for r in sales_forecast_by_category(lines).collect()}
    assert len(forecast) == 8 * len({category for category, _ in actual})
    error = lambda guess: sum((guess(c, week) - actual.get((c, week), 0)) ** 2 for c, week in forecast)
    assert error(lambda c, week: forecast[c, week]) < error(lambda c, week: actual.get((c, week - dt.timedelta(weeks=8)), 0))
    later = F.try_to_date("order_date", "M/d/yy") >= "2024-11-04"
    changed = lines.withColumn("sales", F.when(later, F.lit("99999")).otherwise(F.col("sales")))
    assert {(r.category, r.week_start): r.forecast_sales for r in sales_forecast_by_category(changed).collect()} == pytest.approx(forecast)
