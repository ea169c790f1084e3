"""Restated sales, publication, players online, churn risk and recommendations; all rows here are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from martflow.models.churn import activity_before, player_churn_risk
from martflow.operators import play_history
from martflow.plans import store_tables
from martflow.sources.tables import read_table

LINES = ("row_id bigint, order_id string, order_date string, customer_id string, country string, region string, state string, city string, "
         "product_id string, category string, sales string, quantity string, discount string, profit string")


def detail_of(rows, k):
    """Columns each place keeps, by going through the levels with plain sets."""
    left, out = {(r[4:8], r[3]) for r in rows}, {}
    for depth in (4, 3, 2, 1):
        groups = defaultdict(set)
        for place, customer in left:
            groups[place[:depth]].add(customer)
        out |= {place: depth for place, _ in left if len(groups[place[:depth]]) >= k}
        left = {(place, customer) for place, customer in left if place not in out}
    return out


def test_published_lines_hide_small_places(spark, tmp_path):
    rng = random.Random(4)
    pick = lambda some: rng.choices(some, range(len(some), 0, -1))[0]
    rows = [(i, f"o{i}", "1/2/24", f"c{rng.randint(1, 25)}", pick(["X", "Y", "Z", None]), pick(["n", None, "s"]), pick(["a", None, "b", "c"]),
             pick([None, "p", "q", "r", ""]), "P", "K", "1", "1", "0", "0") for i in range(150)]
    details = detail_of(rows, 5)
    want = Counter(tuple(v if k < details[r[4:8]] else None for k, v in enumerate(r[4:8])) for r in rows if r[4:8] in details)
    assert 0 < sum(want.values()) < len(rows) and len(set(details.values())) > 2
    df = spark.createDataFrame(rows + rows[:9], LINES)
    got = store_tables.publish_order_lines(spark, df, str(tmp_path / "a"), "made-up secret").collect()
    assert Counter((r.country, r.region, r.state, r.city) for r in got) == want
    assert spark.read.parquet(str(tmp_path / "a/withheld")).first().n_lines == len(rows) - len(got)
    again = store_tables.publish_order_lines(spark, df, str(tmp_path / "b"), "made-up secret").collect()
    other = store_tables.publish_order_lines(spark, df, str(tmp_path / "c"), "another made-up one").collect()
    codes = [{r.customer_code for r in rows} for rows in (got, again, other)]
    assert codes[0] == codes[1] and not codes[0] & codes[2]
    assert len(codes[0]) == len({r[3] for r in rows if r[4:8] in details})


def test_withheld_lines_count_once(spark, tmp_path):
    place = lambda i, customer, *where: (i, f"o{i}", None, customer, *where, "P", None, "1", None, "0", "0")
    rows = [place(i, f"c{i}", "X", None, "a", "p") for i in range(5)] + [place(9, "c1", "Y", None, None, ""), place(10, "c2", None, None, None, None)]
    got = store_tables.publish_order_lines(spark, spark.createDataFrame(rows * 3, LINES), str(tmp_path / "a"), "made-up secret")
    assert [r.city for r in got.collect()] == ["p"] * 5
    assert [r.n_lines for r in spark.read.parquet(str(tmp_path / "a/withheld")).collect()] == [2]
    none = store_tables.publish_order_lines(spark, spark.createDataFrame([], LINES), str(tmp_path / "b"), "made-up secret")
    assert none.count() == 0 and spark.read.parquet(str(tmp_path / "b/withheld")).first().n_lines == 0


def test_players_online_with_a_busy_player(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "busy" if rng.random() < 0.4 else f"p{rng.randint(1, 30)}", start + dt.timedelta(minutes=rng.randint(0, 600)), float(rng.choice([1, 5, 60, 130])))
            for i in range(400)]
    odd = [(900 + i, "q", start, m) for i, m in enumerate([None, 0.0, -3.0, float("nan"), float("inf")])]
    online = defaultdict(set)  # all times are full minutes
    for _, player, begin, minutes in rows:
        first = int((begin - start).total_seconds() // 60)
        for minute in range(first, first + int(minutes)):
            online[minute].add(player)
    want = {}
    for hour in {m // 60 for m in online}:
        there = [online.get(m, set()) for m in range(hour * 60, hour * 60 + 60)]
        want[hour] = (len(set().union(*there)), max(map(len, there)), float(sum(map(len, there))))
    df = spark.createDataFrame(rows + odd + rows[:40], "session_id bigint, player_id string, session_start timestamp, session_minutes double")
    got = play_history.players_online_by_hour(df).withColumn("hour", (F.unix_seconds("hour_start") - int(start.timestamp())) / 3600).collect()
    assert {int(r.hour): (r.n_players, r.peak_players, r.player_minutes) for r in got} == want


def test_churn_risk_beats_the_share_and_ignores_the_future(spark, small_dir):
    sessions = read_table(spark, small_dir, "player_sessions")
    risk = {r.player_id: r.p_leaves for r in player_churn_risk(sessions).collect()}
    outcome = {r.player_id: r.left for r in activity_before(sessions, [dt.date(2024, 6, 3)]).collect()}
    earlier = [r.left for r in activity_before(sessions.where("session_start < '2024-06-03'"), [dt.date(2024, 5, 6)]).collect()]
    assert set(risk) == set(outcome) and all(0 <= p <= 1 for p in risk.values())
    share = sum(earlier) / len(earlier)
    error = lambda p: sum((p(player) - left) ** 2 for player, left in outcome.items()) / len(outcome)
    assert error(risk.get) <= 1.05 * error(lambda _: share)
    changed = sessions.where("session_start < '2024-06-03'")
    assert {r.player_id: round(r.p_leaves, 9) for r in player_churn_risk(changed.union(changed)).collect()} == {k: round(p, 9) for k, p in risk.items()}
    assert player_churn_risk(sessions.limit(0)).count() == 0
