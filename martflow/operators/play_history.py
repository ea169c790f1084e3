"""Players' purchases and sessions in time order: last session, bursts, retention, players online.

A player's events are looked at day by day first.  What a day passes on to the next is one
small row, so even a player with a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.games import unique_purchases, utc_date


def purchase_last_session(game_purchases: DataFrame, player_sessions: DataFrame) -> DataFrame:
    """Each purchase with the session its player had started last by then.

    Among sessions that start at the same instant the greatest session_id is taken; both
    session columns are null for a purchase before the player's first session.  Purchases
    and sessions are merged in time order, never paired.
    """
    purchases = unique_purchases(game_purchases).select(
        "player_id", F.col("purchase_ts").alias("ts"), "purchase_id", "amount", F.lit(None).cast("struct<start:timestamp,id:bigint>").alias("session"))
    sessions = player_sessions.select(
        "player_id", F.col("session_start").alias("ts"), F.lit(None).cast("bigint").alias("purchase_id"), F.lit(None).cast("decimal(18,4)").alias("amount"),
        F.struct(F.col("session_start").alias("start"), F.col("session_id").alias("id")).alias("session"))
    day = utc_date("ts").alias("day")
    events = purchases.unionByName(sessions).withColumn("day", day)
    # The range frame takes in all sessions that start at the purchase's own instant.
    so_far = Window.partitionBy("player_id", "day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("last", F.max("session").over(so_far))
    # The days of all deliveries include those of the purchases and need no shuffle by purchase.
    bought = game_purchases.select("player_id", F.col("purchase_ts").alias("ts"), F.lit(None).alias("session"))
    days = bought.union(sessions.select("player_id", "ts", "session")).groupBy("player_id", day).agg(F.max("session").alias("session"))
    before = Window.partitionBy("player_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("player_id", "day", F.max("session").over(before).alias("earlier"))
    last = F.coalesce("last", "earlier")
    return events.where("purchase_id is not null").join(days, ["player_id", "day"]).select(
        "purchase_id", "player_id", F.col("ts").alias("purchase_ts"), "amount", last["id"].alias("session_id"), last["start"].alias("session_start"))


def purchase_bursts(purchases: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Runs of a player's purchases with less than ``gap`` between neighbours.

    ``purchases`` has each purchase once.  Returns (player_id, burst_start, burst_end,
    n_purchases, total_amount); refunds count negative, and a burst without any amount has
    a null total.  Sessions are built within each day, of which a player has few, and
    those that go on over midnight are then joined.
    """
    # A session window also takes in a row exactly one gap after the last one.
    session = F.session_window("purchase_ts", f"{gap} -1 microseconds")
    parts = purchases.groupBy("player_id", utc_date("purchase_ts").alias("day"), session).agg(
        F.min("purchase_ts").alias("first"), F.max("purchase_ts").alias("last"), F.count("*").alias("n"), F.sum("amount").alias("amount"))
    order = Window.partitionBy("player_id").orderBy("first")
    apart = F.coalesce(F.col("first") >= F.lag("last").over(order) + F.expr(f"interval {gap}"), F.lit(True))
    parts = parts.withColumn("apart", apart.cast("int")).withColumn("burst", F.sum("apart").over(order))
    return parts.groupBy("player_id", "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("n").alias("n_purchases"),
        F.sum("amount").cast("decimal(38,4)").alias("total_amount")).drop("burst")


def week_start(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))


def player_retention_by_cohort(player_sessions: DataFrame) -> DataFrame:
    """Share of the players who started in a week that play again in each later week.

    One row per starting week and number of weeks since in which any of them is active.
    A player is reduced to the set of weeks played, so repeated sessions do not count.
    """
    played = player_sessions.select("player_id", week_start(utc_date("session_start")).alias("week"))
    weeks = played.groupBy("player_id").agg(F.collect_set("week").alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    counts = active.groupBy("cohort_week", since).agg(F.count("*").alias("n_players"))
    # All players of a cohort are active in its first week, which has the most.
    size = F.max("n_players").over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_since", "n_players", size.alias("cohort_size"), (F.col("n_players") / size).alias("retention"))


HOUR, SECOND = 3_600_000_000, 1_000_000  # in microseconds


def players_online_by_hour(player_sessions: DataFrame) -> DataFrame:
    """Players online in each UTC hour, the most at one moment, and their minutes online.

    A session runs from its start for ``session_minutes``, the end not included; one
    without a finite, positive length is left out.  Overlapping sessions of a player count
    once.  Sessions are cut at full hours.  Comings and goings are then added up within each
    second first, so that a busy hour is spread over many tasks.
    """
    begin = F.unix_micros("session_start")
    length = F.round(F.col("session_minutes") * (60 * SECOND)).cast("bigint")
    played = player_sessions.where("session_minutes > 0 and session_minutes < double('infinity')")
    played = played.select("player_id", begin.alias("begin"), (begin + length).alias("end")).where("begin < end")
    hours = F.sequence(_floor("begin", HOUR), _floor(F.col("end") - 1, HOUR), F.lit(HOUR))
    parts = played.withColumn("hour", F.explode(hours)).groupBy("player_id", "hour", F.greatest("begin", "hour").alias("begin")).agg(
        F.max(F.least("end", F.col("hour") + HOUR)).alias("end"))

    # Of each session only the part after the end of all earlier ones is new.
    earlier = Window.partitionBy("player_id", "hour").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("reached", F.max("end").over(earlier))
    parts = parts.withColumn("begin", F.greatest("begin", "reached")).where("begin < end")
    comes = F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), F.col("reached").isNull().cast("int").alias("players"),
                     (F.col("end") - F.col("begin")).alias("online"))
    goes = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("players"), F.lit(0).cast("bigint").alias("online"))
    sums = [F.sum(c).alias(c) for c in ("change", "players", "online")]
    moments = parts.select("hour", F.inline(F.array(comes, goes))).groupBy("hour", "at").agg(*sums)

    moments = moments.withColumn("second", _floor("at", SECOND))
    so_far = F.sum("change").over(Window.partitionBy("hour", "second").orderBy("at"))
    seconds = moments.withColumn("peak", so_far).groupBy("hour", "second").agg(F.max("peak").alias("peak"), *sums)
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1))
    seconds = seconds.withColumn("peak", F.col("peak") + F.coalesce(before, F.lit(0)))
    return seconds.groupBy("hour").agg(
        F.sum("players").alias("n_players"), F.max("peak").alias("peak_players"), (F.sum("online") / (60 * SECOND)).alias("player_minutes"),
    ).select(F.timestamp_micros("hour").alias("hour_start"), "n_players", "peak_players", "player_minutes")


def _floor(micros: Column | str, unit: int) -> Column:
    """The last full ``unit`` at or before a time."""
    micros = F.col(micros) if isinstance(micros, str) else micros
    return micros - F.pmod(micros, F.lit(unit))
