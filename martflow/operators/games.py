"""Game datamart metrics: purchases, sessions, event periods and character seasons.

Redelivered purchases are collapsed to their first delivery by a window on the
purchase id whose per-key limit also runs before the shuffle; repeated session rows
are exact copies and are collapsed by a hash distinct.  Report aggregates then
combine partial sums per report key on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.rows import first_per_key

# Period labels of event purchases, matched exactly (case and spaces count).
PERIOD_PRE = "pre"
PERIOD_DURING = "pendant"
PERIOD_POST = "post"


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


PURCHASE_COLUMNS = ["purchase_id", "purchase_ts", "received_ts", "player_id", "purchase_type", "amount"]


def unique_purchases(game_purchases: DataFrame) -> DataFrame:
    """One row per purchase_id: its earliest-received copy.

    Redelivered copies normally agree apart from ``received_ts``; when they do not,
    the first delivery is the purchase (ties broken by the remaining columns), the
    same copy a stream consumer keeps.  ``row_number() = 1`` over the purchase id is
    planned with a partial per-key limit before the shuffle, so many copies of one
    purchase collapse on the map side.
    """
    order = ["received_ts", "purchase_ts", "player_id", "purchase_type", "amount"]
    return first_per_key(game_purchases, ["purchase_id"], order).select(*PURCHASE_COLUMNS)


def purchases_by_day_player_type(game_purchases: DataFrame) -> DataFrame:
    """Distinct purchases and exact amount per (UTC purchase date, player, purchase type)."""
    return (unique_purchases(game_purchases)
            .groupBy(utc_date("purchase_ts").alias("purchase_date"), "player_id", "purchase_type")
            .agg(F.count(F.lit(1)).alias("n_purchases"),
                 F.sum("amount").cast("decimal(38,4)").alias("total_amount")))


def unique_sessions(player_sessions: DataFrame) -> DataFrame:
    """One row per session_id; repeated session rows are exact copies, so whole-row distinct."""
    return player_sessions.distinct()


def player_session_stats(player_sessions: DataFrame) -> DataFrame:
    """Per player: total purchases (0 if none), mean session minutes and mean games per session."""
    once = (player_sessions
            .groupBy("player_id", "session_id")
            .agg(F.first("n_purchases", ignorenulls=True).alias("n_purchases"),
                 F.first("session_minutes", ignorenulls=True).alias("session_minutes"),
                 F.first("n_games", ignorenulls=True).alias("n_games")))
    return (once.groupBy("player_id")
            .agg(F.coalesce(F.sum("n_purchases"), F.lit(0)).cast("bigint").alias("total_purchases"),
                 F.avg("session_minutes").alias("avg_minutes"),
                 F.avg(F.col("n_games").cast("double")).alias("avg_games")))


def _period_sum(label: str) -> Column:
    hit = (F.col("period") == label) & F.col("n_purchases").isNotNull()
    return F.sum(F.when(hit, F.col("n_purchases")).otherwise(0)).cast("bigint")


def event_purchases_by_period(event_purchases: DataFrame) -> DataFrame:
    """Per event: purchases labelled 'pre', 'pendant' (during) and 'post'; other labels add 0."""
    return (event_purchases.groupBy("event_id")
            .agg(_period_sum(PERIOD_PRE).alias("n_pre"),
                 _period_sum(PERIOD_DURING).alias("n_during"),
                 _period_sum(PERIOD_POST).alias("n_post")))


def sessions_by_character_season(character_sessions: DataFrame) -> DataFrame:
    """Sessions per (character_name, season), exact text."""
    return (character_sessions.groupBy("character_name", "season")
            .agg(F.count(F.lit(1)).alias("n_sessions")))


def win_rate_by_character_season(character_sessions: DataFrame) -> DataFrame:
    """Unweighted mean of non-null session win rates per (character_name, season)."""
    return (character_sessions.groupBy("character_name", "season")
            .agg(F.avg("win_rate").alias("avg_win_rate")))


def character_season_summary(character_sessions: DataFrame) -> DataFrame:
    """Sessions, rated sessions, mean win rate and matches per (character_name, season)."""
    return (character_sessions.groupBy("character_name", "season")
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.count("win_rate").alias("n_rated"),
                 F.avg("win_rate").alias("avg_win_rate"),
                 F.sum("n_matches").cast("bigint").alias("total_matches")))


def player_purchase_summary(game_purchases: DataFrame, player_sessions: DataFrame) -> DataFrame:
    """Per player in either table: purchases and spend beside session count and mean minutes."""
    purchases = (unique_purchases(game_purchases)
                 .groupBy("player_id")
                 .agg(F.count(F.lit(1)).alias("n_purchases"),
                      F.sum("amount").cast("decimal(38,4)").alias("total_amount")))
    sessions = (player_sessions
                .groupBy("player_id", "session_id")
                .agg(F.first("session_minutes", ignorenulls=True).alias("session_minutes"))
                .groupBy("player_id")
                .agg(F.count(F.lit(1)).alias("n_sessions"), F.avg("session_minutes").alias("avg_minutes")))
    return (purchases.join(sessions, "player_id", "full_outer")
            .select("player_id",
                    F.coalesce("n_purchases", F.lit(0)).cast("bigint").alias("n_purchases"),
                    "total_amount",
                    F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
                    "avg_minutes"))


# Purchase types as the game defines them; other spellings are flagged by the quality summary.
CANONICAL_PURCHASE_TYPES = ["gems", "coins", "skin", "battle_pass", "bundle"]
# Deliveries later than this after the purchase are flagged as late.
LATE_AFTER = "72 hours"


def purchase_quality_summary(game_purchases: DataFrame) -> DataFrame:
    """One row per check on the delivered purchases: how many rows fail it.

    Checks: purchase_type null, purchase_type not one of the canonical lower-case
    types, amount null, amount negative (refunds), delivered more than 72 hours
    after purchase, and redelivered copies (rows minus distinct purchase ids).  The
    counts are one global aggregate; the distinct id count is a scalar subquery.
    """
    t, a = F.col("purchase_type"), F.col("amount")
    late = F.col("received_ts") > F.col("purchase_ts") + F.expr(f"INTERVAL {LATE_AFTER}")
    checks = {
        "purchase_type_null": t.isNull(),
        "purchase_type_not_canonical": t.isNotNull() & ~t.isin(*CANONICAL_PURCHASE_TYPES),
        "amount_null": a.isNull(),
        "amount_negative": a < 0,
        "delivered_late": late,
    }
    n_ids = game_purchases.select(F.count_distinct("purchase_id")).scalar()
    counts = game_purchases.agg(F.count(F.lit(1)).alias("n_rows"),
                                *[F.count_if(c).alias(name) for name, c in checks.items()])
    names = [*checks, "redelivered_copies"]
    counts = counts.withColumn("redelivered_copies", F.col("n_rows") - n_ids)
    pairs = ", ".join(f"'{n}', {n}" for n in names)
    return counts.selectExpr("n_rows", f"stack({len(names)}, {pairs}) AS (check_name, n_failing)") \
        .select("check_name", F.col("n_rows").cast("bigint"), F.col("n_failing").cast("bigint"))


def event_period_label_audit(event_purchases: DataFrame) -> DataFrame:
    """Rows and purchases per stored period label, and whether the period counts use it.

    Only the exact labels 'pre', 'pendant' and 'post' are counted by the per-event
    summaries; this shows what other spellings (case, spaces, 'other', null) hold.
    """
    counted = F.col("period").isin(PERIOD_PRE, PERIOD_DURING, PERIOD_POST)
    return (event_purchases.groupBy("period")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum("n_purchases"), F.lit(0)).cast("bigint").alias("n_purchases"))
            .withColumn("counted", F.coalesce(counted, F.lit(False))))


def event_spend_effect(event_purchases: DataFrame, game_purchases: DataFrame) -> DataFrame:
    """Paying players and spending during each event and in equally many days before it.

    An event lasts from the first to the last date of its rows labelled as during it; one
    without such rows is left out.  Purchases count for every event whose days include
    them, refunds negative.  They are summed per player and day before they meet the
    days of the events.  ``change`` is null where nothing was spent before.
    """
    events = event_purchases.where(F.col("period") == PERIOD_DURING).groupBy("event_id").agg(
        F.min("purchase_date").alias("event_start"), F.max("purchase_date").alias("event_end"))
    first = F.date_sub("event_start", F.datediff("event_end", "event_start") + 1)
    days = events.select("event_id", "event_start", F.explode(F.sequence(first, "event_end")).alias("day"))
    days = days.select("event_id", "day", (F.col("day") >= F.col("event_start")).alias("during"))
    spent = unique_purchases(game_purchases).groupBy(utc_date("purchase_ts").alias("day"), "player_id").agg(F.sum("amount").alias("amount"))

    during, before = F.col("during"), ~F.col("during")
    players = days.join(spent, "day").groupBy("event_id", "player_id").agg(
        F.max(before.cast("int")).alias("players_before"), F.max(during.cast("int")).alias("players_during"),
        F.sum(F.when(before, F.col("amount"))).alias("amount_before"), F.sum(F.when(during, F.col("amount"))).alias("amount_during"))
    counts, amounts = ["players_before", "players_during"], ["amount_before", "amount_during"]
    totals = players.groupBy("event_id").agg(*(F.sum(c).alias(c) for c in counts + amounts))
    totals = events.join(totals, "event_id", "left").select(
        "event_id", "event_start", "event_end", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts),
        *(F.coalesce(c, F.lit(0)).cast("decimal(38,4)").alias(c) for c in amounts))
    ratio = F.col("amount_during").cast("double") / F.col("amount_before").cast("double")
    return totals.withColumn("change", F.when(F.col("amount_before") > 0, ratio - 1))
