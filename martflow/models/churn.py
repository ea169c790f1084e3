"""Which active players will stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.games import unique_sessions
from martflow.session import fresh_dir

DAYS = 28
FEATURES = ["last", "last_week", "last_fortnight", "recent", "all", "known"]


def activity_before(player_sessions: DataFrame, days: list[dt.date]) -> DataFrame:
    """What is known on each of ``days`` about the players active in the four weeks before it.

    ``left`` is 1 for players without a session in the four weeks that begin with the day.
    """
    sessions = unique_sessions(player_sessions.select("session_id", "player_id", "session_start"))
    midnight = [F.struct(F.lit(d).alias("day"), F.lit((d - dt.date(1970, 1, 1)).days * 86_400_000_000).alias("at")) for d in days]
    sessions = sessions.select("player_id", "session_start", F.inline(F.array(*midnight)))
    age = (F.col("at") - F.unix_micros("session_start")) / 86_400_000_000  # positive before the day
    sessions = sessions.withColumn("age", age).where(F.col("age") > -DAYS)
    past, log = F.when(F.col("age") > 0, F.col("age")), lambda c: F.log1p(c.cast("double"))
    within = lambda n: log(F.count(F.when(past <= n, 1)))
    players = sessions.groupBy("day", "player_id").agg(
        log(F.min(past)).alias("last"), within(7).alias("last_week"), within(14).alias("last_fortnight"), within(DAYS).alias("recent"),
        log(F.count(past)).alias("all"), log(F.max(past)).alias("known"), (F.count("*") == F.count(past)).cast("int").alias("left"))
    return players.where(F.col("recent") > 0)


def player_churn_risk(player_sessions: DataFrame, day: str = "2024-06-03", periods: int = 3) -> DataFrame:
    """(player_id, p_leaves) for the players active in the four weeks before ``day``.

    ``p_leaves`` is the probability of no session in the four weeks that begin with ``day``.  It is
    learnt from what players did after the same kind of four weeks, up to ``periods`` times earlier,
    so nothing from ``day`` on is used.  Without any such past it is 0.5.
    """
    today = dt.date.fromisoformat(day)
    days = [today - dt.timedelta(days=DAYS * k) for k in range(periods + 1)]
    known = player_sessions.where(F.unix_micros("session_start") < (today - dt.date(1970, 1, 1)).days * 86_400_000_000)
    path = fresh_dir(player_sessions.sparkSession, "player-activity")
    VectorAssembler(inputCols=FEATURES, outputCol="features").transform(activity_before(known, days)).write.parquet(path)
    players = player_sessions.sparkSession.read.parquet(path)
    past, now = players.where(F.col("day") < F.lit(today)), players.where(F.col("day") == F.lit(today))
    if past.isEmpty():
        return now.select("player_id", F.lit(0.5).alias("p_leaves"))
    model = LogisticRegression(labelCol="left", regParam=0.01).fit(past)
    score = sum((w * F.col(c) for w, c in zip(model.coefficients.tolist(), FEATURES)), F.lit(model.intercept))
    return now.select("player_id", (1 / (1 + F.exp(-score))).alias("p_leaves"))
