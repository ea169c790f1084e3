"""Player models: behaviour segments and next-weeks spend forecasts.

Both start from per-player features computed with Spark aggregates over the unique
purchases (earliest-received copy per purchase id) and unique sessions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.games import unique_purchases, unique_sessions, utc_date
from martflow.session import fresh_dir

SEGMENT_FEATURES = ["n_purchases", "avg_minutes", "avg_games"]


def player_features(game_purchases: DataFrame, player_sessions: DataFrame) -> DataFrame:
    """Per player in either table: purchases, spend, sessions and mean session minutes and games."""
    purchases = (unique_purchases(game_purchases).groupBy("player_id")
                 .agg(F.count(F.lit(1)).alias("n_purchases"),
                      F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("total_amount")))
    sessions = (unique_sessions(player_sessions).groupBy("player_id")
                .agg(F.count(F.lit(1)).alias("n_sessions"),
                     F.avg("session_minutes").alias("avg_minutes"),
                     F.avg(F.col("n_games").cast("double")).alias("avg_games")))
    return (purchases.join(sessions, "player_id", "full_outer")
            .select("player_id",
                    F.coalesce("n_purchases", F.lit(0)).cast("double").alias("n_purchases"),
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
                    F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
                    F.coalesce("avg_minutes", F.lit(0.0)).alias("avg_minutes"),
                    F.coalesce("avg_games", F.lit(0.0)).alias("avg_games")))


def player_segments_kmeans(game_purchases: DataFrame, player_sessions: DataFrame, k: int = 4,
                           seed: int = 11) -> DataFrame:
    """Cluster players on standardised purchases, mean session minutes and games per session.

    Returns (player_id, segment, the three features); segments are numbered by
    ascending mean purchases so that numbering is stable across runs.  The features are
    written once to the shared folder, since scaling, clustering and scoring all read them.
    """
    path = fresh_dir(game_purchases.sparkSession, "player-features")
    player_features(game_purchases, player_sessions).write.parquet(path)
    features = game_purchases.sparkSession.read.parquet(path)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(features)
    # Renumber clusters by the purchases coordinate of their centres (k values).
    kmeans = model.stages[-1]
    centres = sorted(range(k), key=lambda i: (float(kmeans.clusterCenters()[i][0]), i))
    segment = F.create_map(*[x for rank, i in enumerate(centres) for x in (F.lit(i), F.lit(rank))])
    return (model.transform(features)
            .select("player_id", segment[F.col("cluster")].cast("int").alias("segment"), *SEGMENT_FEATURES))


def weekly_spend(game_purchases: DataFrame) -> DataFrame:
    """(player_id, week_start, spend) over unique purchases; week_start is a Monday (UTC)."""
    return (unique_purchases(game_purchases)
            .withColumn("week_start", F.date_trunc("week", utc_date("purchase_ts")).cast("date"))
            .groupBy("player_id", "week_start")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("spend")))


def weekly_sessions(player_sessions: DataFrame) -> DataFrame:
    return (unique_sessions(player_sessions)
            .withColumn("week_start", F.date_trunc("week", utc_date("session_start")).cast("date"))
            .groupBy("player_id", "week_start").agg(F.count(F.lit(1)).alias("sessions")))


def player_spend_forecast(game_purchases: DataFrame, player_sessions: DataFrame, horizon_weeks: int = 4,
                          smoothing: float = 0.3, until=None) -> DataFrame:
    """Spend forecast per player for each of the next ``horizon_weeks`` weeks.

    ``until`` (a week start) ignores later weeks, for backtests.  Every week since the
    first active one counts, ``1 - smoothing`` times as much as the next; weeks without
    activity count as zero.  The forecast blends the weighted mean of weekly spend with
    the player's spend per session times the weighted mean of weekly sessions.  Weeks are
    summed per player directly: a week without activity adds nothing to a sum.
    """
    nothing = F.lit(0.0)
    activity = (weekly_spend(game_purchases).withColumn("sessions", nothing)
                .unionByName(weekly_sessions(player_sessions).withColumn("spend", nothing)
                             .withColumn("sessions", F.col("sessions").cast("double"))))
    if until is not None:
        activity = activity.where(F.col("week_start") <= F.lit(until))
    # First and last week with any activity: two dates from one global aggregate.
    first, last = activity.agg(F.min("week_start"), F.max("week_start")).first()
    if last is None:
        return activity.select("player_id", F.col("week_start"), F.lit(0).alias("weeks_ahead"),
                               F.lit(0.0).alias("forecast_spend")).limit(0)
    last_week = F.lit(last)
    total = sum((1 - smoothing) ** age for age in range((last - first).days // 7 + 1))
    weight = F.pow(F.lit(1 - smoothing), F.datediff(last_week, F.col("week_start")) / 7)
    per_player = (activity.groupBy("player_id")
                  .agg((F.sum(weight * F.col("spend")) / total).alias("recent_spend"),
                       (F.sum(weight * F.col("sessions")) / total).alias("recent_sessions"),
                       (F.sum("spend") / F.greatest(F.sum("sessions"), F.lit(1.0))).alias("spend_per_session")))
    forecast = 0.5 * F.col("recent_spend") + 0.5 * F.col("spend_per_session") * F.col("recent_sessions")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("weeks_ahead")
    return (per_player.select("player_id", forecast.alias("forecast"), ahead)
            .select("player_id", F.date_add(last_week, F.col("weeks_ahead") * 7).alias("week_start"), "weeks_ahead",
                    F.greatest(nothing, F.col("forecast")).alias("forecast_spend")))


def backtest_spend_forecast(game_purchases: DataFrame, player_sessions: DataFrame, horizon_weeks: int = 4,
                            **params) -> DataFrame:
    """Mean absolute error of the forecast over the last ``horizon_weeks`` weeks, hidden from it.

    Beside it stands the error of repeating each player's last visible week, the
    baseline the forecast has to beat.  One row: (n_players, model_mae, repeat_last_week_mae).
    """
    spend = weekly_spend(game_purchases)
    last = spend.agg(F.max("week_start")).first()[0]
    if last is None:
        raise ValueError("no purchases to backtest on")
    import datetime as dt

    cutoff = last - dt.timedelta(days=7 * horizon_weeks)
    forecast = player_spend_forecast(game_purchases, player_sessions, horizon_weeks=horizon_weeks,
                                     until=cutoff, **params)
    actual = spend.where(F.col("week_start") > F.lit(cutoff))
    last_seen = (spend.where(F.col("week_start") == F.lit(cutoff))
                 .select("player_id", F.col("spend").alias("repeat")))
    scored = (forecast.join(actual, ["player_id", "week_start"], "left")
              .join(last_seen, "player_id", "left")
              .select("player_id", F.coalesce("spend", F.lit(0.0)).alias("actual"), "forecast_spend",
                      F.coalesce("repeat", F.lit(0.0)).alias("repeat")))
    return scored.agg(F.countDistinct("player_id").alias("n_players"),
                      F.avg(F.abs(F.col("forecast_spend") - F.col("actual"))).alias("model_mae"),
                      F.avg(F.abs(F.col("repeat") - F.col("actual"))).alias("repeat_last_week_mae"))
