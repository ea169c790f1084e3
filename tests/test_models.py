"""Model queries: held-out accuracy, well-formed segments and forecasts, and shrinkage laws."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from martflow.models import loss_lines, players, win_rates
from martflow.sources.tables import read_table


def test_loss_classifier_beats_accuracy_floor(spark, small_dir):
    ol = read_table(spark, small_dir, "order_lines")
    scored = loss_lines.loss_line_classifier(ol)
    usable = loss_lines.usable_lines(ol)
    held = usable.where(loss_lines.holdout())
    joined = scored.join(held.select("row_id", "label"), "row_id")
    stats = joined.agg(F.count(F.lit(1)).alias("n"),
                       F.avg((F.col("is_loss").cast("double") == F.col("label")).cast("double")).alias("acc"),
                       F.min("p_loss").alias("lo"), F.max("p_loss").alias("hi")).first()
    assert stats.n == held.count() == scored.count()
    assert stats.acc >= 0.78
    assert 0.0 <= stats.lo and stats.hi <= 1.0


def test_segments_cover_each_player_once(spark, small_dir):
    gp = read_table(spark, small_dir, "game_purchases")
    ps = read_table(spark, small_dir, "player_sessions")
    seg = players.player_segments_kmeans(gp, ps, k=4).toPandas()
    players_all = set(r[0] for r in gp.select("player_id").union(ps.select("player_id")).distinct().collect())
    assert set(seg.player_id) == players_all and seg.player_id.is_unique
    assert set(seg.segment) <= {0, 1, 2, 3}
    means = seg.groupby("segment").n_purchases.mean().sort_index()
    assert means.is_monotonic_increasing


def test_forecast_shape(spark, small_dir):
    gp = read_table(spark, small_dir, "game_purchases")
    ps = read_table(spark, small_dir, "player_sessions")
    fc = players.player_spend_forecast(gp, ps, horizon_weeks=3).toPandas()
    assert (fc.forecast_spend >= 0).all()
    per_player = fc.groupby("player_id").weeks_ahead.apply(lambda w: tuple(sorted(w)))
    assert (per_player == (1, 2, 3)).all()


def test_shrinkage_between_observed_and_prior(spark, small_dir):
    cs = read_table(spark, small_dir, "character_sessions")
    out = win_rates.character_win_rate_model(cs).toPandas()
    m = out.prior_mean.iloc[0]
    rated = out[out.matches > 0]
    lo = rated[["observed_win_rate"]].assign(m=m).min(axis=1) - 1e-12
    hi = rated[["observed_win_rate"]].assign(m=m).max(axis=1) + 1e-12
    assert ((rated.expected_win_rate >= lo) & (rated.expected_win_rate <= hi)).all()
    # The prior mean is all wins over all rated matches, computed here with pandas.
    raw = cs.select("win_rate", "n_matches").toPandas().dropna()
    raw = raw[raw.n_matches > 0]
    assert abs((raw.win_rate * raw.n_matches).sum() / raw.n_matches.sum() - m) < 1e-9
    assert len(out) == cs.select("character_name", "season").distinct().count()
    assert isinstance(out, pd.DataFrame)


def test_forecast_beats_repeating_last_week(spark, small_dir):
    gp = read_table(spark, small_dir, "game_purchases")
    ps = read_table(spark, small_dir, "player_sessions")
    r = players.backtest_spend_forecast(gp, ps).first()
    assert r.n_players > 0
    assert r.model_mae < r.repeat_last_week_mae


def test_shrunken_rates_predict_held_out_sessions_better(spark, small_dir):
    cs = read_table(spark, small_dir, "character_sessions")
    fit = win_rates.character_win_rate_model(cs.where(F.col("session_id") % 2 == 0))
    held = (win_rates.group_outcomes(cs.where(F.col("session_id") % 2 == 1))
            .where(F.col("matches") > 0)
            .select("character_name", "season", F.col("matches").alias("held_matches"),
                    (F.col("wins") / F.col("matches")).alias("actual")))
    j = fit.where(F.col("matches") > 0).join(held, ["character_name", "season"])
    err = j.agg(
        (F.sum(F.col("held_matches") * (F.col("expected_win_rate") - F.col("actual")) ** 2)).alias("shrunk"),
        (F.sum(F.col("held_matches") * (F.col("observed_win_rate") - F.col("actual")) ** 2)).alias("raw")).first()
    assert err.shrunk <= err.raw


def test_segments_separate_players(spark, small_dir):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    gp = read_table(spark, small_dir, "game_purchases")
    ps = read_table(spark, small_dir, "player_sessions")
    seg = players.player_segments_kmeans(gp, ps)
    vec = VectorAssembler(inputCols=players.SEGMENT_FEATURES, outputCol="raw").transform(seg)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    silhouette = ClusteringEvaluator(predictionCol="segment", featuresCol="features").evaluate(
        scaled.withColumn("segment", F.col("segment").cast("double")))
    assert silhouette > 0.2


def test_groups_without_spread_get_the_overall_rate_whatever_their_size(spark):
    rows = [("a", "S1", 0.5, 100), ("b", "S1", 0.5, 100), ("c", "S1", 0.5, 100_000_000)]
    got = win_rates.character_win_rate_model(spark.createDataFrame(rows, "character_name string, season string, win_rate double, n_matches int"))
    assert {r.expected_win_rate for r in got.collect()} == {0.5}


def test_loss_training_lines_are_spread(spark, monkeypatch):
    monkeypatch.setattr(loss_lines, "TASK_LINES", 100)
    texts = {c: F.lit("x") for c in loss_lines.CATEGORICAL}
    lines = spark.range(3000).withColumnRenamed("id", "row_id").withColumns({**texts, "discount": F.lit(0.1), "quantity": F.lit(2.0), "label": F.lit(0.0)})
    spread = loss_lines.spread(lines)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == lines.count() and max(sizes) < 200
