"""Weekly sales forecast per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.checks import decimal_value, mdy_date
from martflow.operators.play_history import week_start
from martflow.operators.retail import dedupe_order_lines


def weekly_sales(order_lines: DataFrame) -> DataFrame:
    """(category, week_start, sales) from lines with a category, a real order date and valid sales."""
    lines = dedupe_order_lines(order_lines.select("row_id", "category", "order_date", "sales"))
    lines = lines.select("category", week_start(mdy_date("order_date")).alias("week_start"), decimal_value("sales").alias("sales"))
    return lines.dropna().groupBy("category", "week_start").agg(F.sum("sales").cast("double").alias("sales"))


def sales_forecast_by_category(order_lines: DataFrame, first_week: str = "2024-11-04", weeks: int = 8, half_life: float = 26.0,
                               around: int = 2) -> DataFrame:
    """Expected sales of each category for ``weeks`` weeks from the Monday ``first_week`` on.

    Only earlier weeks are learnt from; a week without sales counts as 0.  The forecast is
    the mean of past weeks, whose weight halves every ``half_life`` weeks, moved by the
    season: how the same time of earlier years, give or take ``around`` weeks, differs from
    the mean.  A difference that chance explains is ignored.  Weekly sums are few, so all
    steps after them are small.
    """
    start = F.lit(first_week).cast("date")
    known = weekly_sales(order_lines).where(F.col("week_start") < start)
    every = known.groupBy("category").agg(F.min("week_start").alias("first"))
    every = every.select("category", F.explode(F.sequence("first", F.date_sub(start, 7), F.expr("interval 7 days"))).alias("week_start"))
    past = every.join(known, ["category", "week_start"], "left").fillna(0.0, ["sales"])

    age = F.datediff(start, "week_start") / 7
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("ahead")
    past = past.select("category", "sales", F.pow(F.lit(0.5), age / half_life).alias("weight"), age.cast("int").alias("age"), ahead)
    same_season = F.pmod(F.col("age") + F.col("ahead") + around, F.lit(52)) <= 2 * around
    season = F.when(same_season & (F.col("age") + F.col("ahead") > 26), F.col("sales"))
    stats = past.groupBy("category", "ahead").agg(
        (F.sum(F.col("weight") * F.col("sales")) / F.sum("weight")).alias("level"), F.avg("sales").alias("mean"),
        F.coalesce(F.var_pop("sales"), F.lit(0.0)).alias("variance"), F.avg(season).alias("season"), F.count(season).alias("n"))
    apart = F.col("season") - F.col("mean")
    sure = F.greatest(F.lit(0.0), 1 - 4 * F.col("variance") / F.col("n") / (apart * apart))
    moved = F.when((F.col("n") > 0) & (apart != 0), sure * apart).otherwise(0.0)
    return stats.select("category", F.date_add(start, F.col("ahead") * 7).alias("week_start"),
                        F.greatest(F.lit(0.0), F.col("level") + moved).alias("forecast_sales"))
