"""Report jobs: each reads its input, computes a result and writes a key/value text report.

A job returns a ``Report``: the folder written, the typed result, and counts of the
rows it dropped.  Aggregated results are first written as a Parquet table below the
shared folder; the text report is rendered from that table and the returned result
reads it, so the input is scanned once however often the result is used later.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martflow.functions.checks import decimal_value, integer_value, mdy_date
from martflow.functions import layouts
from martflow.functions.layouts import decimal_text, joined, plain_text
from martflow.operators import games, ranking, retail, words
from martflow.session import fresh_dir
from martflow.sources.delimited import scan_mixed_records
from martflow.sources.keyvalue import launch_epoch, path_exists, read_lines, report_folder, write_key_value

log = logging.getLogger(__name__)


@dataclass
class Report:
    folder: str
    result: DataFrame
    dropped: dict[str, int] = field(default_factory=dict)


def _claim(spark: SparkSession, prefix: str, epoch: int | None) -> int:
    """The launch epoch of a report, after checking that its folder does not exist yet."""
    epoch = launch_epoch() if epoch is None else epoch
    folder = report_folder(prefix, epoch)
    if path_exists(spark, folder):
        raise FileExistsError(f"report folder already exists: {folder}")
    return epoch


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared folder and read it back."""
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _observe_invalid(df: DataFrame, name: str, **checks) -> tuple[DataFrame, Observation]:
    """Count rows failing each check as a side effect of the job's own scan."""
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    metrics = [F.count_if(cond).alias(reason) for reason, cond in checks.items()]
    return df.observe(obs, *metrics), obs


def _dropped(obs: Observation) -> dict[str, int]:
    got = {k: int(v) for k, v in obs.get.items()}
    for reason, n in got.items():
        if n:
            log.warning("dropped %d rows: %s", n, reason)
    return got


def customer_profit_report(spark: SparkSession, order_lines: DataFrame, prefix: str,
                           epoch: int | None = None) -> Report:
    """Total profit per customer id, written as 'customer_id TAB total' lines."""
    epoch = _claim(spark, prefix, epoch)
    watched, obs = _observe_invalid(order_lines, "customer_profit",
                                    invalid_profit=decimal_value("profit").isNull())
    table = materialize(spark, retail.profit_totals(watched), "customer_profit")
    dropped = _dropped(obs)
    folder = write_key_value(table, "customer_id", decimal_text("total_profit"), prefix, epoch)
    result = table.select("customer_id", F.col("total_profit").cast("double").alias("total_profit"))
    return Report(folder, result, dropped)


def top_customers_report(spark: SparkSession, order_lines: DataFrame, prefix: str, k: object = ranking.DEFAULT_K,
                         epoch: int | None = None) -> Report:
    """The k customers with the highest total profit, written in rank order."""
    k = ranking.parse_k(k)
    epoch = _claim(spark, prefix, epoch)
    watched, obs = _observe_invalid(order_lines, "top_customers",
                                    invalid_profit=decimal_value("profit").isNull())
    table = materialize(spark, ranking.topk_customers_by_profit(watched, k, exact=True), "top_customers")
    dropped = _dropped(obs)
    rank = [F.col("total_profit").desc(), F.col("customer_id").asc()]
    folder = write_key_value(table, "customer_id", decimal_text("total_profit"), prefix, epoch, order_by=rank)
    result = table.orderBy(*rank).select("customer_id", F.col("total_profit").cast("double").alias("total_profit"))
    return Report(folder, result, dropped)


def word_count_report(spark: SparkSession, text_lines: DataFrame, prefix: str, min_count: int = 2,
                      epoch: int | None = None) -> Report:
    """Normalised words seen at least ``min_count`` times, written as 'word TAB n' lines."""
    epoch = _claim(spark, prefix, epoch)
    table = materialize(spark, words.word_count(text_lines, normalize=True, min_count=min_count), "word_count")
    folder = write_key_value(table, "word", "n", prefix, epoch)
    return Report(folder, table)


def top_words_report(spark: SparkSession, text_lines: DataFrame, prefix: str, k: object = ranking.DEFAULT_K,
                     epoch: int | None = None) -> Report:
    """The k most frequent raw tokens, written in rank order."""
    k = ranking.parse_k(k)
    epoch = _claim(spark, prefix, epoch)
    table = materialize(spark, ranking.topk_words(text_lines, k), "top_words")
    rank = [F.col("n").desc(), F.col("word").asc()]
    folder = write_key_value(table, "word", "n", prefix, epoch, order_by=rank)
    return Report(folder, table.orderBy(*rank))


def sales_grouping_report(spark: SparkSession, order_lines: DataFrame, prefix: str,
                          epoch: int | None = None) -> Report:
    """Sales per date and state, per date and category, and basket stats per order, in one scan."""
    epoch = _claim(spark, prefix, epoch)
    watched, obs = _observe_invalid(
        order_lines, "sales_grouping",
        invalid_sales=decimal_value("sales").isNull(),
        invalid_order_date=decimal_value("sales").isNotNull() & mdy_date("order_date").isNull(),
        invalid_quantity=decimal_value("sales").isNotNull() & integer_value("quantity").isNull())
    table = materialize(spark, retail.sales_grouping_sets(watched, with_decimal_total=True), "sales_grouping")
    dropped = _dropped(obs)
    grain = F.col("grain")
    date_text = plain_text(F.date_format("order_date", "yyyy-MM-dd"))
    key = (F.when(grain == retail.GRAIN_DATE_STATE,
                  F.concat(F.lit(layouts.DATE_STATE_KEY), date_text, F.lit(", "), plain_text("state")))
           .when(grain == retail.GRAIN_DATE_CATEGORY,
                 F.concat(F.lit(layouts.DATE_CATEGORY_KEY), date_text, F.lit(", "), plain_text("category")))
           .otherwise(layouts.basket_key("order_id")))
    value = (F.when(grain == retail.GRAIN_ORDER, layouts.basket_value("distinct_products", "total_quantity"))
             .otherwise(F.concat(F.lit(layouts.TOTAL_SALES_VALUE), decimal_text("total_sales_exact"))))
    folder = write_key_value(table, key, value, prefix, epoch)
    return Report(folder, table.drop("total_sales_exact"), dropped)


def customer_name_sales_report(spark: SparkSession, order_lines: DataFrame, prefix: str,
                               epoch: int | None = None) -> Report:
    """Total sales per customer name (shared names merged), as 'name TAB total' lines."""
    epoch = _claim(spark, prefix, epoch)
    table = materialize(spark, retail.sales_by_customer_name(order_lines, exact=True), "customer_name_sales")
    folder = write_key_value(table, "customer_name", decimal_text("total_sales"), prefix, epoch)
    return Report(folder, table.select("customer_name", F.col("total_sales").cast("double").alias("total_sales")))


def distinct_customer_report(spark: SparkSession, order_lines: DataFrame, prefix: str,
                             epoch: int | None = None) -> Report:
    """Each customer name once, written as bare lines with no TAB."""
    epoch = _claim(spark, prefix, epoch)
    table = materialize(spark, retail.distinct_customers(order_lines), "distinct_customers")
    folder = write_key_value(table, "customer_name", None, prefix, epoch)
    return Report(folder, table)


def customer_order_join_report(spark: SparkSession, records_folder: str, prefix: str,
                               marker: str = "Customer#", epoch: int | None = None) -> Report:
    """Join customer and order records of one mixed folder on field 0; write 'name TAB comment'."""
    epoch = _claim(spark, prefix, epoch)
    records = scan_mixed_records(spark, records_folder, marker)
    customers = records.where(F.col("record_type") == "customer").select("key", F.col("label").alias("customer_name"))
    orders = records.where(F.col("record_type") == "order").select("key", F.col("label").alias("order_comment"))
    table = materialize(spark, customers.join(orders, "key", "inner").select("customer_name", "order_comment"),
                        "customer_order_join")
    folder = write_key_value(table, "customer_name", "order_comment", prefix, epoch)
    return Report(folder, table)


def ship_date_sort_report(spark: SparkSession, order_lines: DataFrame, prefix: str, direction: str = "desc",
                          epoch: int | None = None) -> Report:
    """Every line with a valid ship date, ordered by it, as 'yyyy-MM-dd TAB order_id,customer_name'."""
    epoch = _claim(spark, prefix, epoch)
    ordered = ranking.sort_ship_date(order_lines, direction)
    folder = write_key_value(ordered, F.date_format("ship_date", "yyyy-MM-dd"),
                             joined("order_id", "customer_name"), prefix, epoch)
    return Report(folder, ordered)


def line_profit_sort_report(spark: SparkSession, order_lines: DataFrame, prefix: str, direction: str = "asc",
                            epoch: int | None = None) -> Report:
    """Every line with a valid profit, ordered by it, as 'customer_id,customer_name TAB profit'."""
    epoch = _claim(spark, prefix, epoch)
    ordered = ranking.sort_line_profit(order_lines, direction, exact=True)
    folder = write_key_value(ordered, joined("customer_id", "customer_name"), decimal_text("profit"),
                             prefix, epoch)
    result = ordered.select("customer_id", "customer_name", F.col("profit").cast("double").alias("profit"))
    return Report(folder, result)


def game_datamart_reports(spark: SparkSession, game_purchases: DataFrame, player_sessions: DataFrame,
                          event_purchases: DataFrame, character_sessions: DataFrame, prefix: str,
                          epoch: int | None = None) -> dict[str, str]:
    """Five datamart reports written one after another; returns report name -> folder."""
    epoch = launch_epoch() if epoch is None else epoch
    folders = {}
    daily = games.purchases_by_day_player_type(game_purchases)
    folders["daily_purchases"] = write_key_value(
        daily, joined(F.date_format("purchase_date", "yyyy-MM-dd"), "player_id", "purchase_type"),
        joined("n_purchases", decimal_text("total_amount")), f"{prefix}daily_purchases-", epoch)
    stats = games.player_session_stats(player_sessions)
    folders["player_sessions"] = write_key_value(
        stats, "player_id", joined("total_purchases", "avg_minutes", "avg_games"),
        f"{prefix}player_sessions-", epoch)
    periods = games.event_purchases_by_period(event_purchases)
    folders["event_periods"] = write_key_value(
        periods, "event_id", joined("n_pre", "n_during", "n_post"), f"{prefix}event_periods-", epoch)
    sessions = games.sessions_by_character_season(character_sessions)
    folders["character_sessions"] = write_key_value(
        sessions, joined("character_name", "season"), "n_sessions", f"{prefix}character_sessions-", epoch)
    rates = games.win_rate_by_character_season(character_sessions)
    folders["win_rates"] = write_key_value(
        rates, joined("character_name", "season"), "avg_win_rate", f"{prefix}win_rates-", epoch)
    return folders


def report_line_counts(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """(report, folder, n_lines) for written report folders, counted by reading them back."""
    parts = [read_lines(spark, folder).agg(F.count(F.lit(1)).alias("n_lines"))
             .select(F.lit(name).alias("report"), F.lit(folder).alias("folder"), "n_lines")
             for name, folder in folders.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
