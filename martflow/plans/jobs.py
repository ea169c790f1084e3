"""Runnable jobs over a folder of workload tables.

Each function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.  Jobs
that write reports or tables put them below the session's shared folder
(``spark.checkpoint.dir``), each run in a folder of its own.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.layouts import decimal_text
from martflow.models import churn, loss_lines, players, recommendations, sales, win_rates
from martflow.operators import approx, baskets, feed, games, joins, play_history, quality, ranking, retail, store, words
from martflow.plans import feed_load, reports, store_tables
from martflow.session import fresh_dir
from martflow.sources.keyvalue import read_lines, write_key_value
from martflow.sources.tables import read_table, stream_table
from martflow.streaming import jobs as sjobs
from martflow.streaming import tables as stables


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _prefix(spark: SparkSession, name: str) -> str:
    return f"{fresh_dir(spark, 'reports')}/{name}-"


# Store order lines: summaries -------------------------------------------------------

def profit_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Total profit per customer id over order lines with a valid profit."""
    return retail.profit_by_customer(_t(spark, base, "order_lines"))


def sales_by_date_state(spark: SparkSession, base: str) -> DataFrame:
    """Total sales per order date and state over lines with a valid order date and sales."""
    return retail.sales_by_date_state(_t(spark, base, "order_lines"))


def sales_by_date_category(spark: SparkSession, base: str) -> DataFrame:
    """Total sales per order date and product category over lines with a valid order date and sales."""
    return retail.sales_by_date_category(_t(spark, base, "order_lines"))


def order_basket_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per order: distinct products and total quantity over lines with a valid quantity."""
    return retail.order_basket_stats(_t(spark, base, "order_lines"))


def sales_grouping_sets(spark: SparkSession, base: str) -> DataFrame:
    """Sales per date and state, per date and category, and basket stats per order, tagged by grain, from one scan."""
    return retail.sales_grouping_sets(_t(spark, base, "order_lines"))


def sales_by_customer_name(spark: SparkSession, base: str) -> DataFrame:
    """Total sales per customer name; customers sharing a name are merged."""
    return retail.sales_by_customer_name(_t(spark, base, "order_lines"))


def distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    """Each customer name of the order lines once."""
    return retail.distinct_customers(_t(spark, base, "order_lines"))


def sales_rollup_by_month_region(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales per region and category with region, month and grand subtotals."""
    return retail.sales_rollup_by_month_region(_t(spark, base, "order_lines"))


def ship_delay_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Days from order to shipment per ship mode: mean, extremes and lines shipped before ordered."""
    return retail.ship_delay_by_mode(_t(spark, base, "order_lines"))


def customer_lifetime_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: orders, first and last order date, total sales and profit."""
    return retail.customer_lifetime_summary(_t(spark, base, "order_lines"))


def dedupe_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """The order line table with repeated copies of a row collapsed to one row per row_id."""
    return retail.dedupe_order_lines(_t(spark, base, "order_lines"))


# Store order lines: quality -----------------------------------------------------------

def filter_valid_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose profit is a valid decimal, with the profit typed."""
    return quality.filter_valid_numbers(_t(spark, base, "order_lines"))


def rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every invalid date or measure of the order lines with its row id and column, for quarantine."""
    return quality.rejected_rows(_t(spark, base, "order_lines"))


def normalize_dates(spark: SparkSession, base: str) -> DataFrame:
    """Ship dates turned into real dates and ISO text; lines with an invalid date dropped."""
    return quality.normalize_dates(_t(spark, base, "order_lines"))


def order_lines_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Nulls and invalid values per checked column of the order lines, and repeated rows."""
    return quality.order_lines_quality_summary(_t(spark, base, "order_lines"))


def format_report_rows(spark: SparkSession, base: str) -> DataFrame:
    """Basket stats and character session counts rendered in the key/value report layouts."""
    baskets = retail.order_basket_stats(_t(spark, base, "order_lines"))
    sessions = games.sessions_by_character_season(_t(spark, base, "character_sessions"))
    return quality.format_report_rows(baskets, sessions)


# Store order lines: sorts and rankings ---------------------------------------------------

def sort_ship_date_desc(spark: SparkSession, base: str) -> DataFrame:
    """Every line's ship date, order id and customer name, newest ship date first."""
    return ranking.sort_ship_date(_t(spark, base, "order_lines"), "desc")


def sort_ship_date_asc(spark: SparkSession, base: str) -> DataFrame:
    """Every line's ship date, order id and customer name, oldest ship date first."""
    return ranking.sort_ship_date(_t(spark, base, "order_lines"), "asc")


def sort_line_profit_asc(spark: SparkSession, base: str) -> DataFrame:
    """Every line's customer id, name and profit, lowest profit first."""
    return ranking.sort_line_profit(_t(spark, base, "order_lines"), "asc")


def sort_line_profit_desc(spark: SparkSession, base: str) -> DataFrame:
    """Every line's customer id, name and profit, highest profit first."""
    return ranking.sort_line_profit(_t(spark, base, "order_lines"), "desc")


def sort_customers_by_profit(spark: SparkSession, base: str) -> DataFrame:
    """Customers (id and name spelling) by total profit, highest first."""
    return ranking.sort_customers_by_profit(_t(spark, base, "order_lines"), "desc")


def topk_customers_by_profit(spark: SparkSession, base: str) -> DataFrame:
    """The ten customer ids with the highest total profit."""
    return ranking.topk_customers_by_profit(_t(spark, base, "order_lines"))


def topk_lines_by_profit(spark: SparkSession, base: str) -> DataFrame:
    """The ten single order lines with the highest profit."""
    return ranking.topk_lines_by_profit(_t(spark, base, "order_lines"))


def top_customers_by_state(spark: SparkSession, base: str) -> DataFrame:
    """The three customer ids with the highest total profit in each state."""
    return ranking.topk_customers_by_state(_t(spark, base, "order_lines"))


# Text lines -----------------------------------------------------------------------

def word_count_raw(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each raw whitespace-separated token, case and punctuation kept."""
    return words.word_count(_t(spark, base, "text_lines"), normalize=False)


def word_count_raw_min(spark: SparkSession, base: str) -> DataFrame:
    """Raw token counts of tokens seen at least twice."""
    return words.word_count(_t(spark, base, "text_lines"), normalize=False, min_count=2)


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each normalised word (ASCII letters and digits, lower-cased)."""
    return words.word_count(_t(spark, base, "text_lines"), normalize=True)


def word_count_min(spark: SparkSession, base: str) -> DataFrame:
    """Normalised word counts of words seen at least twice."""
    return words.word_count(_t(spark, base, "text_lines"), normalize=True, min_count=2)


def tokenize_text(spark: SparkSession, base: str) -> DataFrame:
    """Every raw token with its file, line and position."""
    return words.tokenize_text(_t(spark, base, "text_lines"))


def normalize_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every token's normalised form with its file, line and position; empty forms dropped."""
    return words.normalize_tokens(words.tokenize_text(_t(spark, base, "text_lines")))


def topk_words(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent raw tokens, ties by token text."""
    return ranking.topk_words(_t(spark, base, "text_lines"))


# Customers and orders ----------------------------------------------------------------

def join_on_first_field(spark: SparkSession, base: str) -> DataFrame:
    """Customer names paired with order comments where the order's own key equals the customer key."""
    return joins.join_on_first_field(_t(spark, base, "tbl_customers"), _t(spark, base, "tbl_orders"))


def join_customer_orders(spark: SparkSession, base: str) -> DataFrame:
    """Each order's comment with the name of the customer who placed it."""
    return joins.join_customer_orders(_t(spark, base, "tbl_customers"), _t(spark, base, "tbl_orders"))


def join_total_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """Total order value per customer name over orders of known customers."""
    return joins.join_total_by_customer(_t(spark, base, "tbl_customers"), _t(spark, base, "tbl_orders"))


def order_concentration_by_customer(spark: SparkSession, base: str) -> DataFrame:
    """The 20 customer keys with the most orders, their share of all orders, and whether known."""
    return joins.order_concentration(_t(spark, base, "tbl_customers"), _t(spark, base, "tbl_orders"))


def sql_join(spark: SparkSession, base: str) -> DataFrame:
    """The customer/order join stated in SQL over temporary views."""
    return joins.sql_join(spark, _t(spark, base, "tbl_customers"), _t(spark, base, "tbl_orders"))


def sql_join_total(spark: SparkSession, base: str) -> DataFrame:
    """Total order value per customer name stated in SQL over temporary views."""
    return joins.sql_join_total(spark, _t(spark, base, "tbl_customers"), _t(spark, base, "tbl_orders"))


def sql_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customer names stated in SQL over a temporary view."""
    return joins.sql_distinct(spark, _t(spark, base, "order_lines"))


# Game datamarts ----------------------------------------------------------------------

def purchases_by_day_player_type(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and exact amount per UTC day, player and purchase type, each purchase once."""
    return games.purchases_by_day_player_type(_t(spark, base, "game_purchases"))


def player_session_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per player: total purchases, mean session minutes and mean games per session."""
    return games.player_session_stats(_t(spark, base, "player_sessions"))


def event_purchases_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Per event: purchases before, during and after it."""
    return games.event_purchases_by_period(_t(spark, base, "event_purchases"))


def sessions_by_character_season(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per character and season."""
    return games.sessions_by_character_season(_t(spark, base, "character_sessions"))


def win_rate_by_character_season(spark: SparkSession, base: str) -> DataFrame:
    """Mean session win rate per character and season."""
    return games.win_rate_by_character_season(_t(spark, base, "character_sessions"))


def character_season_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sessions, rated sessions, mean win rate and matches per character and season."""
    return games.character_season_summary(_t(spark, base, "character_sessions"))


def purchase_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Failing rows per quality check of the delivered purchases."""
    return games.purchase_quality_summary(_t(spark, base, "game_purchases"))


def event_period_label_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows and purchases per stored period label, and whether the period counts use it."""
    return games.event_period_label_audit(_t(spark, base, "event_purchases"))


def player_purchase_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per player: purchases and spend beside session count and mean minutes."""
    return games.player_purchase_summary(_t(spark, base, "game_purchases"), _t(spark, base, "player_sessions"))


# Estimates --------------------------------------------------------------------------

def approx_distinct_customers_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers per state (HyperLogLog++)."""
    return approx.approx_distinct_customers_by_state(_t(spark, base, "order_lines"))


def approx_distinct_players_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct paying players per day (HyperLogLog++)."""
    return approx.approx_distinct_players_by_day(_t(spark, base, "game_purchases"))


def approx_profit_quantiles_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Estimated median and 90th percentile of line profit per category."""
    return approx.approx_profit_quantiles_by_category(_t(spark, base, "order_lines"))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """About the 20 most frequent normalised words from per-task frequent-item summaries."""
    return approx.approx_top_words(_t(spark, base, "text_lines"))


def text_search_index(spark: SparkSession, base: str) -> DataFrame:
    """For each normalised word the files that hold it, its first line there and its weight."""
    lines = _t(spark, base, "text_lines")
    return words.text_search_index(reports.materialize(spark, words.word_postings(lines), "word_postings"), lines)


# Purchases and play over time ---------------------------------------------------------

def purchase_last_session(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase with the session its player had started last before it."""
    return play_history.purchase_last_session(_t(spark, base, "game_purchases"), _t(spark, base, "player_sessions"))


def players_online_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Players online in each hour, the most at one moment and their minutes online."""
    return play_history.players_online_by_hour(_t(spark, base, "player_sessions"))


def event_spend_effect(spark: SparkSession, base: str) -> DataFrame:
    """Paying players and spending during each event and in equally many days before it."""
    return games.event_spend_effect(_t(spark, base, "event_purchases"), _t(spark, base, "game_purchases"))


def text_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Neighbouring words that occur together more often than chance explains."""
    return words.text_phrases(reports.materialize(spark, words.word_pairs(_t(spark, base, "text_lines")), "word_pairs"))


def player_retention_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Share of players who play again in each week after their first, by starting week."""
    return play_history.player_retention_by_cohort(_t(spark, base, "player_sessions"))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs bought in the same order, how often, and how much more often than chance."""
    bought = baskets.baskets(_t(spark, base, "order_lines"))
    return baskets.products_bought_together(reports.materialize(spark, bought, "baskets"))


# Order feed -------------------------------------------------------------------------

def skip_header(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines without line 0 of each file."""
    return feed.skip_header(_t(spark, base, "order_feed"))


def filter_min_fields(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines with at least 21 fields, with their field count."""
    return feed.filter_min_fields(_t(spark, base, "order_feed"))


def project_fields(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines with at least 21 fields split into the 21 named text fields."""
    return feed.project_fields(_t(spark, base, "order_feed"))


def order_feed_load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per feed file: lines read, accepted, rejected and rejects by reason."""
    return feed.load_audit(_t(spark, base, "order_feed"))


def order_feed_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Order lines the feed corrects, with old and new measures and the profit change."""
    return feed.feed_corrections(_t(spark, base, "order_lines"), _t(spark, base, "order_feed"))


def order_feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine table of rejected feed lines, written below the shared folder."""
    return reports.materialize(spark, feed.order_feed_rejects(_t(spark, base, "order_feed")), "order_feed_rejects")


def order_feed_late_lines(spark: SparkSession, base: str) -> DataFrame:
    """Feed lines ordered before the feed period, written to a review table with a folder for each file."""
    late = feed.late_lines(_t(spark, base, "order_feed"), _t(spark, base, "order_lines"))
    path = fresh_dir(spark, "order_feed_late_lines")
    late.hint("rebalance", "file_name").write.partitionBy("file_name").parquet(path)
    return spark.read.schema(late.schema).parquet(path).select(*late.columns)


def order_line_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every order line with the files between which it held, written as a table."""
    accepted = feed.accepted_texts(feed.checked_lines(_t(spark, base, "order_feed")))
    return reports.materialize(spark, feed.order_line_history(_t(spark, base, "order_lines"), accepted), "order_line_history")


# Whole report jobs --------------------------------------------------------------------

def customer_profit_report(spark: SparkSession, base: str) -> DataFrame:
    """Profit per customer id written as a key/value text report."""
    return reports.customer_profit_report(spark, _t(spark, base, "order_lines"),
                                          _prefix(spark, "customer_profit")).result


def top_customers_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten most profitable customers written as a ranked text report."""
    return reports.top_customers_report(spark, _t(spark, base, "order_lines"),
                                        _prefix(spark, "top_customers")).result


def word_count_report(spark: SparkSession, base: str) -> DataFrame:
    """Normalised words seen at least twice written as a key/value text report."""
    return reports.word_count_report(spark, _t(spark, base, "text_lines"), _prefix(spark, "word_count")).result


def top_words_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent raw tokens written as a ranked text report."""
    return reports.top_words_report(spark, _t(spark, base, "text_lines"), _prefix(spark, "top_words")).result


def sales_grouping_report(spark: SparkSession, base: str) -> DataFrame:
    """The three sales grains written as one tagged key/value text report."""
    return reports.sales_grouping_report(spark, _t(spark, base, "order_lines"),
                                         _prefix(spark, "sales_grouping")).result


def customer_name_sales_report(spark: SparkSession, base: str) -> DataFrame:
    """Sales per customer name written as a key/value text report."""
    return reports.customer_name_sales_report(spark, _t(spark, base, "order_lines"),
                                              _prefix(spark, "customer_name_sales")).result


def distinct_customer_report(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customer names written as a report of bare lines."""
    return reports.distinct_customer_report(spark, _t(spark, base, "order_lines"),
                                            _prefix(spark, "distinct_customers")).result


def ship_date_sort_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines by ship date, newest first, written as a globally ordered text report."""
    return reports.ship_date_sort_report(spark, _t(spark, base, "order_lines"),
                                         _prefix(spark, "ship_date_sort")).result


def line_profit_sort_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines by profit, lowest first, written as a globally ordered text report."""
    return reports.line_profit_sort_report(spark, _t(spark, base, "order_lines"),
                                           _prefix(spark, "line_profit_sort")).result


def game_datamart_reports(spark: SparkSession, base: str) -> DataFrame:
    """The five game datamart reports written to five folders; returns lines per report."""
    folders = reports.game_datamart_reports(
        spark, _t(spark, base, "game_purchases"), _t(spark, base, "player_sessions"),
        _t(spark, base, "event_purchases"), _t(spark, base, "character_sessions"),
        _prefix(spark, "datamart"))
    return reports.report_line_counts(spark, folders)


def sink_key_value(spark: SparkSession, base: str) -> DataFrame:
    """Profit per customer written as key/value lines, returned as the lines read back."""
    totals = retail.profit_totals(_t(spark, base, "order_lines"))
    folder = write_key_value(totals, "customer_id", decimal_text("total_profit"), _prefix(spark, "profit"))
    return read_lines(spark, folder)


# Streaming and restartable loads ------------------------------------------------------

def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def order_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the feed restartably and return the typed accepted lines."""
    root = fresh_dir(spark, "order_feed_load")
    _run(feed_load.run_feed_load(stream_table(spark, base, "order_feed"), root))
    return feed_load.read_loaded(spark, root, feed_load.ACCEPTED)


def order_lines_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the feed's accepted lines into a new version of the order line table."""
    accepted = feed.accepted_texts(feed.checked_lines(_t(spark, base, "order_feed")))
    root = fresh_dir(spark, "order_lines_table")
    return feed_load.upsert_order_lines(spark, root, accepted, initial=_t(spark, base, "order_lines"))


def purchase_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream delivered purchases into a table, each purchase once (its first delivery)."""
    root = fresh_dir(spark, "purchase_ingest")
    _run(sjobs.run_purchase_ingest(spark, stream_table(spark, base, "game_purchases"),
                                   f"{root}/table", f"{root}/_checkpoint"))
    return sjobs.read_ingested_purchases(spark, f"{root}/table")


def _stream_aggregate(spark: SparkSession, name: str, aggregate: DataFrame, keys: list[str]) -> DataFrame:
    root = fresh_dir(spark, name)
    _run(stables.run_update_aggregate(aggregate, f"{root}/changes", f"{root}/_checkpoint"))
    return stables.latest_values(spark, f"{root}/changes", keys, aggregate.schema)


def streaming_purchases_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily purchase totals per player and type from the stream, on-time purchases only, each once."""
    root = fresh_dir(spark, "stream_purchases_by_day")
    _run(sjobs.run_purchase_ingest(spark, stream_table(spark, base, "game_purchases"), f"{root}/purchases",
                                   f"{root}/_checkpoint", daily_changes=f"{root}/daily_changes"))
    return sjobs.read_daily_totals(spark, f"{root}/daily_changes")


def streaming_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Normalised word counts maintained by a restartable stream over the text lines."""
    agg = sjobs.word_counts(stream_table(spark, base, "text_lines"))
    return _stream_aggregate(spark, "stream_word_count", agg, ["word"])


def streaming_event_period_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-event period counts maintained by a restartable stream."""
    agg = sjobs.event_period_counts(stream_table(spark, base, "event_purchases"))
    return _stream_aggregate(spark, "stream_event_periods", agg, ["event_id"])


def streaming_player_session_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-player session statistics maintained by a restartable stream."""
    agg = sjobs.player_session_stats(stream_table(spark, base, "player_sessions"))
    return _stream_aggregate(spark, "stream_player_sessions", agg, ["player_id"])


def streaming_purchase_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of purchases per player from the stream, on-time purchases only, each once.

    The stream keeps the first delivery of each purchase; bursts are read from these, so a
    late purchase joins its neighbours whenever it arrives.
    """
    first = _stream_aggregate(spark, "stream_purchase_bursts", sjobs.first_deliveries(stream_table(spark, base, "game_purchases")), ["purchase_id"])
    return play_history.purchase_bursts(sjobs.on_time(first))


# Tables for other readers ---------------------------------------------------------------

def store_datamart_load(spark: SparkSession, base: str) -> DataFrame:
    """Split the order lines into customers, products, orders and lines; returns every settled attribute."""
    return store_tables.load_store_datamart(spark, _t(spark, base, "order_lines"), fresh_dir(spark, "store_datamart"))


def sales_restatement_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily sales per state that change once the feed's corrections and late orders are merged in."""
    changes = store.sales_restatement(_t(spark, base, "order_lines"), order_lines_upsert(spark, base))
    return reports.materialize(spark, changes, "sales_restatement")


def order_lines_for_publication(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with customers behind codes and places that at least five customers share.

    ``PUBLICATION_SECRET`` in the environment keeps the codes the same from run to run;
    without it every run makes its own secret.
    """
    secret = os.environ.get("PUBLICATION_SECRET") or secrets.token_hex(32)
    return store_tables.publish_order_lines(spark, _t(spark, base, "order_lines"), fresh_dir(spark, "publication"), secret)


# Models -------------------------------------------------------------------------------

def loss_line_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a held-out order line loses money, from gradient-boosted trees."""
    return loss_lines.loss_line_classifier(_t(spark, base, "order_lines"))


def player_segments_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Player segments by k-means on purchases, session minutes and games per session."""
    return players.player_segments_kmeans(_t(spark, base, "game_purchases"), _t(spark, base, "player_sessions"))


def player_spend_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Each player's spend forecast for the next four weeks."""
    return players.player_spend_forecast(_t(spark, base, "game_purchases"), _t(spark, base, "player_sessions"))


def player_spend_forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Forecast error over the last four weeks, hidden from the forecast, beside repeating the last week."""
    return players.backtest_spend_forecast(_t(spark, base, "game_purchases"), _t(spark, base, "player_sessions"))


def character_win_rate_model(spark: SparkSession, base: str) -> DataFrame:
    """Expected win rate per character and season, shrunk toward the overall rate."""
    return win_rates.character_win_rate_model(_t(spark, base, "character_sessions"))


def sales_forecast_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Weekly sales expected in each product category over the eight weeks from 2024-11-04."""
    return sales.sales_forecast_by_category(_t(spark, base, "order_lines"))


def product_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten products for each customer that they have not bought yet, learnt from all purchases."""
    return recommendations.product_recommendations(_t(spark, base, "order_lines"))


def player_churn_risk(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each active player stays away for the four weeks from 2024-06-03."""
    return churn.player_churn_risk(_t(spark, base, "player_sessions"))
