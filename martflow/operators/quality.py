"""Data-quality views of the store order lines: typed keeps, rejects, dates, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.checks import decimal_value, integer_value, is_invalid, mdy_date
from martflow.functions.layouts import basket_key, basket_value, plain_text

# Checked columns of the order line export and the typed value each must yield.
CHECKS = {
    "order_date": lambda: mdy_date("order_date"),
    "ship_date": lambda: mdy_date("ship_date"),
    "sales": lambda: decimal_value("sales"),
    "quantity": lambda: integer_value("quantity"),
    "profit": lambda: decimal_value("profit"),
}


def filter_valid_numbers(order_lines: DataFrame, column: str = "profit") -> DataFrame:
    """Lines whose ``column`` is a plain decimal: (row_id, customer_id, <column> DECIMAL(18,4))."""
    return (order_lines.select("row_id", "customer_id", decimal_value(column).alias(column))
            .where(F.col(column).isNotNull()))


def rejected_rows(order_lines: DataFrame) -> DataFrame:
    """One row per (line, checked column) whose value is invalid: row_id, column_name, stored value.

    The five checks are evaluated side by side on one scan and unpivoted with
    ``stack``, so no line is read twice.
    """
    bad = [F.when(v().isNull(), F.lit(name)).alias(f"_bad_{name}") for name, v in CHECKS.items()]
    wide = order_lines.select("row_id", *CHECKS.keys(), *bad)
    pairs = ", ".join(f"'{name}', _bad_{name}, {name}" for name in CHECKS)
    return (wide.selectExpr("row_id", f"stack({len(CHECKS)}, {pairs}) AS (column_name, flagged, value)")
            .where(F.col("flagged").isNotNull())
            .select("row_id", "column_name", "value"))


def normalize_dates(order_lines: DataFrame, column: str = "ship_date", layout: str = "M/d/yy") -> DataFrame:
    """Lines whose ``column`` is a real date in ``layout``: (row_id, the_date, iso_text 'yyyy-MM-dd')."""
    if column not in ("ship_date", "order_date"):
        raise ValueError(f"column must be 'ship_date' or 'order_date', got {column!r}")
    return (order_lines.select("row_id", mdy_date(column, layout).alias("the_date"))
            .where(F.col("the_date").isNotNull())
            .select("row_id", "the_date", F.date_format("the_date", "yyyy-MM-dd").alias("iso_text")))


def order_lines_quality_summary(order_lines: DataFrame) -> DataFrame:
    """Per checked column: rows, nulls, present-but-invalid values, and repeated rows.

    The null and invalid counts are one global aggregate (a partial count per task,
    then one tiny merge, no shuffle of rows).  The distinct row-id count is a scalar
    subquery that reads only ``row_id`` and is the only part shuffled.
    """
    checks = dict(CHECKS)
    n_ids = order_lines.select(F.count_distinct("row_id")).scalar()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, value in checks.items():
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null"))
        aggs.append(F.count_if(is_invalid(name, value())).alias(f"{name}__invalid"))
    name_col = F.col("customer_name")
    aggs.append(F.count_if(name_col.isNull()).alias("customer_name__null"))
    aggs.append(F.count_if(name_col.isNotNull() & (name_col != F.trim(name_col))).alias("customer_name__invalid"))
    names = [*checks, "customer_name"]
    pairs = ", ".join(f"'{n}', {n}__null, {n}__invalid" for n in names)
    return (order_lines.agg(*aggs)
            .withColumn("n_repeated", F.col("n_rows") - n_ids)
            .selectExpr("n_rows", "n_repeated", f"stack({len(names)}, {pairs}) AS (column_name, n_null, n_invalid)")
            .select("column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
                    F.col("n_invalid").cast("bigint"), F.col("n_repeated").cast("bigint")))


def format_report_rows(basket_stats: DataFrame, character_sessions: DataFrame) -> DataFrame:
    """Basket stats and character session counts in the key/value text layouts of the reports."""
    baskets = basket_stats.select(
        F.lit("order_basket").alias("report"),
        basket_key("order_id").alias("key"),
        basket_value("distinct_products", "total_quantity").alias("value"))
    sessions = character_sessions.select(
        F.lit("character_sessions").alias("report"),
        F.concat(plain_text("character_name"), F.lit(","), plain_text("season")).alias("key"),
        plain_text("n_sessions").alias("value"))
    return baskets.unionByName(sessions)
