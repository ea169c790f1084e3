"""Sales and profit summaries over store order lines.

Input is the order line table as exported: every field after ``row_id`` is text.
Each summary validates only the fields it uses, so one bad value drops a line from
the summaries that need that value and from no other.  Money is summed as
DECIMAL(18,4) so totals are exact; they are given as DOUBLE at the end.

All grouping here is hash aggregation with a map-side partial step, so a customer
holding a large share of the lines is reduced to one row per task before the
shuffle instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.checks import decimal_value, integer_value, mdy_date


def valid_profit_lines(order_lines: DataFrame, *cols: str) -> DataFrame:
    """Lines whose profit is a plain decimal, with ``profit`` typed DECIMAL(18,4)."""
    return (order_lines.select(*cols, decimal_value("profit").alias("profit"))
            .where(F.col("profit").isNotNull()))


def profit_totals(order_lines: DataFrame) -> DataFrame:
    """(customer_id, total_profit DECIMAL) over lines with a valid profit."""
    return (valid_profit_lines(order_lines, "customer_id")
            .groupBy("customer_id").agg(F.sum("profit").alias("total_profit")))


def profit_by_customer(order_lines: DataFrame) -> DataFrame:
    """Total profit per customer id; lines with an invalid profit are left out."""
    return profit_totals(order_lines).select(
        "customer_id", F.col("total_profit").cast("double").alias("total_profit"))


def _dated_sales(order_lines: DataFrame, key: str) -> DataFrame:
    return (order_lines
            .select(mdy_date("order_date").alias("order_date"), key,
                    decimal_value("sales").alias("sales"))
            .where(F.col("order_date").isNotNull() & F.col("sales").isNotNull()))


def sales_by_date_state(order_lines: DataFrame) -> DataFrame:
    """Total sales per (order date, state) over lines with a valid order date and sales."""
    return (_dated_sales(order_lines, "state").groupBy("order_date", "state")
            .agg(F.sum("sales").cast("double").alias("total_sales")))


def sales_by_date_category(order_lines: DataFrame) -> DataFrame:
    """Total sales per (order date, category) over lines with a valid order date and sales."""
    return (_dated_sales(order_lines, "category").groupBy("order_date", "category")
            .agg(F.sum("sales").cast("double").alias("total_sales")))


def order_basket_stats(order_lines: DataFrame) -> DataFrame:
    """Per order: exact number of distinct products and total quantity over valid-quantity lines."""
    return (order_lines
            .select("order_id", "product_id", integer_value("quantity").alias("quantity"))
            .where(F.col("quantity").isNotNull())
            .groupBy("order_id")
            .agg(F.count_distinct("product_id").alias("distinct_products"),
                 F.sum("quantity").cast("bigint").alias("total_quantity")))


GRAIN_DATE_STATE = "DateState"
GRAIN_DATE_CATEGORY = "DateCategory"
GRAIN_ORDER = "Order"


def sales_grouping_sets(order_lines: DataFrame, with_decimal_total: bool = False) -> DataFrame:
    """Sales per (date, state), per (date, category) and basket stats per order, in one pass.

    One scan feeds a generator that gives every valid line one row per grain it
    belongs to: date grains need a valid order date, the order grain a valid
    quantity, and a line with invalid sales is used nowhere, so each grain equals its
    standalone summary.  The product key is set for the order grain only, so the
    first step of the distinct count collapses date-grain rows to their group
    instead of carrying one row per product through the shuffle.  ``grain`` tags the
    rows; columns outside a row's grain are null.
    """
    base = (order_lines
            .select(mdy_date("order_date").alias("order_date"), "state", "category", "order_id",
                    "product_id", decimal_value("sales").alias("sales"),
                    integer_value("quantity").alias("quantity"))
            .where(F.col("sales").isNotNull()))
    no_text, no_date = F.lit(None).cast("string"), F.lit(None).cast("date")

    def grain(tag, date, state, category, order_id, product, use):
        return F.struct(F.lit(tag).alias("grain"), date.alias("order_date"), state.alias("state"),
                        category.alias("category"), order_id.alias("order_id"), product.alias("product"),
                        use.alias("use"))

    dated = F.col("order_date").isNotNull()
    rows = base.select(
        F.inline(F.array(
            grain(GRAIN_DATE_STATE, F.col("order_date"), F.col("state"), no_text, no_text, no_text, dated),
            grain(GRAIN_DATE_CATEGORY, F.col("order_date"), no_text, F.col("category"), no_text, no_text, dated),
            grain(GRAIN_ORDER, no_date, no_text, no_text, F.col("order_id"), F.col("product_id"),
                  F.col("quantity").isNotNull()))),
        "sales", "quantity").where("use")
    grouped = rows.groupBy("grain", "order_date", "state", "category", "order_id").agg(
        F.sum("sales").alias("_sales"),
        F.count_distinct("product").alias("_products"),
        F.sum("quantity").alias("_quantity"))
    is_order = F.col("grain") == GRAIN_ORDER
    return grouped.select(
        "grain", "order_date", "state", "category", "order_id",
        F.when(~is_order, F.col("_sales").cast("double")).alias("total_sales"),
        F.when(is_order, F.col("_products")).cast("bigint").alias("distinct_products"),
        F.when(is_order, F.col("_quantity")).cast("bigint").alias("total_quantity"),
        *([F.when(~is_order, F.col("_sales")).alias("total_sales_exact")] if with_decimal_total else []))


def sales_by_customer_name(order_lines: DataFrame, exact: bool = False) -> DataFrame:
    """Total sales per customer name; customers sharing a name are merged."""
    total = F.sum("sales")
    return (order_lines.select("customer_name", decimal_value("sales").alias("sales"))
            .where(F.col("sales").isNotNull() & F.col("customer_name").isNotNull())
            .groupBy("customer_name")
            .agg((total if exact else total.cast("double")).alias("total_sales")))


def distinct_customers(order_lines: DataFrame) -> DataFrame:
    """Each non-null customer name once, compared as exact text."""
    return order_lines.select("customer_name").where(F.col("customer_name").isNotNull()).distinct()


def dedupe_order_lines(order_lines: DataFrame) -> DataFrame:
    """One row per row_id.

    Rows that share a row_id are exact copies, so removing repeated whole rows gives
    one row per row_id; as a hash aggregate on all columns it drops copies map-side.
    """
    return order_lines.distinct()


def sales_rollup_by_month_region(order_lines: DataFrame) -> DataFrame:
    """Sales per month, region and category with region and month subtotals and a grand total.

    Lines need a valid order date and sales.  ``level`` tells the rows apart (a null
    region in the data is not a subtotal): 0 month-region-category, 1 month-region,
    3 month, 7 all months.  One scan and one ``Expand``; partial aggregation before
    the shuffle.
    """
    base = (order_lines
            .select(F.trunc(mdy_date("order_date"), "month").alias("order_month"), "region", "category",
                    decimal_value("sales").alias("sales"))
            .where(F.col("order_month").isNotNull() & F.col("sales").isNotNull()))
    return (base.rollup("order_month", "region", "category")
            .agg(F.grouping_id().cast("int").alias("level"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.sum("sales").cast("double").alias("total_sales"))
            .select("level", "order_month", "region", "category", "n_lines", "total_sales"))


def ship_delay_by_mode(order_lines: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode over lines with both dates valid."""
    delay = F.datediff(mdy_date("ship_date"), mdy_date("order_date"))
    return (order_lines.select("ship_mode", delay.alias("days")).where(F.col("days").isNotNull())
            .groupBy("ship_mode")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.avg("days").alias("avg_days"),
                 F.min("days").alias("min_days"),
                 F.max("days").alias("max_days"),
                 F.count_if(F.col("days") < 0).alias("n_shipped_before_order")))


def customer_lifetime_summary(order_lines: DataFrame) -> DataFrame:
    """Per customer id over lines with a valid order date: orders, first and last order, sales, profit.

    Sales and profit total only their valid values (null when there are none).
    """
    base = (order_lines
            .select("customer_id", "order_id", mdy_date("order_date").alias("order_date"),
                    decimal_value("sales").alias("sales"), decimal_value("profit").alias("profit"))
            .where(F.col("order_date").isNotNull()))
    return (base.groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.sum("sales").cast("double").alias("total_sales"),
                 F.sum("profit").cast("double").alias("total_profit")))
