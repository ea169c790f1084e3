"""Results stay exact when one key holds a third of the rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martflow.operators import games, joins, retail


def _order_lines(spark, n=30_000):
    # Made-up order lines for the test: customer HOT and order O-HOT take every third row.
    hot = (F.col("id") % 3) == 0
    return (spark.range(n).repartition(6)
            .select(F.col("id").alias("row_id"),
                    F.when(hot, F.lit("O-HOT")).otherwise(F.concat(F.lit("O-"), (F.col("id") % 997).cast("string")))
                    .alias("order_id"),
                    F.lit("1/2/24").alias("order_date"), F.lit("1/5/24").alias("ship_date"),
                    F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("C-"), (F.col("id") % 501).cast("string")))
                    .alias("customer_id"),
                    F.lit("Name").alias("customer_name"), F.lit("S").alias("state"),
                    F.concat(F.lit("P-"), (F.col("id") % 211).cast("string")).alias("product_id"),
                    F.lit("Cat").alias("category"),
                    F.format_string("%d.25", F.col("id") % 50).alias("sales"),
                    (F.col("id") % 5 + 1).cast("string").alias("quantity"),
                    F.format_string("%d.5", F.col("id") % 7 - 3).alias("profit")))


def test_hot_customer_and_order(spark):
    ol = _order_lines(spark)
    pdf = ol.toPandas()
    pdf["p"] = pdf.profit.map(Decimal)
    expected = pdf.groupby("customer_id").p.sum()
    got = {r.customer_id: r.total_profit for r in retail.profit_by_customer(ol).collect()}
    assert got == {k: float(v) for k, v in expected.items()}
    baskets = {r.order_id: (r.distinct_products, r.total_quantity) for r in retail.order_basket_stats(ol).collect()}
    hot = pdf[pdf.order_id == "O-HOT"]
    assert baskets["O-HOT"] == (hot.product_id.nunique(), hot.quantity.astype(int).sum())


def test_one_purchase_delivered_many_times(spark):
    # Made-up deliveries for the test: purchase 0 arrives 10,000 times, a second later each time.
    rows = (spark.range(30_000).repartition(6)
            .select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("purchase_id"),
                    F.lit("2024-03-01 10:00:00").cast("timestamp").alias("purchase_ts"),
                    (F.lit("2024-03-01 10:00:00").cast("timestamp") + F.make_interval(secs=F.col("id") + 1))
                    .alias("received_ts"),
                    F.lit("PLR").alias("player_id"), F.lit("gems").alias("purchase_type"),
                    F.lit(Decimal("1.0000")).alias("amount")))
    once = games.unique_purchases(rows)
    assert once.count() == rows.select("purchase_id").distinct().count()
    first = once.where("purchase_id = 0").first()
    assert first.received_ts == rows.where("purchase_id = 0").agg(F.min("received_ts")).first()[0]


@pytest.fixture()
def eager_skew_split(spark):
    """Make adaptive execution treat a hot join partition as skewed at test size."""
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_join_with_hot_customer_is_exact(spark, eager_skew_split):
    # Made-up masters for the test: customer 1 places a third of 30,000 orders.
    customers = spark.range(1, 1001).select(F.col("id").alias("customer_key"),
                                           F.format_string("Customer#%09d", F.col("id")).alias("name"))
    orders = (spark.range(30_000).repartition(6)
              .select(F.col("id").alias("order_key"),
                      F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 1500 + 1).alias("customer_key"),
                      F.lit(Decimal("2.00")).cast("decimal(12,2)").alias("total_price"),
                      F.concat(F.lit("c"), F.col("id").cast("string")).alias("comment")))
    pairs = joins.join_customer_orders(customers, orders)
    rows = pairs.collect()
    assert "skew=true" in pairs._jdf.queryExecution().executedPlan().toString()
    expected = orders.where("customer_key <= 1000").count()
    assert len(rows) == expected
    assert pairs.where("customer_name = 'Customer#000000001'").count() == 10_000
    totals = dict(joins.join_total_by_customer(customers, orders).collect())
    assert totals["Customer#000000001"] == 20_000.0
