"""Customer and order joins.

Joins are plain equi-joins: Spark picks a broadcast join only when runtime size
statistics show one side is small (AQE re-plans after each shuffle), and otherwise a
sort-merge join, whose skewed partitions (one customer with many orders) AQE splits.
Totals are pre-aggregated per customer key before the join, so the join and the
final shuffle see one row per customer instead of one per order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_key", F.col("name").alias("customer_name"))


def join_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(customer_name, order_comment) for every order whose customer_key names a customer."""
    o = orders.select("customer_key", F.col("comment").alias("order_comment"))
    return o.join(_customers(customers), "customer_key", "inner").select("customer_name", "order_comment")


def join_on_first_field(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(customer_name, order_comment) pairing a customer with the order whose own key equals its key.

    The order's first field is its own order key, not its customer key; reports that
    pair records by their first field use this join.
    """
    o = orders.select(F.col("order_key").alias("customer_key"), F.col("comment").alias("order_comment"))
    return o.join(_customers(customers), "customer_key", "inner").select("customer_name", "order_comment")


def join_total_by_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Total order value per customer name over orders of known customers."""
    per_key = orders.groupBy("customer_key").agg(F.sum("total_price").alias("total_price"))
    return (per_key.join(_customers(customers), "customer_key", "inner")
            .groupBy("customer_name")
            .agg(F.sum("total_price").cast("double").alias("total_price")))


# The same three results stated in SQL over registered views.
SQL_JOIN = """
SELECT c.name AS customer_name, o.comment AS order_comment
FROM {orders} o JOIN {customers} c ON o.customer_key = c.customer_key
"""

SQL_JOIN_TOTAL = """
SELECT c.name AS customer_name, CAST(SUM(o.total_price) AS DOUBLE) AS total_price
FROM {orders} o JOIN {customers} c ON o.customer_key = c.customer_key
GROUP BY c.name
"""

SQL_DISTINCT = """
SELECT DISTINCT customer_name FROM {order_lines} WHERE customer_name IS NOT NULL
"""


def _register(df: DataFrame, name: str) -> str:
    """Register ``df`` as a temporary view under a name no other caller uses."""
    view = f"{name}_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    return view


def sql_join(spark: SparkSession, customers: DataFrame, orders: DataFrame) -> DataFrame:
    return spark.sql(SQL_JOIN.format(customers=_register(customers, "customers"),
                                     orders=_register(orders, "orders")))


def sql_join_total(spark: SparkSession, customers: DataFrame, orders: DataFrame) -> DataFrame:
    return spark.sql(SQL_JOIN_TOTAL.format(customers=_register(customers, "customers"),
                                           orders=_register(orders, "orders")))


def sql_distinct(spark: SparkSession, order_lines: DataFrame) -> DataFrame:
    return spark.sql(SQL_DISTINCT.format(order_lines=_register(order_lines, "order_lines")))


def order_concentration(customers: DataFrame, orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customer keys with the most orders, their share of all orders, and whether known.

    Sizes the skew of joins on the customer key: a key holding a large share lands in
    one join partition unless adaptive execution splits it.  Counts are one partial
    aggregate; the total is a scalar subquery; the known-customer flag is a semi-join
    of the k keys only.
    """
    total = orders.select(F.count(F.lit(1))).scalar()
    top = (orders.groupBy("customer_key").agg(F.count(F.lit(1)).alias("n_orders"))
           .orderBy(F.col("n_orders").desc(), F.col("customer_key")).limit(k))
    known = customers.select("customer_key").join(top.select("customer_key"), "customer_key", "left_semi") \
        .withColumn("known_customer", F.lit(True))
    return (top.join(known, "customer_key", "left")
            .select("customer_key", "n_orders", (F.col("n_orders") / total).alias("share_of_orders"),
                    F.coalesce("known_customer", F.lit(False)).alias("known_customer"))
            .orderBy(F.col("n_orders").desc(), F.col("customer_key")))
