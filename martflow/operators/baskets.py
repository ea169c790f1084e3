"""What is bought together: product pairs of the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of an order that one task pairs with all products of that order.
BLOCK_PRODUCTS = 1000


def baskets(order_lines: DataFrame) -> DataFrame:
    """(order_id, product_id), each product once in an order."""
    return order_lines.select("order_id", "product_id").distinct()


def basket_pairs(bought: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """(order_id, product_a, product_b) for all products of an order, product_a being smaller.

    A large order is cut into blocks of about ``block`` products; each block meets the
    whole order in a task of its own.
    """
    sizes = bought.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    rows = bought.join(sizes, "order_id")
    left = rows.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "blocks").cast("int").alias("block"))
    right = rows.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return left.join(right, ["order_id", "block"]).where("product_a < product_b").drop("block")


def products_bought_together(bought: DataFrame) -> DataFrame:
    """Orders that hold both products of a pair, and how much more often than chance.

    ``bought`` are the baskets of all orders; they are read several times, so store them
    first.  ``lift`` is n_orders * N / (n_orders_a * n_orders_b) with N distinct orders,
    those with one product included.
    """
    orders = bought.select(F.count_distinct("order_id").cast("double")).scalar()
    counts = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = basket_pairs(bought).groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_orders_{side}")), f"product_{side}")
    lift = F.col("n_orders") * orders / (F.col("n_orders_a") * F.col("n_orders_b").cast("double"))
    return pairs.select("product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b", lift.alias("lift"))
