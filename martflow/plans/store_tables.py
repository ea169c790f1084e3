"""Jobs that write the store's order lines as tables for other readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.rows import spread_by
from martflow.operators import store
from martflow.operators.retail import dedupe_order_lines


def load_store_datamart(spark: SparkSession, order_lines: DataFrame, root: str) -> DataFrame:
    """Write customers, products, orders and order lines below ``root``; return the settled attributes.

    ``root``/export_lines keeps the given lines, each once, from which the others are made.
    Fails if a line does not find its customer, product or order in the written tables.
    """
    # Lines of an order lie together, so that they are soon counted as one.
    dedupe_order_lines(spread_by(order_lines, "order_id", order_lines.count())).write.parquet(f"{root}/export_lines")
    export = spark.read.parquet(f"{root}/export_lines")
    store.settle_attributes(export).write.parquet(f"{root}/attributes")
    settled = spark.read.parquet(f"{root}/attributes")
    export.select(*store.LINE_FIELDS).write.parquet(f"{root}/order_lines")
    lines = spark.read.parquet(f"{root}/order_lines")
    for entity in store.ENTITIES:
        store.entity_table(settled, entity).write.parquet(f"{root}/{entity}s")
        key = f"{entity}_id"
        lost = lines.select(key).distinct().join(spark.read.parquet(f"{root}/{entity}s"), key, "left_anti")
        if not lost.isEmpty():
            raise RuntimeError(f"order lines without their {entity} in {root}")
    return settled.where("n_values > 0")


def publish_order_lines(spark: SparkSession, order_lines: DataFrame, root: str, secret: str, min_customers: int = 5) -> DataFrame:
    """Write the lines fit for publication to ``root``/lines and return them.

    ``root``/withheld gets one row with the number of lines held back (``n_lines``).
    """
    store.place_detail(order_lines, min_customers).write.parquet(f"{root}/places")
    details = spark.read.parquet(f"{root}/places")
    store.lines_for_publication(order_lines, details, secret).write.parquet(f"{root}/lines")
    withheld = store.lines_of_places(order_lines, details.where("detail = 0"))
    withheld.agg(F.count("*").alias("n_lines")).write.parquet(f"{root}/withheld")
    return spark.read.parquet(f"{root}/lines")
