"""Laws that tie queries together, checked on the workload tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martflow.operators import quality, retail, words
from martflow.sources.tables import read_table


@pytest.fixture(params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_state_and_category_totals_agree_per_date(spark, base):
    ol = read_table(spark, base, "order_lines")
    by_state = retail.sales_by_date_state(ol).groupBy("order_date").agg(F.sum("total_sales").alias("a"))
    by_cat = retail.sales_by_date_category(ol).groupBy("order_date").agg(F.sum("total_sales").alias("b"))
    bad = by_state.join(by_cat, "order_date", "full_outer").where(
        F.col("a").isNull() | F.col("b").isNull() | (F.abs(F.col("a") - F.col("b")) > 1e-6))
    assert bad.count() == 0


def test_valid_and_rejected_profits_cover_every_line(spark, base):
    ol = read_table(spark, base, "order_lines")
    valid = quality.filter_valid_numbers(ol).count()
    rejected = quality.rejected_rows(ol).where("column_name = 'profit'").count()
    assert valid + rejected == ol.count()


def test_profit_totals_equal_sum_of_valid_profits(spark, base):
    ol = read_table(spark, base, "order_lines")
    total = retail.profit_totals(ol).agg(F.sum("total_profit")).first()[0]
    direct = quality.filter_valid_numbers(ol).agg(F.sum("profit")).first()[0]
    assert total == direct
