"""Physical plans have the shape the jobs are written for."""

from __future__ import annotations

import pytest

from martflow.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NO_PYTHON = ["profit_by_customer", "sales_grouping_sets", "order_basket_stats", "word_count", "topk_words",
             "sort_ship_date_desc", "join_customer_orders", "join_total_by_customer", "purchases_by_day_player_type",
             "rejected_rows", "project_fields", "order_feed_load_audit", "order_lines_quality_summary",
             "approx_distinct_customers_by_state", "approx_profit_quantiles_by_category", "top_customers_by_state"]


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_evaluation(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_three_grains_read_the_input_once(spark, small_dir):
    p = plan(jobs.sales_grouping_sets(spark, small_dir))
    assert p.count("FileScan parquet") == 1


@pytest.mark.parametrize("name", ["topk_customers_by_profit", "topk_lines_by_profit", "topk_words"])
def test_topk_keeps_k_rows_per_task(spark, small_dir, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, small_dir))


@pytest.mark.parametrize("name", ["sort_ship_date_desc", "sort_line_profit_asc", "sort_customers_by_profit"])
def test_sorts_are_range_partitioned(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert "rangepartitioning" in p and "SinglePartition" not in p


@pytest.mark.parametrize("name", ["profit_by_customer", "word_count", "sales_by_customer_name", "event_purchases_by_period"])
def test_aggregates_combine_before_the_shuffle(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert "partial_" in p


def test_total_join_pre_aggregates_orders(spark, small_dir):
    p = plan(jobs.join_total_by_customer(spark, small_dir))
    join_at = p.find("Join")
    assert join_at > 0 and "partial_sum" in p[join_at:]


def test_scans_read_only_used_columns(spark, small_dir):
    p = plan(jobs.profit_by_customer(spark, small_dir))
    assert "ReadSchema: struct<customer_id:string,profit:string>" in p
