"""Plan shape: built-in expressions only, no Cartesian products, bounded
top-k for the best-seller reports."""

import pytest

import shelfwise.jobs as jobs
from shelfwise.operators.dimensions import build_dim_product

REPORTS = ["top_products_by_quantity", "top_products_with_ratings", "top_products_with_stock", "stock_turnover",
           "stock_trend", "sales_velocity", "seasonal_sales", "critical_inventory", "rating_distribution",
           "parse_feedback", "read_sales_export_csv", "current_sales"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian_operators(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan


@pytest.mark.parametrize("name", ["top_products_by_quantity", "top_products_by_revenue", "top_products_with_ratings"])
def test_top_n_is_a_bounded_top_k(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit" in plan and "LocalLimit" in plan


def test_latest_snapshot_filter_is_a_scalar_subquery(spark, sf0001):
    plan = _plan(jobs.latest_snapshot(spark, sf0001))
    assert "Subquery" in plan


def test_sales_report_finds_current_orders_once_and_copies_nothing(spark, sf0001):
    plan = jobs.top_products_by_quantity(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sales_transactions") <= 1 and plan.count("Relation") == 1
    assert "LogicalRDD" not in plan and "Join" not in plan


def test_the_small_side_of_a_fact_load_is_the_dimension(spark, sf0001):
    products = build_dim_product(jobs.current_sales(spark, sf0001))
    assert int(str(products._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 10_000_000
