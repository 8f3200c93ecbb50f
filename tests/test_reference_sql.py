"""Each query with reference SQL returns the same rows as DuckDB."""

import pytest

import shelfwise.jobs as jobs
from shelfwise.reference_sql import all_queries
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

ORDERED = {"top_products_by_quantity", "top_products_by_revenue", "monthly_sales_by_product",
           "top_products_monthly_trend"}


@pytest.mark.parametrize("name", sorted(all_queries()))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    expected = duckdb_rows(sf001, all_queries()[name])
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED)
