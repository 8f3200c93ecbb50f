"""Queries without reference SQL against the plain-Python versions."""

import datetime
from decimal import Decimal

import pytest

import shelfwise.jobs as jobs
from tests import brute
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def wh(sf001):
    return brute.Warehouse(sf001)


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(float(v), 6) if isinstance(v, Decimal) else v for v in r))
    return out


def test_read_stock_list_csv(spark, sf001):
    accepted, _ = brute.stock_list(sf001)
    cols = ["file_name", "line_no", "product_code", "product_name", "stock_level", "reorder_point",
            "supplier_name", "snapshot_date"]
    assert_same_rows(spark_rows(jobs.read_stock_list_csv(spark, sf001)), [tuple(r[c] for c in cols) for r in accepted])


def test_read_inventory_csv(spark, sf001):
    accepted, _ = brute.inventory_counts(sf001)
    cols = ["file_name", "line_no", "product_id", "stock_level", "reorder_point", "snapshot_date"]
    assert_same_rows(spark_rows(jobs.read_inventory_csv(spark, sf001)), [tuple(r[c] for c in cols) for r in accepted])


def test_read_sales_export_csv(spark, sf001):
    accepted, _ = brute.sales_export(sf001)
    cols = ["file_name", "line_no", "order_id", "customer_id", "product_name", "quantity_sold", "sales_revenue",
            "order_date"]
    expected = _norm([tuple(r[c] for c in cols) for r in accepted])
    assert_same_rows(spark_rows(jobs.read_sales_export_csv(spark, sf001)), expected)


def test_csv_line_rejects(spark, sf001):
    expected = []
    for source, fn in (("sales_export", brute.sales_export), ("stock_list", brute.stock_list),
                       ("inventory", brute.inventory_counts)):
        expected += [(source, r["file_name"], r["line_no"], r["line"], r["reason"]) for r in fn(sf001)[1]]
    assert_same_rows(spark_rows(jobs.csv_line_rejects(spark, sf001)), expected)


def test_parse_feedback_and_rejects(spark, sf001):
    valid, rejects = brute.parse_feedback(sf001)
    cols = ["file_name", "line_no", "customer_id", "product_name", "rating", "review_text", "feedback_date"]
    assert_same_rows(spark_rows(jobs.parse_feedback(spark, sf001)), [tuple(r[c] for c in cols) for r in valid])
    assert_same_rows(spark_rows(jobs.feedback_rejects(spark, sf001)), rejects)


def test_build_dim_product(spark, sf001, wh):
    got = [(r[0], r[1]) for r in spark_rows(jobs.build_dim_product(spark, sf001))]
    assert_same_rows(got, [(i, n) for n, i in wh.product_id.items()])


def test_build_fact_sales(spark, sf001, wh):
    cols = ["order_id", "customer_id", "product_id", "time_id", "quantity_sold", "sales_revenue"]
    expected = _norm([tuple(r[c] for c in cols) for r in wh.fact_sales])
    assert_same_rows(spark_rows(jobs.build_fact_sales(spark, sf001)), expected)


def test_build_fact_inventory_ids_dense(spark, sf001, wh):
    got = spark_rows(jobs.build_fact_inventory(spark, sf001))
    assert sorted(r[0] for r in got) == list(range(1, len(wh.fact_inventory) + 1))
    assert_same_rows([r[1:] for r in got], [(r["product_id"], r["time_id"], r["stock_level"], r["reorder_point"])
                                            for r in wh.fact_inventory])


def test_stock_turnover(spark, sf001, wh):
    assert_same_rows(spark_rows(jobs.stock_turnover(spark, sf001)), _norm(brute.stock_turnover(wh)))
    assert_same_rows(spark_rows(jobs.stock_turnover_corrected(spark, sf001)),
                     _norm(brute.stock_turnover(wh, fan_out=False)))


def test_sales_velocity(spark, sf001, wh):
    assert_same_rows(spark_rows(jobs.sales_velocity(spark, sf001)), _norm(brute.sales_velocity(wh)))
    assert_same_rows(spark_rows(jobs.sales_velocity_calendar(spark, sf001)),
                     _norm(brute.sales_velocity(wh, calendar=True)))


def test_stock_trend(spark, sf001, wh):
    assert_same_rows(spark_rows(jobs.stock_trend(spark, sf001)), brute.stock_trend(wh))


def test_rating_distribution(spark, sf001, wh):
    assert_same_rows(spark_rows(jobs.rating_distribution(spark, sf001)), _norm(brute.rating_distribution(wh)))


def test_critical_inventory(spark, sf001, wh):
    assert_same_rows(spark_rows(jobs.critical_inventory(spark, sf001)), _norm(brute.critical_inventory(wh)))
    high = _norm(brute.critical_inventory(wh, min_sold=750))
    assert_same_rows(spark_rows(jobs.critical_inventory_high_volume(spark, sf001)), high)


def test_time_key_after_2038():
    assert brute.time_key(datetime.date(2038, 1, 20)) == 2147558400
