"""Laws that tie the reports and loads together, checked at sf0.01."""

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import shelfwise.jobs as jobs
from shelfwise.session import read_table


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_reorder_list_equals_low_stock_rows(spark, sf001):
    low = [r[:3] for r in _rows(jobs.stock_status(spark, sf001)) if r[3] == "Low Stock"]
    reorder = [r[:3] for r in _rows(jobs.reorder_list(spark, sf001))]
    assert sorted(low, key=str) == sorted(reorder, key=str)
    assert all(r[3] >= 0 for r in _rows(jobs.reorder_list(spark, sf001)))


def test_seasonal_sales_add_up_to_turnover_totals(spark, sf001):
    seasonal = defaultdict(int)
    for name, stock, reorder, _, q in _rows(jobs.seasonal_sales(spark, sf001)):
        seasonal[(name, stock, reorder)] += q or 0
    for name, stock, reorder, total, _ in _rows(jobs.stock_turnover(spark, sf001)):
        assert seasonal[(name, stock, reorder)] == (total or 0)


def test_monthly_trend_adds_up_to_all_time_totals(spark, sf001):
    top = {r[0]: r[1] for r in _rows(jobs.top_products_by_quantity(spark, sf001))}
    trend = defaultdict(int)
    for name, _, _, q, _ in _rows(jobs.top_products_monthly_trend(spark, sf001)):
        trend[name] += q
    top5 = dict(list(top.items())[:5])
    assert trend == top5


def test_monthly_series_contains_trend(spark, sf001):
    trend = set(_rows(jobs.top_products_monthly_trend(spark, sf001)))
    monthly = {r[:5] for r in _rows(jobs.monthly_sales_by_product(spark, sf001))}
    assert trend <= monthly


def test_corrected_ratings_totals_equal_plain_totals(spark, sf001):
    plain = {r[0]: (r[1], r[2]) for r in _rows(jobs.top_products_by_quantity(spark, sf001))}
    corrected = {r[0]: (r[1], r[2]) for r in _rows(jobs.top_products_with_ratings_corrected(spark, sf001))}
    assert plain == corrected


def test_ratings_fan_out_multiplies_by_review_count(spark, sf001):
    corrected = {r[0]: r for r in _rows(jobs.top_products_with_ratings_corrected(spark, sf001))}
    for name, q, rev, avg, n in _rows(jobs.top_products_with_ratings(spark, sf001)):
        if name in corrected:
            assert q == corrected[name][1] * max(n, 1)


def test_high_volume_flags_are_a_subset(spark, sf001):
    base = {r[:3]: r[5] for r in _rows(jobs.critical_inventory(spark, sf001))}
    for r in _rows(jobs.critical_inventory_high_volume(spark, sf001)):
        if r[5] != "Normal":
            assert base[r[:3]] == r[5]


def test_dropped_rows_account_for_every_source(spark, sf001):
    drops = defaultdict(int)
    for source, _, n in _rows(jobs.dropped_rows_report(spark, sf001)):
        drops[source] += n
    sales_rows = read_table(spark, sf001, "sales_transactions").count()
    assert sales_rows - drops["sales"] == jobs.build_fact_sales(spark, sf001).count()
    assert jobs.parse_feedback(spark, sf001).count() - drops["feedback"] == jobs.build_fact_feedback(spark, sf001).count()
    assert jobs.read_stock_list_csv(spark, sf001).count() - drops["inventory"] == \
        jobs.build_fact_inventory(spark, sf001).count()


@pytest.mark.parametrize("source,table,reader", [
    ("sales_export", "sales_export_lines", jobs.read_sales_export_csv),
    ("stock_list", "stock_list_lines", jobs.read_stock_list_csv),
    ("inventory", "inventory_lines", jobs.read_inventory_csv),
])
def test_csv_lines_are_all_accounted_for(spark, sf001, source, table, reader):
    lines = read_table(spark, sf001, table)
    skipped = lines.where((F.col("line_no") == 1) | (F.col("line") == "")).count()
    rejected = jobs.csv_line_rejects(spark, sf001).where(F.col("source") == source).count()
    assert reader(spark, sf001).count() + rejected + skipped == lines.count()


def test_feedback_lines_split_into_valid_and_rejected(spark, sf001):
    raw = jobs.read_feedback_raw(spark, sf001).select("file_name", "line_no")
    valid = jobs.parse_feedback(spark, sf001).select("file_name", "line_no")
    rejected = jobs.feedback_rejects(spark, sf001).select("file_name", "line_no")
    assert valid.intersect(rejected).count() == 0
    assert valid.union(rejected).exceptAll(raw).count() == 0
    assert raw.count() == valid.count() + rejected.count()


def test_primary_keys_clean_and_foreign_keys_report_reviewers(spark, sf001):
    assert jobs.check_primary_keys(spark, sf001).count() == 0
    fk = jobs.check_foreign_keys(spark, sf001)
    assert fk.where((F.col("table_name") == "fact_feedback") & (F.col("column_name") == "customer_id")).count() > 0


def test_product_sales_share_divides_monthly_sales_by_month_totals(spark, sf001):
    monthly = _rows(jobs.monthly_sales_by_product(spark, sf001))
    units, revenue = defaultdict(int), defaultdict(int)
    for _, year, month, q, r, _ in monthly:
        units[(year, month)] += q or 0
        revenue[(year, month)] += r or 0
    expected = {}
    for name, year, month, q, r, _ in monthly:
        u_total, r_total = units[(year, month)], revenue[(year, month)]
        expected[(name, year, month)] = (q, r, q / u_total if q is not None and u_total else None,
                                         float(r) / float(r_total) if r is not None and r_total else None)
    shares = _rows(jobs.product_sales_share(spark, sf001))
    assert len(shares) == len(expected)
    sums = defaultdict(float)
    for name, year, month, q, r, unit_share, revenue_share in shares:
        eq, er, eu, ers = expected[(name, year, month)]
        assert (q, r) == (eq, er)
        assert unit_share == (eu if eu is None else pytest.approx(eu, rel=1e-9))
        assert revenue_share == (ers if ers is None else pytest.approx(ers, rel=1e-9))
        sums[(year, month)] += unit_share or 0.0
    assert all(s == pytest.approx(1.0, rel=1e-9) for s in sums.values())


def test_customer_repeat_rate_counts_orders_per_customer_and_month(spark, sf001):
    fact = jobs.build_fact_sales(spark, sf001).select("customer_id", "time_id").collect()
    orders = defaultdict(int)
    for customer, time_id in fact:
        if customer is not None:
            d = datetime.date(1970, 1, 1) + datetime.timedelta(days=time_id // 86400)
            orders[(d.year, d.month, customer)] += 1
    active, repeat = defaultdict(int), defaultdict(int)
    for (year, month, _), n in orders.items():
        active[(year, month)] += 1
        repeat[(year, month)] += n > 1
    expected = sorted((y, m, active[(y, m)], repeat[(y, m)], round(100 * repeat[(y, m)] / active[(y, m)], 2))
                      for (y, m) in active)
    got = [(y, m, a, r, float(p)) for y, m, a, r, p in _rows(jobs.customer_repeat_rate(spark, sf001))]
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert all(abs(g[4] - e[4]) <= 0.005 for g, e in zip(got, expected))
