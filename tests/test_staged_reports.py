"""Reports over staged rows against reference SQL that reads the same rows."""

import datetime
import unicodedata
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import shelfwise.jobs as jobs
from shelfwise.operators.names import conform_product_names
from shelfwise.operators.purchases import VERIFIED_REVIEWS_SQL, verified_reviews
from shelfwise.plans import cross_selling
from shelfwise.plans.cross_selling import BOUGHT_TOGETHER_SQL
from shelfwise.plans.customer_reports import CUSTOMER_VALUE_SCORES_SQL
from shelfwise.plans.supplier_reports import PRODUCT_SUPPLIER_HISTORY_SQL, SUPPLIER_SALES_SUMMARY_SQL, product_supplier_history
from shelfwise.sources.channels import ALL_CHANNEL_SALES_SQL
from tests.compare import _norm, assert_same_rows, spark_rows

D = datetime.date

# Plain versions of stock reports, over the staged rows.
LATEST_STOCK = """
with products as (select product_name, row_number() over (order by product_name nulls last) as product_id from (select distinct product_name from current_sales)),
stock as (select l.*, product_id, date_diff('day', date '1970-01-01', snapshot_date) * 86400 as time_id from stock_list l join products using (product_name)),
latest as (select * from stock where snapshot_date = (select max(snapshot_date) from stock))
"""
TOP_WITH_STOCK = LATEST_STOCK + """,
sold as (select product_name, sum(quantity_sold)::bigint as units, sum(sales_revenue) as revenue from current_sales
         where product_name is not null and order_date is not null group by product_name)
select product_name, units * {times}, revenue * {times}, stock_level, reorder_point, case when stock_level <= reorder_point then 'Low Stock' else 'In Stock' end
from sold left join latest using (product_name) group by product_name, units, revenue, stock_level, reorder_point
order by 2 desc nulls first, product_name, stock_level nulls last, reorder_point nulls last limit 10
"""
STOCK_WITH_RATINGS = LATEST_STOCK + """
select product_name, stock_level, reorder_point, round(avg(rating), 2), count(f.file_name)
from latest left join (select * from parsed_feedback where feedback_date is not null) f using (product_name)
group by product_name, stock_level, reorder_point
"""


@pytest.fixture(scope="module")
def staged(spark, sf001):
    st = jobs.stage(spark, sf001)
    return {"current_sales": st.sales.toArrow(), "parsed_feedback": st.feedback.toArrow(), "stock_list": st.stock_list.toArrow(),
            "sales_export": jobs.read_sales_export_csv(spark, sf001).toArrow()}


def _expected(tables, sql):
    con = duckdb.connect()
    for name, rows in tables.items():
        con.register(name, rows)
    return [tuple(map(_norm, row)) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name, sql", [
    ("verified_reviews", VERIFIED_REVIEWS_SQL),
    ("product_supplier_history", PRODUCT_SUPPLIER_HISTORY_SQL),
    ("supplier_sales_summary", SUPPLIER_SALES_SUMMARY_SQL),
    ("all_channel_sales", ALL_CHANNEL_SALES_SQL),
    ("customer_value_scores", CUSTOMER_VALUE_SCORES_SQL),
    ("bought_together", BOUGHT_TOGETHER_SQL),
    ("latest_snapshot", LATEST_STOCK + "select product_id, time_id, stock_level, reorder_point from latest"),
    ("top_products_with_stock", TOP_WITH_STOCK.format(times="count(*)")),
    ("top_products_with_stock_corrected", TOP_WITH_STOCK.format(times="1")),
    ("stock_with_ratings", STOCK_WITH_RATINGS),
])
def test_matches_reference_sql(spark, sf001, staged, name, sql):
    expected = _expected(staged, sql)
    assert len(expected) >= 10
    rows = getattr(jobs, name)(spark, sf001)
    assert_same_rows(spark_rows(rows.drop("inventory_id")), expected)


def test_products_of_large_customers_are_paired_in_blocks(spark, sf0001, monkeypatch):
    whole = spark_rows(jobs.bought_together(spark, sf0001))
    monkeypatch.setattr(cross_selling, "BLOCK", 3)
    assert whole and Counter(spark_rows(jobs.bought_together(spark, sf0001))) == Counter(whole)


def test_pairs_are_dealt_out_by_their_number(spark, monkeypatch):
    # Made-up baskets: one customer bought nearly everything.
    baskets = spark.createDataFrame([(list(range(60)),), ([1, 2],), ([7],)], "products array<bigint>").coalesce(1)
    monkeypatch.setattr(cross_selling, "BLOCK", 4)
    monkeypatch.setattr(cross_selling, "TASK_PAIRS", 200, raising=False)
    pairs = cross_selling._pairs(baskets).withColumn("task", F.spark_partition_id())
    assert pairs.count() == 60 * 59 // 2 + 1
    assert max(r["count"] for r in pairs.groupBy("task").count().collect()) < 400


def test_a_review_takes_the_latest_purchase_that_it_can_follow(spark):
    # Made-up orders and reviews.
    sales = spark.createDataFrame(
        [(f"A{n}", "C1", "Mug", 1, D(2024, 1, 1)) for n in range(50)]
        + [("B1", "C1", "Mug", 1, D(2024, 1, 5)), ("B2", "C1", "Mug", -1, D(2024, 1, 6)), ("B3", "C1", "Mug", 1, None), ("B4", None, "Mug", 1, D(2024, 1, 1))],
        "order_id string, customer_id string, product_name string, quantity_sold int, order_date date")
    asked = [("C1", "Mug", D(2024, 1, 4)), ("C1", "Mug", D(2024, 1, 4)), ("C1", "Mug", D(2024, 1, 5)), ("C1", "Mug", D(2024, 1, 9)),
             ("C1", "Mug", D(2023, 12, 31)), ("C1", "mug", D(2024, 1, 9)), (None, "Mug", D(2024, 1, 9)), ("C1", "Mug", None)]
    feedback = spark.createDataFrame([("f", n, 5, *row) for n, row in enumerate(asked)],
                                     "file_name string, line_no int, rating int, customer_id string, product_name string, feedback_date date")
    found = {r["line_no"]: (r["order_id"], r["days_since_purchase"]) for r in verified_reviews(feedback, sales).collect()}
    assert found == {0: ("A9", 3), 1: ("A9", 3), 2: ("B1", 0), 3: ("B1", 4), **dict.fromkeys(range(4, 8), (None, None))}


def test_a_supplier_that_returns_gets_a_new_period(spark):
    # Made-up stock rows: ties, spaces, and a date without a supplier.
    rows = [("Mug", 1, "Acme "), ("Mug", 1, "Acme"), ("Mug", 1, "Beta"), ("Mug", 2, "Beta"), ("Mug", 2, "Acme"), ("Mug", 3, "  "), ("Mug", 4, None),
            ("Mug", 5, "Beta"), ("Mug", 6, " Acme"), (None, 1, "Acme"), ("Mug", None, "Beta")]
    stock = spark.createDataFrame([(p, d and D(2024, d, 1), s) for p, d, s in rows], "product_name string, snapshot_date date, supplier_name string")
    assert product_supplier_history(stock).orderBy("valid_from").collect() == [
        ("Mug", "Acme", D(2024, 1, 1), D(2024, 5, 1), 2), ("Mug", "Beta", D(2024, 5, 1), D(2024, 6, 1), 1), ("Mug", "Acme", D(2024, 6, 1), None, 1)]


def test_spellings_share_the_leading_name(spark):
    cafe, apart = "Café  Mug", unicodedata.normalize("NFD", "café mug ")
    assert cafe != apart
    names = {"sales": [cafe, apart, apart, "Cafe Mug", None], "feedback": ["CAFÉ MUG", "b", "B"], "stock": [apart, None, ""]}
    frames = [spark.createDataFrame([(n,) for n in rows], "product_name string") for rows in names.values()]
    found = {r["product_name"]: tuple(r)[1:] for r in conform_product_names(*frames).collect()}
    assert found == {cafe: (apart, 1, 0, 0), apart: (apart, 2, 0, 1), "Cafe Mug": ("Cafe Mug", 1, 0, 0), "CAFÉ MUG": (apart, 0, 1, 0),
                     "b": ("B", 0, 1, 0), "B": ("B", 0, 1, 0), "": ("", 0, 0, 1)}


def test_conformed_names_account_for_every_named_row(spark, sf001, staged):
    rows = jobs.conform_product_names(spark, sf001).collect()
    for column, table in (("sales_rows", "current_sales"), ("review_rows", "parsed_feedback"), ("stock_rows", "stock_list")):
        counts = Counter(name for name in staged[table]["product_name"].to_pylist() if name is not None)
        assert {r["product_name"]: r[column] for r in rows if r[column]} == counts
    leaders = {r["product_name"]: r["leading_name"] for r in rows}
    assert all(leaders[name] == name for name in leaders.values()) and len(set(leaders.values())) < len(leaders)
