"""Feeds read from real files, which the tests write."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import shelfwise.jobs as jobs
from shelfwise.session import scratch_path
from shelfwise.sources.landing import FEEDS, load_source_files, numbered_lines, read_landed
from shelfwise.sources.versions import qualified
from tests import brute


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_files_that_tasks_share_keep_their_line_numbers(spark, tmp_path):
    # Made-up stock and feedback files; one is cut into many blocks.
    header = "Product ID,Product Name,Stock Level,Reorder Point,Supplier Detail\n"
    big = header + "".join(f"P{n},Mug {n},{n},1,Acme\n" for n in range(2, 30_001)) + "broken\n"
    _write(tmp_path, "stock/store 1/stock_list_2024-01-01.csv", big)
    _write(tmp_path, "stock/50%25 é/stock_list_2024-02-01.csv", header + "\nP2,two lines\r,1,1,\n")
    _write(tmp_path, "inventory/empty.csv", "")
    _write(tmp_path, "landing/feedback/a.jsonl", '{"Rating":5}\n\n{"Rating":4.5}\n{"Review_Text":12.50}')
    _write(tmp_path, "notes/readme.txt", "not a feed\n")
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        target = scratch_path(spark, "staging")
        files = {tuple(r)[:2]: tuple(r)[2:] for r in load_source_files(spark, str(tmp_path), target).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert files == {
        ("stock_list", "stock/store 1/stock_list_2024-01-01.csv"): (30_001, 29_999, 1),
        ("stock_list", "stock/50%25 é/stock_list_2024-02-01.csv"): (3, 1, 0),
        ("inventory", "inventory/empty.csv"): (0, 0, 0),
        ("feedback", "landing/feedback/a.jsonl"): (4, 2, 2),
    }
    stock, rejects = read_landed(spark, target, "stock_list")
    assert stock.where("product_name like 'Mug%' and product_code != concat('P', line_no)").count() == 0
    assert stock.where("line_no = 3 and file_name like '%é%'").first()["product_name"] == "two lines\r"
    assert [(r["line_no"], r["line"], r["reason"]) for r in rejects.collect()] == [(30_001, "broken", "field_count")]
    reviews, rejects = read_landed(spark, target, "feedback")
    assert {r["line_no"]: r["review_text"] for r in reviews.collect()} == {1: None, 4: "12.50"}
    assert {r["line_no"]: r["reason"] for r in rejects.collect()} == {2: "not_object", 3: "rating"}


def test_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    _write(tmp_path, "stock/a.csv", "header\nP1,Mug,1,1,Acme\n")  # made up for the test
    text = spark.read.option("recursiveFileLookup", "true").text(str(tmp_path))
    lines = numbered_lines(text, qualified(spark, str(tmp_path)), scratch_path(spark, "lines"))
    assert "hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["line_no"] for r in lines.collect()) == [1, 2]


def test_landed_files_give_the_rows_of_the_line_tables(spark, sf0001, tmp_path):
    tables = {"sales_export": "sales_export_lines", "stock_list": "stock_list_lines", "inventory": "inventory_lines"}
    lines = {source: [(r["file_name"], r["line_no"], r["line"]) for r in brute.rows(sf0001, table)] for source, table in tables.items()}
    lines["feedback"] = [(r["file_name"], r["line_no"], r["feedback_json"]) for r in brute.feedback_raw(sf0001)]
    for rows in lines.values():
        files = defaultdict(dict)
        for name, line_no, line in rows:
            files[name][line_no] = line
        for name, own in files.items():
            assert sorted(own) == list(range(1, len(own) + 1))
            _write(tmp_path, name, "".join(own[n] + "\n" for n in sorted(own)))
    target = scratch_path(spark, "staging")
    account = load_source_files(spark, str(tmp_path), target).groupBy("source").agg(F.sum("line_count").alias("n")).collect()
    assert {r["source"]: r["n"] for r in account} == {source: len(set(row[:2] for row in rows)) for source, rows in lines.items()}
    readers = {"sales_export": jobs.read_sales_export_csv, "stock_list": jobs.read_stock_list_csv, "inventory": jobs.read_inventory_csv, "feedback": jobs.parse_feedback}
    for source in FEEDS:
        landed, _ = read_landed(spark, target, source)
        assert Counter(landed.collect()) == Counter(readers[source](spark, sf0001).collect())
