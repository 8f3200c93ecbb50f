"""Warehouse storage and the full rebuild on small staging built here."""

import datetime
import os
import tempfile
from decimal import Decimal

import pytest

from shelfwise.plans import feedback_reports, inventory_reports, sales_reports
from shelfwise.plans.etl import WarehouseValidationError, load_with_quarantine, read_quarantine, run_etl
from shelfwise.plans.report_store import REPORTS, read_report, refresh_reports
from shelfwise.plans.warehouse import ReportWarehouse, Staging, build_warehouse, open_warehouse
from shelfwise.sources.versions import latest_version, new_version
from shelfwise.sources.warehouse_store import read_warehouse_table, write_warehouse

D = datetime.date


def _staging(spark, order_id="SO-1"):
    # Made-up orders, reviews and stock rows for the test.
    sales = spark.createDataFrame(
        [(order_id, "C1", "Mug", 2, Decimal("9.50"), D(2024, 1, 5)),
         ("SO-2", "C2", "Lamp", 1, Decimal("30.00"), D(2024, 2, 7)),
         ("SO-3", "C1", "Mug", -1, None, D(2038, 1, 20)),
         ("SO-4", None, "Desk", None, Decimal("0.00"), None),
         ("SO-5", "C2", None, 3, Decimal("1.00"), D(2024, 3, 1))],
        "order_id string, customer_id string, product_name string, quantity_sold int, "
        "sales_revenue decimal(10,2), order_date date")
    feedback = spark.createDataFrame(
        [("f", 1, "C1", "Mug", 5, "great", D(2024, 1, 9)),
         ("f", 2, "C2", "Lamp", None, "", D(2024, 2, 9)),
         ("f", 3, "C1", "Unknown", 3, "x", D(2024, 2, 9)),
         ("f", 4, "C2", "Lamp", 4, "ok", None)],
        "file_name string, line_no int, customer_id string, product_name string, rating int, "
        "review_text string, feedback_date date")
    stock = spark.createDataFrame(
        [("s", 2, "P1", "Mug", 5, 10, "Acme", D(2024, 2, 1)),
         ("s", 3, "P2", "Lamp", 50, 10, "Acme ", D(2024, 2, 1)),
         ("s", 4, "P2", "Lamp", 50, 10, "Beta", D(2024, 2, 1)),
         ("s", 5, "P9", "Sofa", 1, 1, "Beta", D(2024, 2, 1))],
        "file_name string, line_no int, product_code string, product_name string, stock_level int, "
        "reorder_point int, supplier_name string, snapshot_date date")
    return Staging(sales=sales, feedback=feedback, stock_list=stock)


def _target():
    return os.path.join(tempfile.mkdtemp(prefix="shelfwise-wh-"), "warehouse")


def test_write_warehouse_round_trip(spark):
    tables = build_warehouse(_staging(spark)).tables()
    target = _target()
    counts = {r["table_name"]: r["row_count"] for r in write_warehouse(tables, target).collect()}
    for name, df in tables.items():
        assert counts[name] == df.count()
        back = read_warehouse_table(spark, target, name)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        assert back.exceptAll(df.select(*back.columns)).count() == 0
    assert os.path.isdir(os.path.join(latest_version(spark, target), "fact_inventory", "time_id=1706745600"))
    with pytest.raises(FileExistsError):
        write_warehouse(tables, target)


def test_dimensions_and_facts(spark):
    wh = build_warehouse(_staging(spark))
    products = {r["product_name"]: (r["product_id"], r["supplier_id"]) for r in wh.dim_product.collect()}
    assert products == {"Desk": (1, None), "Lamp": (2, 2), "Mug": (3, 1), None: (4, None)}
    suppliers = {r["supplier_name"]: r["supplier_id"] for r in wh.dim_supplier.collect()}
    assert suppliers == {"Acme": 1, "Acme ": 2, "Beta": 3}
    times = {r["time_id"] for r in wh.dim_time.collect()}
    assert 2147558400 in times
    assert sorted(r["order_id"] for r in wh.fact_sales.collect()) == ["SO-1", "SO-2", "SO-3"]
    assert sorted(r["feedback_id"] for r in wh.fact_feedback.collect()) == [1, 2]
    assert sorted(r["inventory_id"] for r in wh.fact_inventory.collect()) == [1, 2, 3]


def test_run_etl_writes_all_tables_and_reruns_equal(spark):
    target = _target()
    first = {r["table_name"]: r["row_count"] for r in run_etl(_staging(spark), target).collect()}
    assert len(first) == 7
    with pytest.raises(FileExistsError):
        run_etl(_staging(spark), target)
    before = {t: read_warehouse_table(spark, target, t).collect() for t in first}
    run_etl(_staging(spark), target, overwrite=True).collect()
    for t, rows in before.items():
        assert sorted(map(str, read_warehouse_table(spark, target, t).collect())) == sorted(map(str, rows))


def test_run_etl_fails_before_writing(spark):
    target = _target()
    with pytest.raises(WarehouseValidationError) as err:
        run_etl(_staging(spark, order_id="SO-" + "9" * 60), target)
    faults = err.value.faults
    assert faults["column_types"] == spark.read.parquet(os.path.join(err.value.path, "column_types")).count()
    assert not os.path.exists(target)


def test_reports_agree_on_staged_and_stored_tables(spark):
    target = _target()
    run_etl(_staging(spark), target).collect()
    staged, stored = ReportWarehouse(_staging(spark)), open_warehouse(spark, target)
    for report in (sales_reports.top_products_by_quantity, sales_reports.top_products_with_ratings, sales_reports.top_products_with_stock,
                   sales_reports.monthly_sales_by_product, inventory_reports.stock_status, inventory_reports.stock_with_ratings,
                   inventory_reports.stock_trend, inventory_reports.sales_velocity, inventory_reports.critical_inventory,
                   feedback_reports.rating_distribution):
        rows = report(staged).collect()
        assert rows and rows == report(stored).collect()


def test_an_overwrite_that_breaks_off_leaves_the_old_tables(spark, tmp_path):
    target = str(tmp_path / "tables")
    with new_version(spark, target) as first:
        spark.range(3).write.parquet(f"{first}/t")
    assert latest_version(spark, target) == first
    with pytest.raises(FileExistsError), new_version(spark, target):
        pass
    with pytest.raises(ZeroDivisionError), new_version(spark, target, overwrite=True) as broken:
        spark.range(5).write.parquet(f"{broken}/t")
        1 / 0
    assert latest_version(spark, target) == first and os.listdir(target) == [os.path.basename(first)]
    with new_version(spark, target, overwrite=True) as second:
        spark.range(5).write.parquet(f"{second}/t")
        assert latest_version(spark, target) == first
    assert latest_version(spark, target) == second and spark.read.parquet(f"{first}/t").count() == 3


def test_bad_rows_take_along_what_refers_to_them(spark):
    # Made-up faults: a supplier name, an order id and a customer id that are too long, and a repeated order id.
    staging = _staging(spark)
    long = "x" * 256
    staging.stock_list = staging.stock_list.replace("Acme", long, "supplier_name")
    staging.sales = staging.sales.unionByName(spark.createDataFrame(
        [("SO-6", "C3", "Desk", 1, None, D(2024, 1, 5)), ("SO-6", "C3", "Desk", 1, None, D(2024, 1, 5)), ("S" * 51, "C3", "Desk", 1, None, D(2024, 1, 5)),
         ("SO-7", "C" * 51, "Desk", 1, None, D(2024, 1, 5)), (None, "C3", "Desk", 1, None, D(2024, 1, 5)), ("SO-8", "C3", "Desk", 1, None, D(2024, 1, 5))],
        staging.sales.schema))
    target = _target()
    counts = {r["table_name"]: (r["stored_rows"], r["quarantined_rows"]) for r in load_with_quarantine(staging, target).collect()}
    # The supplier's mug takes two sales, a review and a stock row along; the lamp has another supplier with a lower id.
    assert counts == {"dim_customer": (3, 1), "dim_supplier": (2, 1), "dim_product": (3, 1), "dim_time": (7, 0),
                      "fact_sales": (2, 7), "fact_feedback": (1, 1), "fact_inventory": (2, 1)}
    faults = {r["order_id"]: r["fault"] for r in read_quarantine(spark, target, "fact_sales").collect()}
    assert faults == {"SO-1": "product_id: not in dim_product", "SO-3": "product_id: not in dim_product", "SO-6": "order_id: repeated key",
                      "S" * 51: "order_id: length", "SO-7": "customer_id: length", None: "order_id: missing key"}
    built = build_warehouse(staging).tables()
    for table, rows in built.items():
        both = read_quarantine(spark, target, table).drop("fault").unionByName(read_warehouse_table(spark, target, table))
        assert sorted(map(str, both.collect())) == sorted(map(str, rows.select(*both.columns).collect()))
    with pytest.raises(FileExistsError):
        load_with_quarantine(staging, target)


def test_stored_reports_equal_those_of_the_staged_rows(spark):
    warehouse, reports = _target(), _target()
    run_etl(_staging(spark), warehouse).collect()
    staged = ReportWarehouse(_staging(spark))
    first = {r["report_name"]: r["row_count"] for r in refresh_reports(spark, warehouse, reports).collect()}
    assert set(first) == set(REPORTS) and len(first) == 14
    for name, report in REPORTS.items():
        rows, expected = read_report(spark, reports, name), report(staged)
        assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in expected.schema], name
        assert first[name] == rows.count() and sorted(map(str, rows.collect())) == sorted(map(str, expected.collect())), name
    assert {r["report_name"]: r["row_count"] for r in refresh_reports(spark, warehouse, reports).collect()} == first
