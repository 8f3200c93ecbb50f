"""Nightly runs against full builds from the same rows."""

import datetime
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import deliveries
from shelfwise.plans.deliveries import Deliveries, apply_deliveries, store_first_deliveries
from shelfwise.plans.warehouse import Staging, build_warehouse, open_warehouse
from shelfwise.session import read_table
from shelfwise.sources.csv_lines import read_stock_list_csv
from shelfwise.sources.feedback import parse_feedback, read_feedback_raw
from shelfwise.sources.sales import current_sales
from shelfwise.sources.versions import latest_version
from shelfwise.sources.warehouse_store import write_warehouse

D, T = datetime.date, datetime.datetime
ORDERS = ("order_id string, customer_id string, product_name string, quantity_sold int, sales_revenue decimal(10,2), order_date date, "
          "updated_at timestamp")
REVIEWS = "file_name string, line_no int, received_at timestamp, feedback_json string"
LINES = "file_name string, line_no int, line string"


def _build(deliveries):
    return build_warehouse(Staging(current_sales(deliveries.orders), parse_feedback(read_feedback_raw(deliveries.reviews)),
                                   read_stock_list_csv(deliveries.stock_lines))).tables()


def _named(tables):
    """All rows, with names in the place of product and supplier ids."""
    rows = {name: [r.asDict() for r in table.collect()] for name, table in tables.items()}
    names = {"supplier_id": {r["supplier_id"]: r["supplier_name"] for r in rows["dim_supplier"]},
             "product_id": {r["product_id"]: r["product_name"] for r in rows["dim_product"]}}
    assert all(len(ids) == len(rows[table]) for ids, table in zip(names.values(), ("dim_supplier", "dim_product")))
    told = lambda r: tuple((k, names[k][v] if k in names and v is not None else v) for k, v in sorted(r.items()) if k not in ("feedback_id", "inventory_id"))
    for table, key in (("fact_feedback", "feedback_id"), ("fact_inventory", "inventory_id")):
        assert len({r[key] for r in rows[table]}) == len(rows[table])
    return {name: Counter(map(told, table)) for name, table in rows.items()}


def _ids(tables):
    return {r[1]: r[0] for name in ("dim_supplier", "dim_product") for r in tables[name].collect()}


def _union(*parts):
    both = Deliveries(*[getattr(parts[0], f) for f in ("orders", "reviews", "stock_lines")])
    for part in parts[1:]:
        both = Deliveries(both.orders.union(part.orders), both.reviews.union(part.reviews), both.stock_lines.union(part.stock_lines))
    return both


def _check(spark, path, before, after, report):
    """The report counts exactly how the tables changed."""
    for r in report.collect():
        old, new = before[r["table_name"]], after[r["table_name"]]
        assert tuple(r)[1:] == (new.total(), (new - old).total(), (old - new).total()), r


@pytest.fixture
def parts(spark):
    # Made-up deliveries of three nights.
    order = lambda day, *row: (*row[:4], row[4] and Decimal(row[4]), row[5], T(2024, 1, day))
    review = lambda day, line, product, text="ok": ("f", line, T(2024, 1, day),
                                                     f'{{"Customer_ID":"C1","Product_ID":"{product}","Rating":4,"Review_Text":"{text}","Feedback_Date":"2024-01-01"}}')
    stock = lambda day, line, product, supplier: (f"s_2024-01-{day:02}.csv", line, f"P1,{product},5,10,{supplier}")
    nights = [
        ([order(1, "A1", "C1", "Mug", 1, "2.00", D(2024, 1, 1)), order(1, "A2", "C2", "Lamp", 1, "9.00", D(2024, 1, 1)),
          order(1, "A3", "C3", None, 1, "9.00", D(2024, 1, 1)), order(1, "A4", "C1", "Tray", 1, "1.00", None)],
         [review(1, 1, "Mug"), review(1, 2, "Desk"), review(1, 3, "Lamp"), ("f", 4, T(2024, 1, 1), "broken")],
         [stock(1, 2, "Mug", "Beta"), stock(1, 3, "Desk", "Cora"), stock(1, 4, "Lamp", "Beta")]),
        # The lamp's only order turns into a desk, order A3 gets a product, and a supplier with a smaller name lists the mug.
        ([order(2, "A2", "C2", "Desk", 2, None, D(2024, 1, 1)), order(2, "A3", "C3", "Mug", 1, "9.00", D(2024, 1, 1)),
          order(2, "A5", None, "Bowl", 1, "9.00", D(2024, 1, 2))],
         [review(2, 1, "Mug", "again"), review(2, 4, "Mug"), review(2, 5, "Bowl"), review(2, 6, "Bowl"), review(2, 6, "Bowl")],
         [stock(2, 2, "Mug", "Acme"), stock(2, 3, "Bowl", "Beta"), stock(2, 4, "Bowl", "Beta")]),
        # The lamp comes back.
        ([order(3, "A6", "C4", "Lamp", 1, "9.00", D(2024, 1, 3))], [], []),
    ]
    return [Deliveries(*[spark.createDataFrame(rows, schema) for rows, schema in zip(night, (ORDERS, REVIEWS, LINES))]) for night in nights]


def test_nightly_runs_end_in_the_tables_of_a_full_build(spark, tmp_path, parts):
    path = str(tmp_path / "warehouse")
    write_warehouse(_build(parts[0]), path).collect()
    with pytest.raises(ValueError, match="earlier"):
        apply_deliveries(spark, path, parts[1])
    for night in (1, 2):
        before, ids = _named(open_warehouse(spark, path).tables()), _ids(open_warehouse(spark, path).tables())
        report = apply_deliveries(spark, path, parts[night], parts[0] if night == 1 else None)
        tables = open_warehouse(spark, path).tables()
        after, kept = _named(tables), _ids(tables)
        assert after == _named(_build(_union(*parts[: night + 1])))
        assert all(kept[name] == ids[name] for name in kept.keys() & ids.keys())
        _check(spark, path, before, after, report)
    again = apply_deliveries(spark, path, parts[2]).collect()
    assert len(again) == 7 and all((r["added_rows"], r["removed_rows"]) == (0, 0) for r in again)
    assert _named(open_warehouse(spark, path).tables()) == after


def test_a_warehouse_that_keeps_its_rows_needs_no_earlier_deliveries(spark, tmp_path, parts):
    path = str(tmp_path / "warehouse")
    store_first_deliveries(spark, path, parts[0])
    before = _named(open_warehouse(spark, path).tables())
    assert before == _named(_build(parts[0]))
    report = apply_deliveries(spark, path, parts[1])
    after = _named(open_warehouse(spark, path).tables())
    assert after == _named(_build(_union(*parts[:2])))
    _check(spark, path, before, after, report)


def test_a_run_that_breaks_off_leaves_the_old_warehouse(spark, tmp_path, parts, monkeypatch):
    path = str(tmp_path / "warehouse")
    write_warehouse(_build(parts[0]), path).collect()
    version = latest_version(spark, path)

    def lost(*_):
        raise ConnectionError("made up for the test")

    monkeypatch.setattr(deliveries, "build_fact_inventory", lost)
    with pytest.raises(ConnectionError):
        apply_deliveries(spark, path, parts[1], parts[0])
    assert latest_version(spark, path) == version and [p.name for p in (tmp_path / "warehouse").iterdir()] == [version.rsplit("/", 1)[1]]


def test_raw_tables_in_two_deliveries(spark, tmp_path, sf0001):
    cut = F.lit("2025-09-01 00:00:00+00:00").cast("timestamp")
    orders, reviews, lines = (read_table(spark, sf0001, name) for name in ("sales_transactions", "feedback_raw", "stock_list_lines"))
    late = F.regexp_extract("file_name", r"(\d{4}-\d\d-\d\d)\.csv$", 1) >= "2025-09-01"
    earlier, since = (Deliveries(orders.where(side(F.col("updated_at") >= cut)), reviews.where(side(F.col("received_at") >= cut)), lines.where(side(late)))
                      for side in (lambda c: ~c, lambda c: c))
    path = str(tmp_path / "warehouse")
    write_warehouse(_build(earlier), path).collect()
    before = _named(open_warehouse(spark, path).tables())
    report = apply_deliveries(spark, path, since, earlier)
    after = _named(open_warehouse(spark, path).tables())
    assert after == _named(_build(Deliveries(orders, reviews, lines)))
    _check(spark, path, before, after, report)
    assert report.where("added_rows > 0").count() >= 5
