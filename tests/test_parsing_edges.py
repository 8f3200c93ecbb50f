"""Edge cases of the CSV and JSON line readers, on lines made up here."""

import datetime

from shelfwise.operators.facts import build_fact_inventory_from_counts
from shelfwise.sources.csv_lines import csv_line_rejects, read_sales_export_csv, read_stock_list_csv
from shelfwise.sources.feedback import feedback_rejects, parse_feedback, read_feedback_raw

HEADER = "Order ID,Product Name,Customer ID,Quantity Sold,Sales Revenue,Order Date"


def _lines(spark, lines, name="exports/web_orders_2024-01_s00.csv"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def test_sales_export_fields(spark):
    lines = _lines(spark, [
        HEADER,
        'W-1,"Stand 27"" wide, black",C1, 3 ,12.50,2024-01-02',
        "W-2,Mug,,,,2024-01-03",
        'W-3,"",C3,1,1,2024-01-04',
        "",
        "W-4,Mug,C4,three,1.00,2024-01-05",
        "W-5,Mug,C5,1,\"1,000.00\",2024-01-05",
        "W-6,Mug,C6,1,1.00,01/05/2024",
        "W-7,Mug,C7,1,1.00",
        'W-8,"Mug,C8,1,1.00,2024-01-05',
        "W-9,Mug,C9,1,1.00,2024-01-05,extra",
        "W-10,Mug,C10,3000000000,1.00,2024-01-05",
    ])
    rows = {r["order_id"]: r for r in read_sales_export_csv(lines).collect()}
    assert rows["W-1"]["product_name"] == 'Stand 27" wide, black'
    assert rows["W-1"]["quantity_sold"] == 3
    assert rows["W-2"]["customer_id"] is None and rows["W-2"]["quantity_sold"] is None
    assert rows["W-3"]["product_name"] == ""
    assert set(rows) == {"W-1", "W-2", "W-3"}
    rejects = {r["line_no"]: r["reason"] for r in csv_line_rejects(lines, lines.limit(0), lines.limit(0)).collect()}
    assert rejects == {6: "value", 7: "value", 8: "value", 9: "field_count", 10: "field_count",
                       11: "field_count", 12: "value"}


def test_stock_list_stamps_snapshot_date(spark):
    lines = _lines(spark, [
        "Product ID,Product Name,Stock Level,Reorder Point,Supplier Detail",
        "P1,Mug,-4,10,Acme ",
        "P2,Lamp,n/a,10,Acme",
        "P3,Desk,5,88.0,Acme",
        "P4,Sofa,,7,",
    ], name="stock/store-01/stock_list_2025-03-01.csv")
    rows = {r["product_code"]: r for r in read_stock_list_csv(lines).collect()}
    assert set(rows) == {"P1", "P4"}
    assert rows["P1"]["stock_level"] == -4 and rows["P1"]["supplier_name"] == "Acme "
    assert rows["P4"]["stock_level"] is None and rows["P4"]["supplier_name"] is None
    assert rows["P1"]["snapshot_date"] == datetime.date(2025, 3, 1)


def test_feedback_documents(spark):
    # Made-up review lines, some deliberately broken.
    raw = spark.createDataFrame([
        ("f", 1, datetime.datetime(2024, 1, 2), '{"Customer_ID":"C1","Product_ID":"Mug","Rating":"4","Rating":5,'
                                                 '"Review_Text":"Tr\\u00e8s bien","Feedback_Date":"2024-01-01 10:00"}'),
        ("f", 1, datetime.datetime(2024, 1, 1), '{"Customer_ID":"C1","Product_ID":"Mug","Rating":"4","Rating":5,'
                                                 '"Review_Text":"Tr\\u00e8s bien","Feedback_Date":"2024-01-01 10:00"}'),
        ("f", 2, datetime.datetime(2024, 1, 1), '{"customer_id":"C2","Rating":9}'),
        ("f", 3, datetime.datetime(2024, 1, 1), '{"Rating":4.5}'),
        ("f", 4, datetime.datetime(2024, 1, 1), '{"Rating":"5","Feedback_Date":"01/02/2024"}'),
        ("f", 5, datetime.datetime(2024, 1, 1), "HTTP/1.1 502 Bad Gateway"),
        ("f", 6, datetime.datetime(2024, 1, 1), "[]"),
        ("f", 7, datetime.datetime(2024, 1, 1), '{"Rating":"five"'),
    ], "file_name string, line_no int, received_at timestamp, feedback_json string")
    lines = read_feedback_raw(raw)
    assert lines.count() == 7
    assert lines.where("line_no = 1").first()["received_at"] == datetime.datetime(2024, 1, 1)
    valid = {r["line_no"]: r for r in parse_feedback(lines).collect()}
    assert set(valid) == {1, 2}
    assert valid[1]["rating"] == 5 and valid[1]["review_text"] == "Très bien"
    assert valid[1]["feedback_date"] == datetime.date(2024, 1, 1)
    assert valid[2]["customer_id"] is None and valid[2]["rating"] == 9
    reasons = {r["line_no"]: r["reason"] for r in feedback_rejects(lines).collect()}
    assert reasons == {3: "rating", 4: "date", 5: "not_object", 6: "not_object", 7: "not_object"}


def test_quoted_fields_of_any_length_and_character(spark):
    # Made-up product names.
    names = ["x" * 100_000, 'a "quoted" word ' * 5_000, "two\u2028lines\u0085here", ""]
    lines = _lines(spark, [HEADER, *['W-%d,"%s",C1,1,1.00,2024-01-02' % (n, name.replace('"', '""')) for n, name in enumerate(names)]])
    assert [r["product_name"] for r in read_sales_export_csv(lines).orderBy("line_no").collect()] == names


def test_stock_list_file_names_without_a_date(spark):
    for name in ("stock/list.csv", "stock/stock_list_2024-02-31.csv"):
        row = read_stock_list_csv(_lines(spark, ["header", "P1,Mug,4,10,Acme"], name=name)).first()
        assert row["product_name"] == "Mug" and row["snapshot_date"] is None


def test_only_json_objects_are_reviews(spark):
    # Made-up lines, all but the first three broken on purpose.
    texts = ['{"Rating":5}', '\t{"Rating":5} ', "{}", '{"Rating":5} trailing', '{"Rating":5}{"Rating":4}', '{"Rating":5},{"Rating":4}',
             "{'Rating':5}", '{"Rating":5}]', '{"Rating":5},', "null", "", '[{"Rating":5}]']
    raw = spark.createDataFrame([("f", n, text) for n, text in enumerate(texts)], "file_name string, line_no int, feedback_json string")
    assert {r["line_no"] for r in parse_feedback(raw).collect()} == {0, 1, 2}
    assert {r["reason"] for r in feedback_rejects(raw).collect()} == {"not_object"}


def test_product_codes_are_compared_as_written(spark):
    stock = spark.createDataFrame([("P007", "Spy"), ("P7", "Mug"), ("P7", "Pot")], "product_code string, product_name string")
    counts = spark.createDataFrame([(7, 1, 2, datetime.date(2025, 7, 7))], "product_id int, stock_level int, reorder_point int, snapshot_date date")
    products = spark.createDataFrame([(1, "Mug"), (2, "Spy")], "product_id long, product_name string")
    assert [r["product_id"] for r in build_fact_inventory_from_counts(counts, stock, products, with_ids=False).collect()] == [1]
