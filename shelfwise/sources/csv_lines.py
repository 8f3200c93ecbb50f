"""CSV feeds delivered as text lines: the web-order exports, the monthly
stock lists and the weekly stock counts.

Each reader splits lines with built-in expressions, so files of any size are
parsed in parallel by line.  A line that breaks a rule yields no row; the
``*_rejects`` functions list such lines with a reason, and together with the
accepted rows and the skipped header and empty lines they account for every
input line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import (
    csv_fields,
    csv_line_is_well_formed,
    integer_field,
    iso_date_field,
    revenue_field,
    unquote_csv_field,
)

_REJECT_COLUMNS = ["source", "file_name", "line_no", "line", "reason"]
SALES_EXPORT_COLUMNS = ["file_name", "line_no", "order_id", "customer_id", "product_name", "quantity_sold", "sales_revenue", "order_date"]
STOCK_LIST_COLUMNS = ["file_name", "line_no", "product_code", "product_name", "stock_level", "reorder_point", "supplier_name", "snapshot_date"]
INVENTORY_COLUMNS = ["file_name", "line_no", "product_id", "stock_level", "reorder_point", "snapshot_date"]


def _split(lines: DataFrame, width: int) -> DataFrame:
    """Drop header and empty lines; split the rest and judge the field count."""
    body = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    fields = csv_fields(F.col("line"))
    shaped = csv_line_is_well_formed(F.col("line")) & (F.size(fields) == width)
    return body.withColumn("_fields", F.when(shaped, fields)).withColumn("_shaped", shaped)


def _field(i: int) -> Column:
    return unquote_csv_field(F.col("_fields")[i])


def _judge(df: DataFrame, parsed: dict[str, Column], checks: list[Column]) -> DataFrame:
    """One row per line with its parsed values and ``reason`` (NULL when
    accepted).

    The parsed line is built as one struct and unpacked with ``inline``.
    A filter on ``reason`` then stays above the Generate, so the field
    split is evaluated once per line; filtering a plain projection would let
    Catalyst inline the split into every field reference of the predicate.
    """
    ok = F.lit(True)
    for check in checks:
        ok = ok & check
    reason = F.when(~F.col("_shaped"), F.lit("field_count")).when(~ok, F.lit("value"))
    record = F.struct(
        F.col("file_name"), F.col("line_no"), F.col("line"),
        *[expr.alias(name) for name, expr in parsed.items()],
        reason.alias("reason"),
    )
    return df.select(F.inline(F.array(record)))


def judge_sales_export(lines: DataFrame) -> DataFrame:
    df = _split(lines, 6)
    quantity, quantity_ok = integer_field(_field(3))
    revenue, revenue_ok = revenue_field(_field(4))
    order_date, date_ok = iso_date_field(_field(5))
    parsed = {
        "order_id": _field(0),
        "customer_id": _field(2),
        "product_name": _field(1),
        "quantity_sold": quantity,
        "sales_revenue": revenue,
        "order_date": order_date,
    }
    return _judge(df, parsed, [quantity_ok, revenue_ok, date_ok])


def read_sales_export_csv(lines: DataFrame) -> DataFrame:
    """Typed sales rows from web-order export lines
    (Order ID, Product Name, Customer ID, Quantity Sold, Sales Revenue,
    Order Date).  Repeated lines each give a row."""
    return (
        judge_sales_export(lines)
        .where(F.col("reason").isNull())
        .select(*SALES_EXPORT_COLUMNS)
    )


def judge_stock_list(lines: DataFrame) -> DataFrame:
    df = _split(lines, 5)
    stock, stock_ok = integer_field(_field(2))
    reorder, reorder_ok = integer_field(_field(3))
    snapshot = F.regexp_extract(F.col("file_name"), r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", 1).try_cast("date")
    parsed = {
        "product_code": _field(0),
        "product_name": _field(1),
        "stock_level": stock,
        "reorder_point": reorder,
        "supplier_name": _field(4),
        "snapshot_date": F.when(F.col("_shaped"), snapshot),
    }
    return _judge(df, parsed, [stock_ok, reorder_ok])


def read_stock_list_csv(lines: DataFrame) -> DataFrame:
    """Typed rows of the monthly stock lists (Product ID, Product Name,
    Stock Level, Reorder Point, Supplier Detail), stamped with the snapshot
    date in the file name, or NULL if it has none that exists.  Texts are kept
    exactly; negative stock is kept."""
    return (
        judge_stock_list(lines)
        .where(F.col("reason").isNull())
        .select(*STOCK_LIST_COLUMNS)
    )


def judge_inventory(lines: DataFrame) -> DataFrame:
    df = _split(lines, 4)
    product, product_ok = integer_field(_field(0))
    stock, stock_ok = integer_field(_field(1))
    reorder, reorder_ok = integer_field(_field(2))
    snapshot, date_ok = iso_date_field(_field(3))
    parsed = {
        "product_id": product,
        "stock_level": stock,
        "reorder_point": reorder,
        "snapshot_date": snapshot,
    }
    return _judge(df, parsed, [product_ok, stock_ok, reorder_ok, date_ok])


def read_inventory_csv(lines: DataFrame) -> DataFrame:
    """Typed rows of the weekly stock counts
    (product_id, stock_level, reorder_point, snapshot_date)."""
    return (
        judge_inventory(lines)
        .where(F.col("reason").isNull())
        .select(*INVENTORY_COLUMNS)
    )


def _rejects(parsed: DataFrame, source: str) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "file_name", "line_no", "line", "reason"
    )


def sales_export_rejects(lines: DataFrame) -> DataFrame:
    return _rejects(judge_sales_export(lines), "sales_export")


def stock_list_rejects(lines: DataFrame) -> DataFrame:
    return _rejects(judge_stock_list(lines), "stock_list")


def inventory_rejects(lines: DataFrame) -> DataFrame:
    return _rejects(judge_inventory(lines), "inventory")


def csv_line_rejects(sales_export_lines: DataFrame, stock_list_lines: DataFrame,
                     inventory_lines: DataFrame) -> DataFrame:
    """Every line the three CSV readers reject, with source and reason:
    ``field_count`` for a wrong number of fields or an unclosed quote, else
    ``value`` for a field that fails its type."""
    return (
        sales_export_rejects(sales_export_lines)
        .unionByName(stock_list_rejects(stock_list_lines))
        .unionByName(inventory_rejects(inventory_lines))
        .select(*_REJECT_COLUMNS)
    )
