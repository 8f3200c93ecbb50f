"""Declared schemas of the staging and warehouse tables.

Every table has a fixed schema; nothing is inferred.  The limits below are the
declared widths of the text columns and the declared precision of revenue.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REVENUE = DecimalType(10, 2)

SALES_COLUMNS = ["order_id", "customer_id", "product_name", "quantity_sold", "sales_revenue", "order_date"]

STAGING_SALES = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("product_name", StringType()),
    ("quantity_sold", IntegerType()),
    ("sales_revenue", REVENUE),
    ("order_date", DateType()),
)

DIM_CUSTOMER = _schema(
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("customer_address", StringType()),
)
DIM_SUPPLIER = _schema(
    ("supplier_id", LongType()),
    ("supplier_name", StringType()),
    ("supplier_address", StringType()),
)
DIM_PRODUCT = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("supplier_id", LongType()),
)
DIM_TIME = _schema(
    ("time_id", LongType()),
    ("day", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("quarter", IntegerType()),
)
FACT_SALES = _schema(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", LongType()),
    ("time_id", LongType()),
    ("quantity_sold", IntegerType()),
    ("sales_revenue", REVENUE),
)
FACT_FEEDBACK = _schema(
    ("feedback_id", LongType()),
    ("customer_id", StringType()),
    ("product_id", LongType()),
    ("time_id", LongType()),
    ("rating", IntegerType()),
    ("review_text", StringType()),
)
FACT_INVENTORY = _schema(
    ("inventory_id", LongType()),
    ("product_id", LongType()),
    ("time_id", LongType()),
    ("stock_level", IntegerType()),
    ("reorder_point", IntegerType()),
)

# Warehouse tables in load order, with their schemas and primary keys.
WAREHOUSE_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_supplier": DIM_SUPPLIER,
    "dim_product": DIM_PRODUCT,
    "dim_time": DIM_TIME,
    "fact_sales": FACT_SALES,
    "fact_feedback": FACT_FEEDBACK,
    "fact_inventory": FACT_INVENTORY,
}
PRIMARY_KEYS = {
    "dim_customer": "customer_id",
    "dim_supplier": "supplier_id",
    "dim_product": "product_id",
    "dim_time": "time_id",
    "fact_sales": "order_id",
    "fact_feedback": "feedback_id",
    "fact_inventory": "inventory_id",
}
# (child table, column, parent table, parent key): the nine links of the star.
FOREIGN_KEYS = [
    ("dim_product", "supplier_id", "dim_supplier", "supplier_id"),
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "time_id", "dim_time", "time_id"),
    ("fact_feedback", "customer_id", "dim_customer", "customer_id"),
    ("fact_feedback", "product_id", "dim_product", "product_id"),
    ("fact_feedback", "time_id", "dim_time", "time_id"),
    ("fact_inventory", "product_id", "dim_product", "product_id"),
    ("fact_inventory", "time_id", "dim_time", "time_id"),
]
# Declared text widths: ids hold 50 characters, names 255.
LENGTH_LIMITS = {
    "customer_id": 50,
    "order_id": 50,
    "product_name": 255,
    "supplier_name": 255,
    "customer_name": 255,
}
# Columns that are 64-bit by design; every other integer column is 32-bit.
WIDE_INTEGER_COLUMNS = {"supplier_id", "product_id", "time_id", "feedback_id", "inventory_id"}

# Raw input tables, read with these schemas instead of inferring them.
RAW_SCHEMAS = {
    "sales_transactions": _schema(*[(f.name, f.dataType) for f in STAGING_SALES.fields], ("updated_at", TimestampType())),
    "sales_export_lines": _schema(("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType())),
    "feedback_raw": _schema(
        ("file_name", StringType()), ("line_no", IntegerType()),
        ("received_at", TimestampType()), ("feedback_json", StringType()),
    ),
    "stock_list_lines": _schema(("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType())),
    "inventory_lines": _schema(("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType())),
}
