"""Dimension loads: product, customer, time and supplier.

Names are compared exactly: case, white space and Unicode form all matter,
so variant spellings are separate members.  Ids number the members in
ascending UTF-8 byte order of name, which is Spark's string order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import time_key
from shelfwise.operators.keys import assign_surrogate_keys


def build_dim_supplier(stock_list: DataFrame) -> DataFrame:
    """One row per distinct non-NULL supplier name of the stock lists; the
    lists carry no address, so ``supplier_address`` is NULL."""
    names = stock_list.where(F.col("supplier_name").isNotNull()).select("supplier_name").distinct()
    keyed = assign_surrogate_keys(names, "supplier_id", ["supplier_name"])
    return keyed.select("supplier_id", "supplier_name", F.lit(None).cast("string").alias("supplier_address"))


def supplier_product_map(stock_list: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Each stocked product name with the lowest supplier id listed beside it,
    over all snapshot dates."""
    pairs = (
        stock_list.where(F.col("product_name").isNotNull() & F.col("supplier_name").isNotNull())
        .select("product_name", "supplier_name")
        .distinct()
    )
    return (
        pairs.join(dim_supplier.select("supplier_name", "supplier_id"), "supplier_name")
        .groupBy("product_name")
        .agg(F.min("supplier_id").alias("supplier_id"))
    )


def build_dim_product(sales: DataFrame, product_suppliers: DataFrame | None = None) -> DataFrame:
    """One row per distinct product name in sales, a NULL name included,
    numbered by name with NULL last.  ``supplier_id`` comes from
    ``product_suppliers`` (see :func:`supplier_product_map`) or is NULL."""
    names = sales.select("product_name").distinct()
    keyed = assign_surrogate_keys(names, "product_id", ["product_name"])
    if product_suppliers is None:
        return keyed.select("product_id", "product_name", F.lit(None).cast("long").alias("supplier_id"))
    return keyed.join(product_suppliers, "product_name", "left").select("product_id", "product_name", "supplier_id")


def build_dim_customer(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids of sales, with a generated name and
    address."""
    ids = sales.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return ids.select(
        "customer_id",
        F.concat(F.lit("Customer "), "customer_id").alias("customer_name"),
        F.concat(F.lit("Address for "), "customer_id").alias("customer_address"),
    )


def calendar_of(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar rows (time key, day, month, year, quarter) of distinct
    non-NULL dates."""
    d = F.col(date_col)
    return (
        dates.where(d.isNotNull())
        .select(d.alias("_d"))
        .distinct()
        .select(
            time_key(F.col("_d")).alias("time_id"),
            F.dayofmonth("_d").alias("day"),
            F.month("_d").alias("month"),
            F.year("_d").alias("year"),
            F.quarter("_d").alias("quarter"),
        )
    )


def build_dim_time(sales: DataFrame, feedback: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per distinct date staged for sales, reviews or stock; days
    without activity are absent.  Each input is reduced to its distinct dates
    before the union, so only a few thousand rows are shuffled."""
    dates = (
        sales.select(F.col("order_date").alias("date")).distinct()
        .unionByName(feedback.select(F.col("feedback_date").alias("date")).distinct())
        .unionByName(stock.select(F.col("snapshot_date").alias("date")).distinct())
    )
    return calendar_of(dates)


# Reference SQL (DuckDB) over the current sales of the order table.
def _with_current_sales(body: str) -> str:
    from shelfwise.sources.sales import CURRENT_SALES_SQL

    return f"with current_sales as ({CURRENT_SALES_SQL})\n{body}"


DIM_CUSTOMER_SQL = _with_current_sales("""
select distinct customer_id, 'Customer ' || customer_id as customer_name,
       'Address for ' || customer_id as customer_address
from current_sales
where customer_id is not null
""")
