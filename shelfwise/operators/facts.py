"""Fact loads: sales, reviews and stock snapshots.

Facts resolve products by exact name against the product dimension.  The
join is a plain equi-join: Spark broadcasts the dimension only when its
measured size is under the broadcast threshold, and otherwise runs a
sort-merge join whose skewed partitions adaptive execution splits, so a
product holding a large share of the rows does not stall one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import time_key
from shelfwise.operators.keys import assign_surrogate_keys


def _product_ids(dim_product: DataFrame) -> DataFrame:
    return dim_product.where(F.col("product_name").isNotNull()).select("product_name", "product_id")


def build_fact_sales(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per staged order with a known product and a date; a NULL
    customer is kept.  Rows with a NULL name or date are dropped."""
    return (
        sales.where(F.col("product_name").isNotNull() & F.col("order_date").isNotNull())
        .join(_product_ids(dim_product), "product_name")
        .select(
            "order_id",
            "customer_id",
            "product_id",
            time_key(F.col("order_date")).alias("time_id"),
            "quantity_sold",
            "sales_revenue",
        )
    )


def build_fact_feedback(feedback: DataFrame, dim_product: DataFrame, with_ids: bool = True) -> DataFrame:
    """Reviews of known products that have a date.  Equal reviews stay
    separate rows; NULL and out-of-range ratings are kept.  ``feedback_id``
    numbers rows by customer, product, time, rating and text, NULLs last.
    Reports do not read the id, so they pass ``with_ids=False`` to skip the
    numbering job."""
    rows = (
        feedback.where(F.col("feedback_date").isNotNull() & F.col("product_name").isNotNull())
        .join(_product_ids(dim_product), "product_name")
        .select(
            "customer_id",
            "product_id",
            time_key(F.col("feedback_date")).alias("time_id"),
            "rating",
            "review_text",
        )
    )
    if not with_ids:
        return rows
    order = ["customer_id", "product_id", "time_id", "rating", "review_text"]
    return assign_surrogate_keys(rows, "feedback_id", order).select("feedback_id", *order)


def _inventory_rows(stock: DataFrame, dim_product: DataFrame, with_ids: bool) -> DataFrame:
    rows = (
        stock.where(F.col("snapshot_date").isNotNull())
        .join(_product_ids(dim_product), "product_name")
        .select(
            "product_id",
            time_key(F.col("snapshot_date")).alias("time_id"),
            "stock_level",
            "reorder_point",
        )
    )
    if not with_ids:
        return rows
    order = ["product_id", "time_id", "stock_level", "reorder_point"]
    return assign_surrogate_keys(rows, "inventory_id", order).select("inventory_id", *order)


def build_fact_inventory(stock_list: DataFrame, dim_product: DataFrame, with_ids: bool = True) -> DataFrame:
    """Stock snapshot rows of the dated stock lists whose product name is a
    sold product; repeated lines stay separate rows, NULL and negative stock
    are kept.  ``inventory_id`` numbers rows by product, time, stock and
    reorder point, NULLs last."""
    return _inventory_rows(stock_list, dim_product, with_ids)


def product_codes(stock_list: DataFrame) -> DataFrame:
    """The name behind each product code of the stock lists.  A code listed
    with several names resolves to the smallest name."""
    return (
        stock_list.where(F.col("product_code").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_code")
        .agg(F.min("product_name").alias("product_name"))
    )


def build_fact_inventory_from_counts(counts: DataFrame, stock_list: DataFrame, dim_product: DataFrame,
                                     with_ids: bool = True) -> DataFrame:
    """Stock snapshot rows of the weekly integer-id counts.  An id n names the
    stock-list product coded 'P' followed by n, which must be a sold
    product."""
    resolved = counts.withColumn("product_code", F.concat(F.lit("P"), "product_id")).join(product_codes(stock_list), "product_code").select(
        "product_name", "stock_level", "reorder_point", "snapshot_date"
    )
    return _inventory_rows(resolved, dim_product, with_ids)
