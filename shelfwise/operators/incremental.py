"""Incremental sales load: merge newly written order versions into a stored
sales fact so that it equals a full rebuild from all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.facts import build_fact_sales
from shelfwise.operators.keys import assign_surrogate_keys
from shelfwise.sources.sales import current_sales


def extend_dim_product(dim_product: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the product names of ``sales`` that the dimension lacks, numbered
    after the current greatest id in name order."""
    known = dim_product.select("product_name")
    new_names = (
        sales.where(F.col("product_name").isNotNull())
        .select("product_name").distinct()
        .join(known, "product_name", "left_anti")
    )
    top = F.coalesce(dim_product.select(F.max("product_id")).scalar(), F.lit(0))
    added = assign_surrogate_keys(new_names, "_new_id", ["product_name"]).select(
        (F.col("_new_id") + top).alias("product_id"), "product_name", F.lit(None).cast("long").alias("supplier_id")
    )
    return dim_product.select("product_id", "product_name", "supplier_id").unionByName(added)


def merge_sales_increment(fact_sales: DataFrame, dim_product: DataFrame,
                          increment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the order versions in ``increment`` (rows of the order table
    written after the stored fact was built) into ``fact_sales`` by
    ``order_id``.

    The increment's current version of an order replaces the stored row; a
    version whose product or date is NULL removes the order; new orders are
    added; new product names extend the dimension.  Returns the merged fact
    and the extended dimension.  Applying the same increment again changes
    nothing.  Only the orders touched by the increment are shuffled against
    the stored fact (one anti join on ``order_id``).
    """
    latest = current_sales(increment)
    dim = extend_dim_product(dim_product, latest)
    changed = build_fact_sales(latest, dim)
    kept = fact_sales.join(latest.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(changed.select(*fact_sales.columns)), dim
