"""Sales staging from the operational order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import SALES_COLUMNS, STAGING_SALES

_TIE_BREAK = ["updated_at", "quantity_sold", "sales_revenue", "customer_id", "product_name", "order_date"]


def extract_sales(source: DataFrame) -> DataFrame:
    """The six sales columns of an operational order table, every row kept
    and every value passed through unchanged."""
    return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SALES.fields])


def current_versions(source: DataFrame) -> DataFrame:
    """The current version of each order, with the time it was written.

    Orders are compared exactly (no trimming or case folding) and a NULL
    order id is left out.  The current version has the greatest
    ``updated_at``; ties go to the greatest quantity, revenue, customer,
    product and date, NULLs lowest.  One hash-partitioned aggregate on
    ``order_id`` does it: a max over a struct compares field by field with
    NULL lowest, so no window sort over the whole table is needed.
    """
    latest = F.max(F.struct(*[F.col(c) for c in _TIE_BREAK])).alias("v")
    return source.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(latest).select("order_id", "v.*")


def current_sales(source: DataFrame) -> DataFrame:
    """The current version of each order: the sales staging of every load."""
    return current_versions(source).select(*SALES_COLUMNS)


# Reference SQL (DuckDB, tables registered as views under their names).
EXTRACT_SALES_SQL = """
select order_id, customer_id, product_name, quantity_sold, sales_revenue, order_date
from sales_transactions
"""

CURRENT_SALES_SQL = """
select order_id, customer_id, product_name, quantity_sold, sales_revenue, order_date
from (
    select *, row_number() over (
        partition by order_id
        order by updated_at desc nulls last, quantity_sold desc nulls last, sales_revenue desc nulls last,
                 customer_id desc nulls last, product_name desc nulls last, order_date desc nulls last) as rn
    from sales_transactions
    where order_id is not null
)
where rn = 1
"""
