"""Supplier reports: what each supplier's products sold, and who delivered
which product from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.totals import with_calendar
from shelfwise.plans.warehouse import Warehouse

_GROUPS = ["supplier_name", "year", "quarter"]


def supplier_sales_summary(wh: Warehouse) -> DataFrame:
    """Products, units, revenue and orders per supplier, year and quarter,
    with subtotals, for supplier negotiations.

    ``level`` is 3 for a quarter, 2 for a year, 1 for a supplier and 0 for all
    sales; it tells a subtotal, whose finer columns are NULL, from the group
    of products without a supplier.  The fact is summed by product and quarter
    before suppliers join it, so the distinct product counts of all levels
    work on few rows.
    """
    quarterly = with_calendar(wh.fact_sales).groupBy("product_id", "year", "quarter").agg(
        F.sum("quantity_sold").alias("quantity"), F.sum("sales_revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"),
    )
    return (
        quarterly.join(wh.product_suppliers(), "product_id", "left")
        .rollup(*_GROUPS)
        .agg(
            (F.lit(len(_GROUPS)) - F.bit_count(F.grouping_id())).alias("level"),
            F.count_distinct("product_id").alias("products_sold"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
            F.sum("orders").alias("number_of_orders"),
        )
        .select("level", *_GROUPS, "products_sold", "total_quantity", "total_revenue", "number_of_orders")
        .orderBy("level", *[F.col(c).asc_nulls_last() for c in _GROUPS])
    )


def product_supplier_history(stock_list: DataFrame) -> DataFrame:
    """The periods in which one supplier delivered a product.

    On each listed date a product has the supplier of most of its rows, the
    smallest name on a tie; names count without spaces at their ends.  A
    period lasts until another supplier takes over, so ``valid_to`` is the
    next period's ``valid_from``, NULL for the last.  Dates without the
    product or without a supplier end nothing.  Rows are counted per date
    before the windows, which therefore see one row per product and date.
    """
    supplier = F.trim("supplier_name")
    per_date = (
        stock_list.where((supplier != "") & F.col("product_name").isNotNull() & F.col("snapshot_date").isNotNull())
        .groupBy("product_name", "snapshot_date", supplier.alias("supplier_name")).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("product_name", "snapshot_date").agg(F.min(F.struct(-F.col("n"), "supplier_name"))["supplier_name"].alias("supplier_name"))
    )
    by_date = Window.partitionBy("product_name").orderBy("snapshot_date")
    changed = ~F.lag("supplier_name").over(by_date).eqNullSafe(F.col("supplier_name"))
    periods = (
        per_date.withColumn("changed", changed)
        .withColumn("period", F.count_if("changed").over(by_date))
        .groupBy("product_name", "period", "supplier_name")
        .agg(F.min("snapshot_date").alias("valid_from"), F.count(F.lit(1)).alias("snapshot_count"))
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("product_name").orderBy("valid_from"))
    return periods.select("product_name", "supplier_name", "valid_from", valid_to.alias("valid_to"), "snapshot_count")


# Reference SQL (DuckDB) over the stock lists as read.
PRODUCT_SUPPLIER_HISTORY_SQL = """
with per_date as (
    select product_name, snapshot_date, trim(supplier_name, ' ') as supplier_name
    from stock_list where product_name is not null and snapshot_date is not null and trim(supplier_name, ' ') <> ''
    group by product_name, snapshot_date, trim(supplier_name, ' ')
    qualify row_number() over (partition by product_name, snapshot_date order by count(*) desc, trim(supplier_name, ' ')) = 1),
runs as (
    select *, row_number() over (partition by product_name order by snapshot_date)
            - row_number() over (partition by product_name, supplier_name order by snapshot_date) as run
    from per_date)
select product_name, supplier_name, min(snapshot_date) as valid_from,
       lead(min(snapshot_date)) over (partition by product_name order by min(snapshot_date)) as valid_to, count(*) as snapshot_count
from runs group by product_name, supplier_name, run
"""

# Reference SQL (DuckDB) over current sales and the stock lists as read.
SUPPLIER_SALES_SUMMARY_SQL = """
with suppliers as (select product_name, min(supplier_name) as supplier_name from stock_list group by product_name),
sold as (
    select s.*, supplier_name, year(order_date)::int as year, quarter(order_date)::int as quarter
    from current_sales s left join suppliers using (product_name)
    where product_name is not null and order_date is not null)
select (3 - bit_count(grouping(supplier_name, year, quarter)))::int as level, supplier_name, year, quarter,
       count(distinct product_name) as products_sold, sum(quantity_sold)::bigint as total_quantity,
       sum(sales_revenue) as total_revenue, count(*) as number_of_orders
from sold group by rollup (supplier_name, year, quarter)
"""
