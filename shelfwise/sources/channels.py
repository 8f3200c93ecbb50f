"""One sales staging for the order table and the web-order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import SALES_COLUMNS


def all_channel_sales(current: DataFrame, exported: DataFrame) -> DataFrame:
    """Each order once, with the ``channel`` it came by: 'table', 'export' or
    'both'.

    The order table decides where it has the order; else the last accepted
    line does, by file name and line number.  ``conflict`` tells that an
    order's rows differ in customer, product, units, revenue or date.  Order
    ids are compared exactly; rows without one are left out.  The six sales
    columns can stand in for current sales in every load and report.

    Both sources are one aggregate over the order id, so nothing is joined and
    an order that is exported many times costs one row per task.
    """
    values = F.struct(*SALES_COLUMNS[1:])
    place = F.struct(F.lit(True).alias("in_table"), F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"))
    rows = current.select("order_id", values.alias("values"), place.alias("place")).unionByName(
        exported.select("order_id", values.alias("values"), F.struct(F.lit(False).alias("in_table"), "file_name", "line_no").alias("place"))
    )
    sources = F.min("place.in_table"), F.max("place.in_table")
    channel = F.when(sources[0], "table").when(sources[1], "both").otherwise("export")
    return (
        rows.where("order_id is not null").groupBy("order_id")
        .agg(F.max_by("values", "place").alias("last"), channel.alias("channel"), (F.min("values") != F.max("values")).alias("conflict"))
        .select("order_id", "last.*", "channel", "conflict")
    )


# Reference SQL (DuckDB) over current sales and the export lines as read.
ALL_CHANNEL_SALES_SQL = """
with exported as (
    select order_id, customer_id, product_name, quantity_sold, sales_revenue, order_date,
           row_number() over (partition by order_id order by file_name desc, line_no desc) as place
    from sales_export where order_id is not null),
every_row as (
    select order_id, customer_id, product_name, quantity_sold, sales_revenue, order_date from current_sales
    union select order_id, customer_id, product_name, quantity_sold, sales_revenue, order_date from exported),
versions as (select order_id, count(*) > 1 as conflict from every_row group by order_id)
select order_id, s.customer_id, s.product_name, s.quantity_sold, s.sales_revenue, s.order_date,
       case when e.order_id is null then 'table' else 'both' end as channel, conflict
from current_sales s left join (select * from exported where place = 1) e using (order_id) join versions using (order_id)
union all
select order_id, customer_id, product_name, quantity_sold, sales_revenue, order_date, 'export', conflict
from exported join versions using (order_id) where place = 1 and order_id not in (select order_id from current_sales)
"""
