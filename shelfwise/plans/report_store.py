"""The nightly report run over a stored warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import date_of_time_key, time_key
from shelfwise.plans.feedback_reports import rating_distribution
from shelfwise.plans.inventory_reports import (
    critical_inventory,
    reorder_list,
    sales_velocity,
    seasonal_sales,
    stock_status,
    stock_trend,
    stock_turnover,
    stock_with_ratings,
)
from shelfwise.plans.sales_reports import (
    top_products_by_quantity,
    top_products_by_revenue,
    top_products_monthly_trend,
    top_products_with_ratings,
    top_products_with_stock,
)
from shelfwise.plans.warehouse import open_warehouse
from shelfwise.session import scratch_path, stored
from shelfwise.sources.versions import latest_version, new_version, remove_folder
from shelfwise.sources.warehouse_store import row_counts

REPORTS = {report.__name__: report for report in (
    top_products_by_quantity, top_products_by_revenue, top_products_with_ratings, top_products_with_stock,
    top_products_monthly_trend, stock_status, reorder_list, stock_turnover, stock_with_ratings, stock_trend,
    sales_velocity, seasonal_sales, critical_inventory, rating_distribution,
)}


def sales_by_month(fact_sales: DataFrame) -> DataFrame:
    """The sales fact with one row per product and month, dated on the first.

    ``number_of_orders`` takes the place of the order ids."""
    month = F.trunc(date_of_time_key(F.col("time_id")), "month")
    return fact_sales.groupBy("product_id", time_key(month).alias("time_id")).agg(
        F.sum("quantity_sold").alias("quantity_sold"), F.sum("sales_revenue").alias("sales_revenue"),
        F.count("order_id").alias("number_of_orders"),
    )


def refresh_reports(spark: SparkSession, warehouse_path: str, reports_path: str) -> DataFrame:
    """Store every report of the warehouse at ``warehouse_path`` as a table
    below ``reports_path``, and return ``report_name, row_count`` as read back.

    The new reports replace the earlier ones all at once.  No report looks at
    sales in more detail than by month, so the sales fact is read once, summed
    by product and month, and the reports share these sums.
    """
    wh, scratch = open_warehouse(spark, warehouse_path), scratch_path(spark, "monthly-sales")
    try:
        monthly = replace(wh, fact_sales=stored(sales_by_month(wh.fact_sales), scratch))
        with new_version(spark, reports_path, overwrite=True) as version:
            for name, report in REPORTS.items():
                # Sums of sums are wider; the report keeps its own types.
                types = [F.col(field.name).cast(field.dataType) for field in report(wh).schema]
                report(monthly).select(*types).write.parquet(f"{version}/{name}")
    finally:
        remove_folder(spark, scratch)
    return row_counts({name: spark.read.parquet(f"{version}/{name}") for name in REPORTS}).withColumnRenamed("table_name", "report_name")


def read_report(spark: SparkSession, reports_path: str, name: str) -> DataFrame:
    """A report as last stored."""
    return spark.read.parquet(f"{latest_version(spark, reports_path)}/{name}")
