"""Ready-made jobs over a folder of input tables.

Each job takes a session and a folder holding the raw tables as
``<name>.parquet`` (``sales_transactions``, ``feedback_raw``,
``stock_list_lines``, ``inventory_lines``, ``sales_export_lines``), stages
them, builds what it needs and returns a lazy DataFrame.  Jobs that store
tables write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import dimensions, quality
from shelfwise.operators.names import conform_product_names as conform_names
from shelfwise.operators.purchases import verified_reviews as link_purchases
from shelfwise.operators.sentiment import review_sentiment as judge_reviews
from shelfwise.plans import cross_selling, customer_reports, demand_forecast, feedback_reports, inventory_reports, sales_reports, supplier_reports
from shelfwise.plans.etl import load_with_quarantine as load_good_rows
from shelfwise.plans.etl import run_etl as run_etl_plan
from shelfwise.plans.report_store import refresh_reports
from shelfwise.plans.warehouse import ReportWarehouse, Staging, build_warehouse, open_warehouse
from shelfwise.schemas import SALES_COLUMNS
from shelfwise.session import read_table, scratch_path
from shelfwise.sources import csv_lines, feedback, landing, sales
from shelfwise.sources.channels import all_channel_sales as join_channels
from shelfwise.sources.warehouse_store import write_warehouse as store_warehouse


def stage(spark: SparkSession, tables_dir: str, sales_from_exports: bool = False) -> Staging:
    """Staging rows of the raw tables: current sales (or the accepted export
    lines), parsed reviews, dated stock lists and weekly counts."""
    if sales_from_exports:
        sales_rows = csv_lines.read_sales_export_csv(read_table(spark, tables_dir, "sales_export_lines")).select(
            "order_id", "customer_id", "product_name", "quantity_sold", "sales_revenue", "order_date"
        )
    else:
        sales_rows = sales.current_sales(read_table(spark, tables_dir, "sales_transactions"))
    return Staging(
        sales=sales_rows,
        feedback=feedback.parse_feedback(feedback.read_feedback_raw(read_table(spark, tables_dir, "feedback_raw"))),
        stock_list=csv_lines.read_stock_list_csv(read_table(spark, tables_dir, "stock_list_lines")),
        inventory_counts=csv_lines.read_inventory_csv(read_table(spark, tables_dir, "inventory_lines")),
    )


def warehouse(spark: SparkSession, tables_dir: str) -> ReportWarehouse:
    """What the reports read, without ids and without a stored copy."""
    return ReportWarehouse(stage(spark, tables_dir))


# Sources

def extract_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.extract_sales(read_table(spark, tables_dir, "sales_transactions"))


def current_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.current_sales(read_table(spark, tables_dir, "sales_transactions"))


def all_channel_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_channels(current_sales(spark, tables_dir), read_sales_export_csv(spark, tables_dir))


def read_sales_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.read_sales_export_csv(read_table(spark, tables_dir, "sales_export_lines"))


def read_feedback_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback.read_feedback_raw(read_table(spark, tables_dir, "feedback_raw"))


def parse_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback.parse_feedback(read_feedback_raw(spark, tables_dir))


def feedback_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback.feedback_rejects(read_feedback_raw(spark, tables_dir))


def read_stock_list_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.read_stock_list_csv(read_table(spark, tables_dir, "stock_list_lines"))


def read_inventory_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.read_inventory_csv(read_table(spark, tables_dir, "inventory_lines"))


def csv_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.csv_line_rejects(
        read_table(spark, tables_dir, "sales_export_lines"),
        read_table(spark, tables_dir, "stock_list_lines"),
        read_table(spark, tables_dir, "inventory_lines"),
    )


# Dimensions and facts

def build_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_warehouse(stage(spark, tables_dir)).dim_product


def build_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.build_dim_customer(current_sales(spark, tables_dir))


def build_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = stage(spark, tables_dir)
    return dimensions.build_dim_time(st.sales, st.feedback, st.stock_list)


def build_dim_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.build_dim_supplier(read_stock_list_csv(spark, tables_dir))


def supplier_product_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    stock = read_stock_list_csv(spark, tables_dir)
    return dimensions.supplier_product_map(stock, dimensions.build_dim_supplier(stock))


def build_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_warehouse(stage(spark, tables_dir)).fact_sales


def build_fact_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_warehouse(stage(spark, tables_dir), with_ids=True).fact_feedback


def build_fact_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_warehouse(stage(spark, tables_dir), with_ids=True).fact_inventory


def build_fact_inventory_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_warehouse(stage(spark, tables_dir), with_ids=True, inventory_from_counts=True).fact_inventory


def conform_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = stage(spark, tables_dir)
    return conform_names(st.sales, st.feedback, st.stock_list)


# Checks

def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return build_warehouse(stage(spark, tables_dir), with_ids=True).tables()


def _stored_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The seven tables, stored once, so that a check that reads a table for
    several links doesn't build it again."""
    path = scratch_path(spark, "warehouse")
    store_warehouse(_tables(spark, tables_dir), path)
    return open_warehouse(spark, path).tables()


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_keys(_stored_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_stored_tables(spark, tables_dir))


def check_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_column_types(_stored_tables(spark, tables_dir))


def dropped_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    st = stage(spark, tables_dir)
    wh = build_warehouse(st, with_ids=False)
    return quality.dropped_rows_report(
        read_table(spark, tables_dir, "sales_transactions"), st.sales, st.feedback, st.stock_list, wh.dim_product
    )


# Storage and full rebuilds

def write_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_warehouse(_tables(spark, tables_dir), scratch_path(spark, "warehouse"))


def _judged_once(spark: SparkSession, tables_dir: str) -> tuple[Staging, dict[str, DataFrame], DataFrame]:
    """Staging, the rejected lines of every feed, and the sales of the web-order
    exports.  Each line is judged once."""
    lines = {name: read_table(spark, tables_dir, f"{name}_lines") for name in ("sales_export", "stock_list", "inventory")}
    judged = {name: landing.FEEDS[name].judge(rows) for name, rows in lines.items()}
    judged["feedback"] = feedback.judge_feedback(read_feedback_raw(spark, tables_dir))
    path = scratch_path(spark, "staged")
    split = {name: landing.split_once(rows, landing.FEEDS[name].columns, f"{path}/{name}") for name, rows in judged.items()}
    staging = Staging(current_sales(spark, tables_dir), *[split[name][0] for name in ("feedback", "stock_list", "inventory")])
    return staging, {f"{name}_rejects": rejects for name, (_, rejects) in split.items()}, split["sales_export"][0].select(*SALES_COLUMNS)


def _rebuild(spark: SparkSession, tables_dir: str, sales_from_exports: bool) -> DataFrame:
    staging, rejects, exported = _judged_once(spark, tables_dir)
    if sales_from_exports:
        staging.sales = exported
    return run_etl_plan(staging, scratch_path(spark, "warehouse"), quarantine=rejects, quarantine_path=scratch_path(spark, "quarantine"))


def run_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rebuild(spark, tables_dir, sales_from_exports=False)


def run_etl_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rebuild(spark, tables_dir, sales_from_exports=True)


def load_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_good_rows(_judged_once(spark, tables_dir)[0], scratch_path(spark, "warehouse"))


def refresh_reports_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores a warehouse, then every report from that alone."""
    path = scratch_path(spark, "warehouse")
    store_warehouse(_tables(spark, tables_dir), path)
    return refresh_reports(spark, path, scratch_path(spark, "reports"))


# Sales reports

def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.top_products_by_quantity(warehouse(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.top_products_by_revenue(warehouse(spark, tables_dir))


def top_products_with_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.top_products_with_ratings(warehouse(spark, tables_dir))


def top_products_with_ratings_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.top_products_with_ratings(warehouse(spark, tables_dir), fan_out=False)


def top_products_with_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.top_products_with_stock(warehouse(spark, tables_dir))


def top_products_with_stock_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.top_products_with_stock(warehouse(spark, tables_dir), fan_out=False)


def top_products_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.top_products_monthly_trend(warehouse(spark, tables_dir))


def monthly_sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.monthly_sales_by_product(warehouse(spark, tables_dir))


def product_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.product_sales_share(warehouse(spark, tables_dir))


def customer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_reports.customer_repeat_rate(warehouse(spark, tables_dir))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_reports.customer_value_scores(warehouse(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_selling.bought_together(warehouse(spark, tables_dir))


def forecast_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_forecast.forecast_product_demand(read_table(spark, tables_dir, "sales_transactions"))


# Stock reports

def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.latest_snapshot(build_fact_inventory(spark, tables_dir))


def stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.stock_status(warehouse(spark, tables_dir))


def reorder_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.reorder_list(warehouse(spark, tables_dir))


def stock_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.stock_turnover(warehouse(spark, tables_dir))


def stock_turnover_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.stock_turnover(warehouse(spark, tables_dir), fan_out=False)


def stock_with_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.stock_with_ratings(warehouse(spark, tables_dir))


def stock_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.stock_trend(warehouse(spark, tables_dir))


def sales_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.sales_velocity(warehouse(spark, tables_dir))


def sales_velocity_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.sales_velocity(warehouse(spark, tables_dir), months="calendar")


def seasonal_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.seasonal_sales(warehouse(spark, tables_dir))


def critical_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.critical_inventory(warehouse(spark, tables_dir))


def critical_inventory_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.critical_inventory(warehouse(spark, tables_dir), fan_out=False)


def critical_inventory_high_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_reports.critical_inventory(warehouse(spark, tables_dir), min_sold=750)


# Supplier reports

def supplier_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_reports.supplier_sales_summary(warehouse(spark, tables_dir))


def product_supplier_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supplier_reports.product_supplier_history(read_stock_list_csv(spark, tables_dir))


# Feedback reports

def verified_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_purchases(parse_feedback(spark, tables_dir), current_sales(spark, tables_dir))


def review_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge_reviews(parse_feedback(spark, tables_dir), scratch_path(spark, "sentiment"))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback_reports.rating_distribution(warehouse(spark, tables_dir))


def rating_distribution_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feedback_reports.rating_distribution(warehouse(spark, tables_dir), by=("year", "month"))
