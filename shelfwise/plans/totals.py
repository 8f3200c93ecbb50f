"""Per-product totals shared by the reports.

Every report aggregates a fact by ``product_id`` *before* joining anything
to it.  The aggregate is partial on the map side, so a product holding a
large share of all rows costs one row per task in the shuffle, and the joins
that follow see one row per product instead of one per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import date_of_time_key


def sales_totals(fact_sales: DataFrame) -> DataFrame:
    """product_id, total_quantity_sold, total_revenue, number_of_orders.

    ``order_id`` is the key of the sales fact, so a plain count equals the
    distinct count of orders without a second shuffle.  A fact that is already
    summed has ``number_of_orders`` instead."""
    orders = F.sum("number_of_orders") if "number_of_orders" in fact_sales.columns else F.count("order_id")
    return fact_sales.groupBy("product_id").agg(
        F.sum("quantity_sold").alias("total_quantity_sold"),
        F.sum("sales_revenue").alias("total_revenue"),
        orders.alias("number_of_orders"),
    )


def review_totals(fact_feedback: DataFrame) -> DataFrame:
    """product_id, rating_sum, rated_reviews, number_of_reviews (NULL
    ratings counted)."""
    return fact_feedback.groupBy("product_id").agg(
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated_reviews"),
        F.count(F.lit(1)).alias("number_of_reviews"),
    )


def with_calendar(fact: DataFrame) -> DataFrame:
    """Adds year, month and quarter of the row's time key.  The calendar
    parts are computed from the key itself, which equals a join to
    ``dim_time`` on it, without a join."""
    d = date_of_time_key(F.col("time_id"))
    return fact.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn("quarter", F.quarter(d))
