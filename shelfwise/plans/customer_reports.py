"""Customer reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import date_of_time_key
from shelfwise.plans.warehouse import Warehouse

MEASURES = {"recency_score": "last_order_date", "frequency_score": "number_of_orders", "revenue_score": "total_revenue"}


def customer_value_scores(wh: Warehouse) -> DataFrame:
    """How recently, how often and for how much each customer bought, each
    rated from 1 (lowest) to 5, to choose whom to win back or reward.

    A score is 1 plus the whole part of five times the share of customers with
    a smaller value, so equal values get equal scores; a NULL revenue is the
    smallest.  Smaller values are counted over the distinct values of a
    measure, in two steps: within ranges of values that tasks share out, and
    over the sums of these ranges.  So no task ranks all customers.
    """
    customers = wh.fact_sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        date_of_time_key(F.max("time_id")).alias("last_order_date"), F.count(F.lit(1)).alias("number_of_orders"),
        F.sum("sales_revenue").cast("decimal(38,2)").alias("total_revenue"),
    )
    n = customers.select(F.count(F.lit(1))).scalar()
    scored = customers
    for score, measure in MEASURES.items():
        smaller = _smaller_values(customers, measure)
        scored = scored.join(smaller, scored[measure].eqNullSafe(smaller["value"]), "left").withColumn(
            score, (1 + F.floor(5 * F.col("smaller") / n)).cast("int")).drop("value", "smaller")
    return scored.select("customer_id", *MEASURES.values(), *MEASURES)


def _span(value: Column, measure: str) -> Column:
    """The range that a value belongs to: a day, a count's or revenue's
    leading part; greater ranges hold greater values."""
    if measure == "last_order_date":
        return F.unix_date(value).cast("long")
    return F.floor(value / 100).cast("long")


def _smaller_values(customers: DataFrame, measure: str) -> DataFrame:
    """``value`` and the number of customers with a ``smaller`` one."""
    values = customers.groupBy(F.col(measure).alias("value")).agg(F.count(F.lit(1)).alias("n")).withColumn("span", _span(F.col("value"), measure))
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = values.groupBy("span").agg(F.sum("n").alias("n"))
    before = spans.select(F.col("span").alias("own"), earlier(Window.orderBy(F.asc_nulls_first("span"))).alias("before"))
    inside = values.select("value", "span", earlier(Window.partitionBy("span").orderBy(F.asc_nulls_first("value"))).alias("inside"))
    return inside.join(before, F.col("span").eqNullSafe(F.col("own"))).select("value", (F.col("before") + F.col("inside")).alias("smaller"))


# Reference SQL (DuckDB) over current sales.
CUSTOMER_VALUE_SCORES_SQL = """
with customers as (
    select customer_id, max(order_date) as last_order_date, count(*) as number_of_orders, sum(sales_revenue) as total_revenue
    from current_sales where customer_id is not null and product_name is not null and order_date is not null group by customer_id),
ranked as (
    select *, count(*) over () as n, rank() over (order by last_order_date) - 1 as r,
           rank() over (order by number_of_orders) - 1 as f, rank() over (order by total_revenue nulls first) - 1 as v
    from customers)
select customer_id, last_order_date, number_of_orders, total_revenue,
       (1 + 5 * r // n)::int as recency_score, (1 + 5 * f // n)::int as frequency_score, (1 + 5 * v // n)::int as revenue_score
from ranked
"""
