"""Sales reports: best sellers, ratings, stock and monthly demand.

Top-n reports end in ``orderBy(...).limit(n)``, which Spark plans as a
bounded top-k per task (``TakeOrderedAndProject``) instead of a full sort.
Ties break on product name ascending (UTF-8 byte order); NULL totals rank
first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.expressions import exact_ratio
from shelfwise.plans.inventory_reports import latest_snapshot, snapshot_groups
from shelfwise.plans.totals import review_totals, sales_totals, with_calendar
from shelfwise.plans.warehouse import Warehouse


def _ranked(df: DataFrame, measure: str, n: int, *tie_breaks: str) -> DataFrame:
    order = [F.col(measure).desc_nulls_first(), F.col("product_name").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in tie_breaks]
    return df.orderBy(*order).limit(n)


def _named_totals(wh: Warehouse) -> DataFrame:
    return wh.with_names(sales_totals(wh.fact_sales))


def top_products_by_quantity(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n best-selling products by units, with revenue and order count."""
    cols = ["product_name", "total_quantity_sold", "total_revenue", "number_of_orders"]
    return _ranked(_named_totals(wh), "total_quantity_sold", n).select(*cols)


def top_products_by_revenue(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n products with the highest revenue, with units and order count."""
    cols = ["product_name", "total_revenue", "total_quantity_sold", "number_of_orders"]
    return _ranked(_named_totals(wh), "total_revenue", n).select(*cols)


def top_products_with_ratings(wh: Warehouse, n: int = 10, fan_out: bool = True) -> DataFrame:
    """Top n products by units with their mean star rating (2 places) and
    review count (NULL ratings counted).

    With ``fan_out=True`` (the default) both sales totals are **multiplied by
    the product's review count** (at least 1) before ranking: the result of
    joining every sale to every review of its product.  ``fan_out=False``
    gives true totals.  Either way each fact is aggregated first, so no
    sales-by-reviews rows are ever built.
    """
    reviews = review_totals(wh.fact_feedback)
    joined = _named_totals(wh).join(reviews, "product_id", "left")
    r = F.coalesce(F.col("number_of_reviews"), F.lit(0))
    factor = F.greatest(r, F.lit(1)) if fan_out else F.lit(1)
    revenue = F.col("total_revenue")
    if fan_out:
        revenue = (revenue * factor.cast("decimal(19,0)")).cast("decimal(38,2)")
    report = joined.select(
        "product_name",
        (F.col("total_quantity_sold") * factor).alias("total_quantity_sold"),
        revenue.alias("total_revenue"),
        exact_ratio(F.col("rating_sum"), F.col("rated_reviews")).alias("average_rating"),
        r.alias("number_of_reviews"),
    )
    return _ranked(report, "total_quantity_sold", n)


def top_products_with_stock(wh: Warehouse, n: int = 10, fan_out: bool = True) -> DataFrame:
    """Top n sold products with their stock in the latest snapshot.

    One row per product and distinct (stock, reorder point) pair of the
    latest snapshot; a sold product absent from it gets one row with NULL
    stock.  ``stock_status`` is 'Low Stock' when stock <= reorder point,
    else 'In Stock'.  With ``fan_out=True`` the sales totals are multiplied by
    the number m of snapshot rows in the pair, as grouping the joined rows
    does; ``fan_out=False`` gives true totals.
    """
    groups = snapshot_groups(latest_snapshot(wh.fact_inventory))
    joined = _named_totals(wh).join(groups, "product_id", "left")
    m = F.coalesce(F.col("m"), F.lit(1)) if fan_out else F.lit(1)
    revenue = F.col("total_revenue")
    if fan_out:
        revenue = (revenue * m.cast("decimal(19,0)")).cast("decimal(38,2)")
    stock, reorder = F.col("stock_level"), F.col("reorder_point")
    report = joined.select(
        "product_name",
        (F.col("total_quantity_sold") * m).alias("total_quantity_sold"),
        revenue.alias("total_revenue"),
        stock.alias("current_stock"),
        reorder.alias("reorder_point"),
        F.when(stock <= reorder, F.lit("Low Stock")).otherwise(F.lit("In Stock")).alias("stock_status"),
    )
    return _ranked(report, "total_quantity_sold", n, "current_stock", "reorder_point")


def monthly_sales_by_product(wh: Warehouse) -> DataFrame:
    """Units, revenue and orders per product and calendar month with sales;
    months without sales are absent."""
    monthly = with_calendar(wh.fact_sales).groupBy("product_id", "year", "month").agg(
        F.sum("quantity_sold").alias("monthly_quantity"),
        F.sum("sales_revenue").alias("monthly_revenue"),
        F.count(F.lit(1)).alias("number_of_orders"),
    )
    return (
        monthly.transform(wh.with_names)
        .select("product_name", "year", "month", "monthly_quantity", "monthly_revenue", "number_of_orders")
        .orderBy(F.col("product_name").asc_nulls_last(), "year", "month")
    )


def top_products_monthly_trend(wh: Warehouse, n: int = 5) -> DataFrame:
    """Monthly units and revenue of the n products with the most units of
    all time (ranked as :func:`top_products_by_quantity`).

    The top-n list has at most n rows, so broadcasting it is bounded; the
    sales fact is filtered by it before the monthly aggregate.
    """
    top = _ranked(_named_totals(wh), "total_quantity_sold", n).select("product_id", "product_name")
    monthly = (
        with_calendar(wh.fact_sales.join(F.broadcast(top.select("product_id")), "product_id"))
        .groupBy("product_id", "year", "month")
        .agg(F.sum("quantity_sold").alias("monthly_quantity"), F.sum("sales_revenue").alias("monthly_revenue"))
    )
    return (
        monthly.join(F.broadcast(top), "product_id")
        .select("product_name", "year", "month", "monthly_quantity", "monthly_revenue")
        .orderBy(F.col("product_name").asc_nulls_last(), "year", "month")
    )



def product_sales_share(wh: Warehouse) -> DataFrame:
    """Each product's share of all units and of all revenue sold in each
    calendar month with sales, for assortment reviews.

    Both aggregates are partial on the map side.  Month totals come straight
    from the fact, one row per task and calendar month, so their shuffle is
    tiny and broadcasting them is bounded by the span of the calendar, not by
    the number of orders or products; the share join then needs no shuffle
    on the month, which would put every product of a month into one task.
    Shares are fractions in [0, 1] as doubles; NULL when the product's or the
    month's sum is NULL or the month's sum is 0.
    """
    fact = with_calendar(wh.fact_sales)
    monthly = fact.groupBy("product_id", "year", "month").agg(
        F.sum("quantity_sold").alias("monthly_quantity"),
        F.sum("sales_revenue").alias("monthly_revenue"),
    )
    month_totals = fact.groupBy("year", "month").agg(
        F.sum("quantity_sold").alias("month_quantity"),
        F.sum("sales_revenue").alias("month_revenue"),
    )
    shares = monthly.join(F.broadcast(month_totals), ["year", "month"]).select(
        "product_id", "year", "month", "monthly_quantity", "monthly_revenue",
        (F.col("monthly_quantity").cast("double") / F.nullif(F.col("month_quantity"), F.lit(0)).cast("double"))
        .alias("unit_share"),
        (F.col("monthly_revenue").cast("double") / F.nullif(F.col("month_revenue"), F.lit(0)).cast("double"))
        .alias("revenue_share"),
    )
    return (
        shares.transform(wh.with_names)
        .select("product_name", "year", "month", "monthly_quantity", "monthly_revenue", "unit_share", "revenue_share")
        .orderBy("year", "month", F.col("product_name").asc_nulls_last())
    )


def customer_repeat_rate(wh: Warehouse) -> DataFrame:
    """Per calendar month with sales: customers with at least one current
    order, those with more than one, and the repeat customers' percentage.

    Orders without a customer id are left out, since they cannot be told
    apart.  Orders are counted per customer and month first (partial on the
    map side, shuffled by customer), then the month counts are summed, again
    partially, so a busy customer or month costs one row per task."""
    per_customer = (
        with_calendar(wh.fact_sales.where(F.col("customer_id").isNotNull()))
        .groupBy("customer_id", "year", "month")
        .agg(F.count("order_id").alias("orders"))
    )
    return (
        per_customer.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count(F.when(F.col("orders") > 1, True)).alias("repeat_customers"),
        )
        .withColumn("repeat_pct", exact_ratio(F.col("repeat_customers") * 100, F.col("active_customers")))
        .orderBy("year", "month")
    )

# Reference SQL (DuckDB): the sales fact by product name, written join-free
# from the order table so that it checks the aggregate-then-join plans.
_SALES_FACT_CTE = """
with current_sales as (
    select * from (
        select *, row_number() over (
            partition by order_id
            order by updated_at desc nulls last, quantity_sold desc nulls last, sales_revenue desc nulls last,
                     customer_id desc nulls last, product_name desc nulls last, order_date desc nulls last) as rn
        from sales_transactions
        where order_id is not null)
    where rn = 1),
fact as (
    select * from current_sales where product_name is not null and order_date is not null),
totals as (
    select product_name, sum(quantity_sold)::bigint as total_quantity_sold, sum(sales_revenue) as total_revenue,
           count(distinct order_id) as number_of_orders
    from fact group by product_name)
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = _SALES_FACT_CTE + """
select product_name, total_quantity_sold, total_revenue, number_of_orders
from totals
order by total_quantity_sold desc nulls first, product_name
limit 10
"""

TOP_PRODUCTS_BY_REVENUE_SQL = _SALES_FACT_CTE + """
select product_name, total_revenue, total_quantity_sold, number_of_orders
from totals
order by total_revenue desc nulls first, product_name
limit 10
"""

MONTHLY_SALES_BY_PRODUCT_SQL = _SALES_FACT_CTE + """
select product_name, year(order_date)::int as year, month(order_date)::int as month,
       sum(quantity_sold)::bigint as monthly_quantity, sum(sales_revenue) as monthly_revenue,
       count(*) as number_of_orders
from fact
group by all
order by product_name, year, month
"""

TOP_PRODUCTS_MONTHLY_TREND_SQL = _SALES_FACT_CTE + """,
top as (
    select product_name from totals order by total_quantity_sold desc nulls first, product_name limit 5)
select product_name, year(order_date)::int as year, month(order_date)::int as month,
       sum(quantity_sold)::bigint as monthly_quantity, sum(sales_revenue) as monthly_revenue
from fact
where product_name in (select product_name from top)
group by all
order by product_name, year, month
"""
