"""Stock reports over the inventory snapshots.

"Current" stock is the single latest snapshot date of the whole inventory
fact (:func:`latest_snapshot`); only :func:`stock_trend` looks at each
product's own history.  The grouped reports keep one row per distinct
(product, stock, reorder point) of the latest snapshot.  With
``fan_out=True`` (the default) their sums and counts are multiplied by the
number m of snapshot rows in that group, which is what grouping the
joined rows yields; ``fan_out=False`` gives the true per-product totals.
Sales and reviews are aggregated per product before any join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import exact_ratio
from shelfwise.plans.totals import review_totals, sales_totals, with_calendar
from shelfwise.plans.warehouse import Warehouse

BASE = ["product_name", "current_stock", "reorder_point"]


def latest_snapshot(fact_inventory: DataFrame) -> DataFrame:
    """The inventory rows at the greatest ``time_id`` of the whole table.

    The maximum is an uncorrelated scalar subquery inside the plan, so on a
    table stored partitioned by ``time_id`` Spark prunes to one partition."""
    latest = fact_inventory.select(F.max("time_id")).scalar()
    return fact_inventory.where(F.col("time_id") == latest)


def snapshot_groups(snapshot: DataFrame) -> DataFrame:
    """product_id, stock_level, reorder_point and the number m of rows with
    those values (NULLs group together)."""
    return snapshot.groupBy("product_id", "stock_level", "reorder_point").agg(F.count(F.lit(1)).alias("m"))


def _current(wh: Warehouse) -> DataFrame:
    """Distinct current (product, stock, reorder point) groups with names."""
    return (
        snapshot_groups(latest_snapshot(wh.fact_inventory))
        .transform(wh.with_names)
        .withColumnRenamed("stock_level", "current_stock")
    )


def _times(m: Column, value: Column, fan_out: bool) -> Column:
    return value * m if fan_out else value


def _decimal_times(m: Column, value: Column, fan_out: bool) -> Column:
    if not fan_out:
        return value
    return (value * m.cast("decimal(19,0)")).cast("decimal(38,2)")


def _buffered(reorder: Column, buffer: float) -> Column:
    return reorder * F.lit(Decimal(str(buffer)))


def stock_status(wh: Warehouse, buffer: float = 1.5) -> DataFrame:
    """Each current stock row labelled 'Low Stock' (stock <= reorder point),
    'Medium Stock' (stock <= buffer x reorder point) or 'High Stock'; NULLs
    fall through to 'High Stock'.  Repeated rows are kept."""
    stock, reorder = F.col("stock_level"), F.col("reorder_point")
    status = (
        F.when(stock <= reorder, F.lit("Low Stock"))
        .when(stock <= _buffered(reorder, buffer), F.lit("Medium Stock"))
        .otherwise(F.lit("High Stock"))
    )
    return (
        latest_snapshot(wh.fact_inventory)
        .transform(wh.with_names)
        .select("product_name", stock.alias("current_stock"), "reorder_point", status.alias("stock_status"))
        .orderBy(F.col("current_stock").asc_nulls_last(), F.col("product_name").asc_nulls_last(),
                 F.col("reorder_point").asc_nulls_last())
    )


def reorder_list(wh: Warehouse) -> DataFrame:
    """Current stock rows at or below their reorder point, with the units
    needed to reach it (0 at equality).  Largest need first."""
    stock, reorder = F.col("stock_level"), F.col("reorder_point")
    return (
        latest_snapshot(wh.fact_inventory)
        .where(stock <= reorder)
        .transform(wh.with_names)
        .select("product_name", stock.alias("current_stock"), "reorder_point",
                (reorder - stock).alias("units_needed"))
        .orderBy(F.col("units_needed").desc_nulls_last(), F.col("product_name").asc_nulls_last(),
                 F.col("current_stock").asc_nulls_last())
    )


def stock_turnover(wh: Warehouse, fan_out: bool = True) -> DataFrame:
    """Units sold of all time over current stock, rounded to 2 places; NULL
    at zero or unknown stock and for products without sales.  Highest first."""
    m = F.col("m")
    total = _times(m, F.col("total_quantity_sold"), fan_out)
    totals = sales_totals(wh.fact_sales)
    return (
        _current(wh)
        .join(totals, "product_id", "left")
        .select(*BASE, total.alias("total_quantity_sold"))
        .withColumn("stock_turnover_ratio", exact_ratio(F.col("total_quantity_sold"), F.col("current_stock")))
        .orderBy(F.col("stock_turnover_ratio").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in BASE])
    )


def stock_with_ratings(wh: Warehouse, fan_out: bool = True) -> DataFrame:
    """Current stock rows with the product's mean rating (2 places) and its
    review count, NULL ratings included.  Best rated first."""
    m = F.col("m")
    reviews = F.coalesce(F.col("number_of_reviews"), F.lit(0))
    return (
        _current(wh)
        .join(review_totals(wh.fact_feedback), "product_id", "left")
        .select(
            *BASE,
            exact_ratio(F.col("rating_sum"), F.col("rated_reviews")).alias("average_rating"),
            _times(m, reviews, fan_out).alias("number_of_reviews"),
        )
        .orderBy(F.col("average_rating").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in BASE])
    )


def stock_trend(wh: Warehouse) -> DataFrame:
    """Each product's own last three stock levels (newest first, ties by
    stock descending) and whether stock is 'Decreasing', 'Increasing' or
    'Stable' between the last two.  ``reorder_point`` is the greatest over
    all the product's rows.

    The ``rn <= 3`` filter on the row number lets Spark cut each product to
    three rows per task before the shuffle, so a product with a long history
    never lands whole in one task; the reorder maximum is a separate hash
    aggregate over all rows.
    """
    inv = wh.fact_inventory
    order = Window.partitionBy("product_id").orderBy(F.col("time_id").desc(), F.col("stock_level").desc_nulls_last())
    last_three = (
        inv.select("product_id", "time_id", "stock_level")
        .withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") <= 3)
        .groupBy("product_id")
        .agg(*[F.max(F.when(F.col("rn") == k, F.col("stock_level"))).alias(name)
               for k, name in ((1, "current_stock"), (2, "previous_stock"), (3, "two_previous_stock"))])
    )
    reorder = inv.groupBy("product_id").agg(F.max("reorder_point").alias("reorder_point"))
    cur, prev = F.col("current_stock"), F.col("previous_stock")
    trend = F.when(cur < prev, F.lit("Decreasing")).when(cur > prev, F.lit("Increasing")).otherwise(F.lit("Stable"))
    return (
        last_three.join(reorder, "product_id")
        .transform(wh.with_names)
        .select("product_name", "current_stock", "previous_stock", "two_previous_stock", "reorder_point",
                trend.alias("stock_trend"))
        .orderBy(F.col("product_name").asc_nulls_last())
    )


def _velocity_inputs(wh: Warehouse, months: str) -> DataFrame:
    sales = with_calendar(wh.fact_sales)
    if months == "month_of_year":
        per_month = sales.groupBy("product_id", "month")
    elif months == "calendar":
        per_month = sales.groupBy("product_id", "year", "month")
    else:
        raise ValueError("months must be 'month_of_year' or 'calendar'")
    return (
        per_month.agg(F.sum("quantity_sold").alias("q"))
        .groupBy("product_id")
        .agg(F.sum("q").alias("total_quantity_sold"), F.count(F.lit(1)).alias("number_of_months"))
    )


def sales_velocity(wh: Warehouse, months: str = "month_of_year", fan_out: bool = True) -> DataFrame:
    """Average monthly units and months of stock cover per current stock row.

    ``months='month_of_year'`` counts distinct month numbers with sales
    (years pooled, so at most 12); ``months='calendar'`` counts distinct
    (year, month) pairs.  Cover is stock x months / total in one division.
    Both are rounded to 2 places, NULL on a zero or NULL divisor.  Longest
    cover first.
    """
    m = F.col("m")
    total = _times(m, F.col("total_quantity_sold"), fan_out)
    n_months = F.coalesce(F.col("number_of_months"), F.lit(0))
    velocity = _velocity_inputs(wh, months)
    return (
        _current(wh)
        .join(velocity, "product_id", "left")
        .select(*BASE, total.alias("total_quantity_sold"), n_months.alias("number_of_months"))
        .withColumn("monthly_sales_average", exact_ratio(F.col("total_quantity_sold"), F.col("number_of_months")))
        .withColumn(
            "months_of_stock",
            F.when(F.col("number_of_months") != 0,
                   exact_ratio(F.col("current_stock").cast("long") * F.col("number_of_months"),
                               F.col("total_quantity_sold"))),
        )
        .orderBy(F.col("months_of_stock").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in BASE])
    )


def seasonal_sales(wh: Warehouse, fan_out: bool = True) -> DataFrame:
    """Units sold per quarter number (years pooled) for each current stock
    row; a product without sales gets one row with NULL quarter."""
    quarterly = with_calendar(wh.fact_sales).groupBy("product_id", "quarter").agg(
        F.sum("quantity_sold").alias("q")
    )
    m = F.col("m")
    return (
        _current(wh)
        .join(quarterly, "product_id", "left")
        .select(*BASE, "quarter", _times(m, F.col("q"), fan_out).alias("quarterly_sales"))
        .orderBy(F.col("product_name").asc_nulls_last(), F.col("quarter").asc_nulls_last(),
                 F.col("current_stock").asc_nulls_last(), F.col("reorder_point").asc_nulls_last())
    )


def critical_inventory(wh: Warehouse, min_sold: int = 100, buffer: float = 1.5, fan_out: bool = True) -> DataFrame:
    """Current stock rows of products selling more than ``min_sold`` units
    flagged 'Critical' (stock <= reorder point) or 'Warning' (stock <= buffer
    x reorder point); every other row, NULLs included, is 'Normal'.  Nothing
    is filtered out.  Sorted by status name, then units descending."""
    m = F.col("m")
    total = _times(m, F.col("total_quantity_sold"), fan_out)
    revenue = _decimal_times(m, F.col("total_revenue"), fan_out)
    stock, reorder, sold = F.col("current_stock"), F.col("reorder_point"), F.col("total_quantity_sold")
    totals = sales_totals(wh.fact_sales)
    status = (
        F.when((sold > min_sold) & (stock <= reorder), F.lit("Critical"))
        .when((sold > min_sold) & (stock <= _buffered(reorder, buffer)), F.lit("Warning"))
        .otherwise(F.lit("Normal"))
    )
    return (
        _current(wh)
        .join(totals, "product_id", "left")
        .select(*BASE, total.alias("total_quantity_sold"), revenue.alias("total_revenue"))
        .withColumn("inventory_status", status)
        .orderBy("inventory_status", F.col("total_quantity_sold").desc_nulls_first(),
                 *[F.col(c).asc_nulls_last() for c in BASE])
    )
