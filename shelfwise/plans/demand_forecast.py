"""Expected demand of the coming months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.sales import current_sales

MONTHS_AHEAD = 3


def forecast_product_demand(orders: DataFrame, first_month: str = "2025-10") -> DataFrame:
    """Units that each product will probably sell in ``first_month`` (yyyy-mm)
    and the two months after it, beside what it sold a year earlier, so that
    stock is ordered before it runs out.

    ``orders`` are versions of orders, as in the order table.  Only versions
    written before the first month count, so a forecast can be repeated later
    and held against what was sold.

    A product's level lies halfway between the mean and the median of its last
    twelve months, or of those since its first sale.  The median keeps a single
    bulk order from being expected again; the mean keeps rarely sold products
    above zero.  Each month is first divided by its season, and the forecast is
    the level times the season of its month.  Seasons are the same for all
    products, as most sell too little to show one of their own.

    Every product is summed up once, into one row with all the months needed.
    """
    start = F.to_date(F.lit(f"{first_month}-01"))
    known = current_sales(orders.where(F.col("updated_at") < F.lit(f"{first_month}-01 00:00:00+00:00").cast("timestamp")))
    units = known.where("product_name is not null").where(F.col("order_date") < start).select(
        "product_name", F.coalesce("quantity_sold", F.lit(0)).alias("units"), (_month_number(start) - _month_number(F.col("order_date"))).alias("age"))
    in_month = lambda age: F.coalesce(F.sum(F.when(F.col("age") == age, F.col("units"))), F.lit(0))
    products = units.groupBy("product_name").agg(F.array(*[in_month(age) for age in range(1, 13)]).alias("sold"), F.least(F.max("age"), F.lit(12)).alias("n"))

    season = _seasons(units)
    level = products.withColumn("season", season).withColumn(
        "usual", F.array_sort(F.slice(F.transform("sold", lambda sold, i: sold / _season(-1 - i)), F.lit(1), F.col("n"))))
    middle = (F.get("usual", F.floor((F.col("n") - 1) / 2).cast("int")) + F.get("usual", F.floor(F.col("n") / 2).cast("int"))) / 2
    mean = F.aggregate("usual", F.lit(0.0), lambda total, sold: total + sold) / F.col("n")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(MONTHS_AHEAD - 1)))
    month = F.add_months(start, F.col("ahead"))
    return level.select("product_name", "sold", "season", ((middle + mean) / 2).alias("level"), ahead.alias("ahead")).select(
        "product_name", F.year(month).alias("year"), F.month(month).alias("month"), F.get("sold", 11 - F.col("ahead")).alias("last_year_quantity"),
        F.greatest(F.lit(0.0), F.col("level") * _season(F.col("ahead"))).alias("forecast_quantity"))


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def _seasons(units: DataFrame) -> Column:
    """How a month of the year compares with the average one, by its distance
    from the first month of the forecast: units of all products in the last
    three years, as a scalar subquery of at most twelve values."""
    months = units.where("age <= 36").groupBy("age").agg(F.sum("units").alias("units"))
    usual = months.groupBy(F.pmod(-F.col("age"), F.lit(12)).alias("place")).agg(F.avg("units").alias("units"))
    average = usual.agg(F.map_from_entries(F.collect_list(F.struct("place", "units"))).alias("units"), F.avg("units").alias("average"))
    return average.select(F.transform_values("units", lambda _, units: F.try_divide(units, F.col("average")))).scalar()


def _season(months_ahead: Column) -> Column:
    """The season of a month; 1 where nothing was sold in it."""
    season = F.try_element_at("season", F.pmod(months_ahead, F.lit(12)).cast("int"))
    return F.when(season > 0, season).otherwise(1.0)
