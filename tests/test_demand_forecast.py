"""Forecasts against what was sold, and on made-up orders."""

import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.demand_forecast import forecast_product_demand
from shelfwise.session import read_table
from shelfwise.sources.sales import current_sales

D, T = datetime.date, datetime.datetime
ORDERS = ("order_id string, customer_id string, product_name string, quantity_sold int, sales_revenue decimal(10,2), order_date date, "
          "updated_at timestamp")


def _orders(spark, rows):
    """Made-up orders: product, units and month, counted from January 2022."""
    dated = [(product, units, D(2022 + month // 12, month % 12 + 1, 5)) for product, units, month in rows]
    return spark.createDataFrame([(str(n), "C", product, units, None, day, T(day.year, day.month, 6)) for n, (product, units, day) in enumerate(dated)], ORDERS)


def _forecast(orders, month="2024-01"):
    return {(r["product_name"], r["year"], r["month"]): (r["last_year_quantity"], round(r["forecast_quantity"], 6))
            for r in forecast_product_demand(orders, month).collect()}


def test_seasons_new_products_and_returns(spark):
    # Everything sells threefold in January; the lamp was first sold in October 2023.
    season = [3 if month % 12 == 0 else 1 for month in range(24)]
    rows = [("Mug", 40 * times, month) for month, times in enumerate(season)] + [("Lamp", 2, month) for month in (21, 22, 23)]
    rows += [("Tray", -1, 12), ("Desk", None, 0), (None, 5, 3)]
    found = _forecast(_orders(spark, rows))
    assert len(found) == 12
    level = {month: found["Mug", 2024, month][1] for month in (1, 2, 3)}
    assert level[1] == pytest.approx(120, rel=0.03) and level[2] == level[3] == pytest.approx(40, rel=0.03)
    assert found["Mug", 2024, 1][0] == 120 and found["Mug", 2024, 2][0] == 40
    assert found["Lamp", 2024, 2] == (0, pytest.approx(2, rel=0.05))
    assert found["Tray", 2024, 1] == (-1, 0) and found["Desk", 2024, 1] == (0, 0)


def test_short_history_and_no_rows(spark):
    assert _forecast(_orders(spark, [("Mug", 7, 23)])) == {("Mug", 2024, month): (0, 7.0) for month in (1, 2, 3)}
    assert _forecast(_orders(spark, [("Mug", 7, 24)])) == {}
    assert _forecast(_orders(spark, [("Mug", 7, 22)]), "2023-12") == {("Mug", *month): (0, 7.0) for month in ((2023, 12), (2024, 1), (2024, 2))}


@pytest.mark.parametrize("first", ["2024-10", "2025-04", "2025-10"])
def test_forecasts_come_closer_than_last_years_sales(spark, sf001, first):
    orders = read_table(spark, sf001, "sales_transactions")
    forecast = forecast_product_demand(orders, first).cache()
    sold = current_sales(orders).groupBy("product_name", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum("quantity_sold").alias("sold"))
    miss = lambda column: F.sum(F.abs(F.col(column) - F.coalesce("sold", F.lit(0))))
    rows = forecast.join(sold, ["product_name", "year", "month"], "left").agg(
        (miss("forecast_quantity") / miss("last_year_quantity")).alias("share"), F.min("forecast_quantity").alias("least"), F.count("forecast_quantity").alias("n")).first()
    assert rows["share"] < 0.85 and rows["least"] >= 0 and rows["n"] == forecast.count() > 300
    early = orders.where(F.col("updated_at") < F.lit(f"{first}-01 00:00:00+00:00").cast("timestamp"))
    assert sorted(forecast.collect()) == sorted(forecast_product_demand(early, first).collect())
    forecast.unpersist()
