"""Reviews linked to the purchase behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PAIR = ["customer_id", "product_name"]


def verified_reviews(feedback: DataFrame, sales: DataFrame) -> DataFrame:
    """Each review with the reviewer's latest purchase of the product on or
    before the review date, to tell buyers' ratings from others.

    A purchase is a current order with units above 0 and a date.  Customer and
    product are compared exactly; of several orders on one day the greatest
    order id counts.  A review without such a purchase keeps NULLs.

    Both sides are first reduced to one row per customer, product and day, so
    a group holds at most one row per calendar day however often the customer
    ordered or reviewed, and no order is ever paired with every review.
    """
    day = F.col("day")
    bought = sales.where("quantity_sold > 0").select(*_PAIR, F.col("order_date").alias("day"), "order_id", F.lit(False).alias("reviewed"))
    asked = feedback.select(*_PAIR, F.col("feedback_date").alias("day"), F.lit(None).cast("string").alias("order_id"), F.lit(True).alias("reviewed"))
    days = (
        bought.unionByName(asked).dropna(subset=[*_PAIR, "day"])
        .groupBy(*_PAIR, "day").agg(F.max("order_id").alias("order_id"), F.max("reviewed").alias("reviewed"))
    )
    so_far = Window.partitionBy(*_PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    purchase = F.when(F.col("order_id").isNotNull(), F.struct("order_id", day.alias("bought_on")))
    latest = days.withColumn("purchase", F.last(purchase, ignorenulls=True).over(so_far)).where("reviewed and purchase is not null")
    return (
        feedback.join(latest.select(*_PAIR, day.alias("feedback_date"), "purchase"), [*_PAIR, "feedback_date"], "left")
        .select("file_name", "line_no", "rating", "purchase.order_id",
                F.date_diff("feedback_date", "purchase.bought_on").alias("days_since_purchase"))
    )


# Reference SQL (DuckDB) over parsed reviews and current sales.
VERIFIED_REVIEWS_SQL = """
select file_name, line_no, rating, bought.order_id, feedback_date - bought.order_date as days_since_purchase
from parsed_feedback f left join lateral (
    select s.order_id, s.order_date from current_sales s
    where s.quantity_sold > 0 and s.customer_id = f.customer_id and s.product_name = f.product_name and s.order_date <= f.feedback_date
    order by s.order_date desc, s.order_id desc limit 1) bought on true
"""
