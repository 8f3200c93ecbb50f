"""Review reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import exact_ratio
from shelfwise.plans.totals import with_calendar
from shelfwise.plans.warehouse import Warehouse


def rating_distribution(wh: Warehouse, by: tuple[str, ...] = ()) -> DataFrame:
    """Reviews per star rating with their percentage share (2 places).

    NULL ratings are left out; out-of-range ratings are their own rows.
    ``by=('year', 'month')`` gives one distribution per calendar month of
    the review date.  The share is a window over the already grouped rows,
    which hold one row per rating (and month), never over the fact.
    """
    reviews = wh.fact_feedback.where(F.col("rating").isNotNull())
    if by:
        reviews = with_calendar(reviews)
    counts = reviews.groupBy(*by, "rating").agg(F.count(F.lit(1)).alias("review_count"))
    total = F.sum("review_count").over(Window.partitionBy(*[F.col(c) for c in by]))
    return (
        counts.withColumn("percentage", exact_ratio(F.col("review_count") * F.lit(100), total))
        .select(*by, "rating", "review_count", "percentage")
        .orderBy(*by, "rating")
    )
