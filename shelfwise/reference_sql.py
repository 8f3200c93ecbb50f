"""Reference SQL of the queries whose result plain SQL states directly.

Each statement runs on DuckDB with the raw tables registered as views under
their names, and is written independently of the Spark plans so that it
checks them.
"""

from __future__ import annotations


def all_queries() -> dict[str, str]:
    from shelfwise.operators.dimensions import DIM_CUSTOMER_SQL
    from shelfwise.plans.sales_reports import (
        MONTHLY_SALES_BY_PRODUCT_SQL,
        TOP_PRODUCTS_BY_QUANTITY_SQL,
        TOP_PRODUCTS_BY_REVENUE_SQL,
        TOP_PRODUCTS_MONTHLY_TREND_SQL,
    )
    from shelfwise.sources.feedback import READ_FEEDBACK_RAW_SQL
    from shelfwise.sources.sales import CURRENT_SALES_SQL, EXTRACT_SALES_SQL

    return {
        "extract_sales": EXTRACT_SALES_SQL,
        "current_sales": CURRENT_SALES_SQL,
        "read_feedback_raw": READ_FEEDBACK_RAW_SQL,
        "build_dim_customer": DIM_CUSTOMER_SQL,
        "top_products_by_quantity": TOP_PRODUCTS_BY_QUANTITY_SQL,
        "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
        "monthly_sales_by_product": MONTHLY_SALES_BY_PRODUCT_SQL,
        "top_products_monthly_trend": TOP_PRODUCTS_MONTHLY_TREND_SQL,
    }
