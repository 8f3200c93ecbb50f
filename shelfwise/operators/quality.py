"""Whole-table checks of keys, links and declared types, and an account of
the rows the loads drop.

Each check is a distributed aggregate whose output holds only the faults,
so a clean warehouse gives empty results and nothing large reaches the
driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from shelfwise.schemas import FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEYS, WIDE_INTEGER_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, key_value, row_count for every NULL or repeated key."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        counts = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
                F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count"
            )
        )
    return _union(frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, key_value, row_count for every non-NULL
    foreign-key value without a parent row.  Values are counted per child
    first, so the anti join sees one row per distinct value."""
    frames = []
    for child, column, parent, parent_key in FOREIGN_KEYS:
        values = (
            tables[child].where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        )
        parents = tables[parent].select(F.col(parent_key).alias(column))
        frames.append(
            values.join(parents, column, "left_anti").select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("key_value"),
                "row_count",
            )
        )
    return _union(frames)


def column_rules(df: DataFrame) -> list[tuple[str, str, Column]]:
    """Column, rule and the test for a value that breaks it."""
    rules = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in LENGTH_LIMITS:
            rules.append((field.name, "length", F.char_length(c) > LENGTH_LIMITS[field.name]))
        if field.name == "sales_revenue":
            rules.append((field.name, "precision", c.isNotNull() & c.try_cast("decimal(10,2)").isNull()))
        if field.name not in WIDE_INTEGER_COLUMNS and isinstance(field.dataType, (IntegerType, LongType)):
            rules.append((field.name, "type", c.isNotNull() & c.try_cast("int").isNull()))
    return rules


def check_column_types(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, rule, row_count for values that break a
    declared width ('length', in code points), revenue precision
    ('precision') or a 32-bit integer column ('type').  One aggregate per
    table; zero counts are left out."""
    frames = []
    for table, df in tables.items():
        rules = column_rules(df)
        if not rules:
            continue
        counts = df.agg(*[F.count_if(test).alias(f"r{i}") for i, (_, _, test) in enumerate(rules)])
        stacked = counts.select(
            F.explode(F.array(*[
                F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").alias("row_count"))
                for i, (col, rule, _) in enumerate(rules)
            ])).alias("c")
        )
        frames.append(
            stacked.where(F.col("c.row_count") > 0).select(
                F.lit(table).alias("table_name"), "c.column_name", "c.rule", "c.row_count"
            )
        )
    return _union(frames)


def _stacked(source: str, counts: DataFrame, reasons: list[str]) -> DataFrame:
    stacked = counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(r).alias("reason"), F.col(r).alias("row_count")) for r in reasons
        ])).alias("c")
    )
    return stacked.where(F.col("c.row_count") > 0).select(F.lit(source).alias("source"), "c.reason", "c.row_count")


def dropped_rows_report(order_table: DataFrame, sales: DataFrame, feedback: DataFrame,
                        stock_list: DataFrame, dim_product: DataFrame) -> DataFrame:
    """source, reason, row_count of staged rows the loads drop silently,
    each row under its first reason.

    sales: 'null_order_id', 'superseded' (older versions and exact repeats),
    then among current orders 'null_product_name', 'null_order_date';
    feedback: 'unknown_product' then 'null_date'; inventory:
    'unknown_product'.
    """
    known = dim_product.where(F.col("product_name").isNotNull()).select("product_name", F.lit(True).alias("_known"))
    current_orders = sales.select(F.count(F.lit(1))).scalar()
    sales_counts = order_table.agg(
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        (F.count_if(F.col("order_id").isNotNull()) - current_orders).alias("superseded"),
    )
    current = sales.agg(
        F.count_if(F.col("product_name").isNull()).alias("null_product_name"),
        F.count_if(F.col("product_name").isNotNull() & F.col("order_date").isNull()).alias("null_order_date"),
    )
    fb = feedback.join(known, "product_name", "left").agg(
        F.count_if(F.col("_known").isNull()).alias("unknown_product"),
        F.count_if(F.col("_known").isNotNull() & F.col("feedback_date").isNull()).alias("null_date"),
    )
    inv = stock_list.join(known, "product_name", "left").agg(
        F.count_if(F.col("_known").isNull()).alias("unknown_product"),
    )
    return (
        _stacked("sales", sales_counts, ["null_order_id", "superseded"])
        .unionByName(_stacked("sales", current, ["null_product_name", "null_order_date"]))
        .unionByName(_stacked("feedback", fb, ["unknown_product", "null_date"]))
        .unionByName(_stacked("inventory", inv, ["unknown_product"]))
    )
