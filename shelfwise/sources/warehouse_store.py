"""Parquet storage of the warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import WAREHOUSE_SCHEMAS
from shelfwise.sources.versions import latest_version, new_version


def _typed(df: DataFrame, table: str) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def store_table(rows: DataFrame, folder: str, table: str) -> None:
    """Store one table in its declared types.  ``fact_inventory`` is
    partitioned by ``time_id`` so the latest-snapshot filter prunes to one
    folder."""
    rows = _typed(rows, table)
    if table == "fact_inventory":  # few files for each date, however the rows arrive
        writer = rows.hint("rebalance", "time_id").write.partitionBy("time_id")
    else:
        writer = rows.write
    writer.parquet(f"{folder}/{table}")


def stored_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table in one version's folder, with its declared schema (a partition
    column would otherwise come back with an inferred type)."""
    schema = WAREHOUSE_SCHEMAS[table]
    return spark.read.schema(schema).parquet(f"{folder}/{table}").select(*schema.fieldNames())


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {table: stored_table(spark, folder, table) for table in WAREHOUSE_SCHEMAS}


def read_warehouse_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One table of the warehouse stored at ``path``."""
    return stored_table(spark, latest_version(spark, path), table)


def row_counts(tables: dict[str, DataFrame], column: str = "row_count") -> DataFrame:
    """``table_name`` and the number of rows of each table."""
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias(column)).select(F.lit(table).alias("table_name"), column)
        for table, rows in tables.items()
    ])


def write_warehouse(tables: dict[str, DataFrame], path: str, overwrite: bool = False) -> DataFrame:
    """Store the seven tables as typed Parquet below ``path`` and return
    ``table_name, row_count`` as read back.

    An existing ``path`` is refused unless ``overwrite`` is set.  Readers see
    the new tables all at once, when the last is stored.
    """
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, path, overwrite) as folder:
        for table in WAREHOUSE_SCHEMAS:
            store_table(tables[table], folder, table)
    return row_counts(stored_tables(spark, folder))
