"""Full warehouse rebuilds: stage, load, validate, store.

:func:`run_etl` stores nothing if any row breaks a rule.
:func:`load_with_quarantine` sets such rows aside and stores the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.quality import check_column_types, check_foreign_keys, check_primary_keys, column_rules
from shelfwise.plans.warehouse import Staging, build_warehouse
from shelfwise.schemas import FOREIGN_KEYS, PRIMARY_KEYS, WAREHOUSE_SCHEMAS
from shelfwise.session import scratch_path, stored
from shelfwise.sources.versions import latest_version, new_version, remove_folder
from shelfwise.sources.warehouse_store import row_counts, store_table, stored_table, stored_tables, write_warehouse

CHECKS = {"primary_keys": check_primary_keys, "foreign_keys": check_foreign_keys, "column_types": check_column_types}


class WarehouseValidationError(RuntimeError):
    """Key, link or type checks found faults; no table was written.

    ``faults`` has the number of rows that each failed check reported, and
    ``path`` the folder that holds these rows, one table for each check."""

    def __init__(self, faults: dict[str, int], path: str):
        super().__init__(f"warehouse checks failed: {faults}; no table was written; all faults are in {path}")
        self.faults, self.path = faults, path


def _validate(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    path = scratch_path(spark, "warehouse-faults")
    found = {name: stored(check(tables), f"{path}/{name}").count() for name, check in CHECKS.items()}
    if faults := {name: n for name, n in found.items() if n}:
        raise WarehouseValidationError(faults, path)


def _built(staging: Staging) -> tuple[str, dict[str, DataFrame]]:
    """All seven tables, built once and stored, and their folder."""
    spark, folder = staging.sales.sparkSession, scratch_path(staging.sales.sparkSession, "built")
    for table, rows in build_warehouse(staging).tables().items():
        store_table(rows, folder, table)
    return folder, stored_tables(spark, folder)


def run_etl(staging: Staging, path: str, overwrite: bool = False, quarantine: dict[str, DataFrame] | None = None,
            quarantine_path: str | None = None) -> DataFrame:
    """Rebuild the warehouse at ``path``.

    Rejected input lines (``quarantine``) are written to ``quarantine_path``.
    The tables are built once, in a folder of their own, and all key, link and
    type checks read them there.  If one reports a row the job raises
    :class:`WarehouseValidationError`, which names the folder of all faults,
    and writes no table to ``path``.  Returns ``table_name, row_count`` of the
    tables written.
    """
    spark = staging.sales.sparkSession
    for name, rejects in (quarantine or {}).items():
        if quarantine_path:
            rejects.write.parquet(f"{quarantine_path}/{name}")
    folder, tables = _built(staging)
    try:
        _validate(spark, tables)
        return write_warehouse(tables, path, overwrite=overwrite)
    finally:
        remove_folder(spark, folder)


def _with_faults(rows: DataFrame, table: str, good: dict[str, DataFrame], folder: str) -> DataFrame:
    """The rows with their first ``fault``, NULL for good ones.

    Repeated keys and unknown parents are first reduced to the distinct values
    that have the fault.  These are few as a rule, so Spark can send them to
    the rows instead of shuffling the whole table for every link.
    """
    faults = [F.when(broken, f"{column}: {rule}") for column, rule, broken in column_rules(rows)]
    key = PRIMARY_KEYS[table]
    faults.append(F.when(F.col(key).isNull(), f"{key}: missing key"))
    values = {key: (rows.groupBy(key).count().where("count > 1").select(key), "repeated key")}
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == table:
            parents = good[parent].select(F.col(parent_key).alias(column))
            values[column] = rows.select(column).dropna().distinct().join(parents, column, "left_anti"), f"not in {parent}"
    for column, (faulty, reason) in values.items():
        flagged = stored(faulty, f"{folder}/{table}-{column}").withColumn(f"_{column}", F.lit(True))
        rows = rows.join(flagged, column, "left")
        faults.append(F.when(F.col(f"_{column}"), f"{column}: {reason}"))
    return rows.select(*WAREHOUSE_SCHEMAS[table].fieldNames(), F.coalesce(*faults).alias("fault"))


def load_with_quarantine(staging: Staging, path: str, overwrite: bool = False) -> DataFrame:
    """Rebuild the warehouse at ``path`` from all rows that keep the declared
    rules, so that a few bad rows don't block the load.

    A row is bad if a value breaks its declared width or type, if its primary
    key is missing or repeated, or if it refers to a row that doesn't exist or
    is bad itself.  Dimensions come before the tables that refer to them, so a
    bad supplier takes its products along, and these their sales, reviews and
    stock.  Bad rows are stored with their first fault beside the new tables
    (see :func:`read_quarantine`).  The stored tables are checked once more
    before readers see them.  Returns ``table_name``, ``stored_rows`` and
    ``quarantined_rows``.
    """
    spark = staging.sales.sparkSession
    built, tables = _built(staging)
    try:
        with new_version(spark, path, overwrite) as version:
            good = {}
            for table, rows in tables.items():
                judged = _with_faults(rows, table, good, built)
                store_table(judged.where("fault is null"), version, table)
                judged.where("fault is not null").write.parquet(f"{version}/quarantine/{table}")
                good[table] = stored_table(spark, version, table)
            _validate(spark, good)
    finally:
        remove_folder(spark, built)
    bad = {table: read_quarantine(spark, path, table) for table in good}
    return row_counts(good, "stored_rows").join(row_counts(bad, "quarantined_rows"), "table_name")


def read_quarantine(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of ``table`` that the last load set aside, with their ``fault``."""
    return spark.read.parquet(f"{latest_version(spark, path)}/quarantine/{table}")
