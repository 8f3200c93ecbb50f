"""The nightly run: bring a stored warehouse up to date with what has been
delivered since, without building it again.

Beside its seven tables the warehouse then keeps the rows behind them: the
current version of every order, and every line of the reviews and stock lists.
Only what is new gets parsed, judged and numbered.  Stored facts are copied,
apart from the rows that a delivery replaces or removes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.dimensions import build_dim_customer, build_dim_time
from shelfwise.operators.facts import build_fact_feedback, build_fact_inventory, build_fact_sales
from shelfwise.operators.keys import assign_surrogate_keys
from shelfwise.plans.warehouse import Staging, build_warehouse
from shelfwise.schemas import SALES_COLUMNS
from shelfwise.session import scratch_path, short_lived_scratch, stored
from shelfwise.sources.csv_lines import read_stock_list_csv
from shelfwise.sources.feedback import judge_feedback, read_feedback_raw
from shelfwise.sources.sales import current_versions
from shelfwise.sources.versions import latest_version, names_in, new_version
from shelfwise.sources.warehouse_store import row_counts, store_table, stored_table, stored_tables

LINE = ["file_name", "line_no"]
#: Numbers of single fact rows, which don't tell whether a row has changed.
ROW_IDS = ("feedback_id", "inventory_id")


@dataclass
class Deliveries:
    """Rows as they were delivered: versions of orders, lines of the review
    feed and lines of the stock lists."""

    orders: DataFrame
    reviews: DataFrame
    stock_lines: DataFrame

    def staged(self) -> dict[str, DataFrame]:
        """Typed rows.  Rejected review lines stay, with their reason, as a
        line counts as it was first delivered."""
        return {"orders": current_versions(self.orders), "reviews": judge_feedback(read_feedback_raw(self.reviews)),
                "stock_list": read_stock_list_csv(self.stock_lines)}


def store_first_deliveries(spark: SparkSession, path: str, delivered: Deliveries) -> None:
    """Build a warehouse from all deliveries so far, and store it at ``path``
    with the rows behind its tables.  Each order's current version is found
    once, and later deliveries need no earlier ones."""
    with new_version(spark, path) as version:
        rows = {name: stored(rows, f"{version}/staged/{name}") for name, rows in delivered.staged().items()}
        staging = Staging(rows["orders"].select(*SALES_COLUMNS), rows["reviews"].where("reason is null"), rows["stock_list"], sales_stored=True)
        for table, built in build_warehouse(staging).tables().items():
            store_table(built, version, table)


def apply_deliveries(spark: SparkSession, path: str, delivered: Deliveries, earlier: Deliveries | None = None) -> DataFrame:
    """Bring the warehouse stored at ``path`` up to date.

    Afterwards its tables hold what a full build from all deliveries would.
    Stored products and suppliers keep their ids, and new ones get ids above
    these.  A newer version of an order replaces the stored one.  Reviews and
    stock of a product that was unknown until now enter with it, however old
    they are; those of a product without any order left are taken out.

    A warehouse stored without the rows behind its tables (see
    :func:`store_first_deliveries`) needs them as ``earlier`` in its first run;
    later runs don't.  Readers see the new
    tables all at once, and a run that breaks off changes nothing.

    Returns ``table_name``, ``row_count``, ``added_rows`` and ``removed_rows``;
    a changed row counts as added and as removed.  The same delivery applied
    again adds and removes nothing.
    """
    current, report = latest_version(spark, path), scratch_path(spark, "delivery-report")
    with short_lived_scratch(spark), new_version(spark, path, overwrite=True) as version:
        before, added, replaced = _stage(spark, current, version, delivered, earlier)
        old = stored_tables(spark, current)
        _store_dimensions(spark, version, old)
        dims = {table: stored_table(spark, version, table) for table in old if table.startswith("dim_")}
        changes = {table: (old[table], rows) for table, rows in dims.items()}
        for table, (kept, removed, new) in _facts(old, dims["dim_product"], before, added, replaced).items():
            new = stored(new, scratch_path(spark, table))
            store_table(kept.unionByName(new), version, table)
            changes[table] = removed, new
        counted = reduce(DataFrame.unionByName, [_changes(table, *rows) for table, rows in changes.items()])
        stored(row_counts(stored_tables(spark, version)).join(counted, "table_name").coalesce(1), report)
    return spark.read.parquet(report)


def _stage(spark: SparkSession, current: str, version: str, delivered: Deliveries,
           earlier: Deliveries | None) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Stores the rows behind the new tables.  Returns those behind the old
    ones, what comes in, and the ids of the stored orders that were delivered
    again.  These are few, so Spark can send them to the stored rows, which then
    needn't be shuffled."""
    if "staged" in names_in(spark, current):
        before = {name: spark.read.parquet(f"{current}/staged/{name}") for name in names_in(spark, f"{current}/staged")}
    elif earlier:
        before = {name: stored(rows, scratch_path(spark, name)) for name, rows in earlier.staged().items()}
    else:
        raise ValueError(f"the first deliveries to {current} need the earlier ones too")
    new = delivered.staged()
    orders = stored(new["orders"], scratch_path(spark, "orders"))
    replaced = stored(before["orders"].select("order_id").join(orders.select("order_id"), "order_id", "left_semi"), scratch_path(spark, "replaced"))
    rivals = before["orders"].join(replaced, "order_id", "left_semi")
    added = {"orders": current_versions(orders.unionByName(rivals))}
    added |= {name: new[name].join(before[name].select(*LINE), LINE, "left_anti").select(*before[name].columns) for name in ("reviews", "stock_list")}
    added = {name: stored(rows, scratch_path(spark, f"new-{name}")) for name, rows in added.items()}
    kept = before | {"orders": before["orders"].join(replaced, "order_id", "left_anti")}
    for name, rows in kept.items():
        rows.unionByName(added[name]).write.parquet(f"{version}/staged/{name}")
    return before, added, replaced


def _with_kept_ids(names: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Distinct names with their ids in ``dimension``; unknown ones are numbered
    after its greatest id, in order of name."""
    name = names.columns[0]
    names = stored(names.distinct(), scratch_path(names.sparkSession, name))
    known = dimension.select(F.col(name).alias("_known"), key)
    same = F.col(name).eqNullSafe(F.col("_known"))
    new = assign_surrogate_keys(names.join(known, same, "left_anti"), key, [name])
    return names.join(known, same).select(name, key).unionByName(_after(new, key, dimension))


def _after(rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """The numbered rows, moved behind the greatest ``key`` of ``table``."""
    return rows.withColumn(key, F.col(key) + F.coalesce(table.select(F.max(key)).scalar(), F.lit(0)))


def _store_dimensions(spark: SparkSession, version: str, old: dict[str, DataFrame]) -> None:
    """The dimensions of all staged rows.  A product's supplier is the one with
    the smallest name among those that listed it, which in a full build also
    has the lowest id."""
    orders, reviews, stock = (spark.read.parquet(f"{version}/staged/{name}") for name in ("orders", "reviews", "stock_list"))
    suppliers = _with_kept_ids(stock.where("supplier_name is not null").select("supplier_name"), old["dim_supplier"], "supplier_id")
    store_table(suppliers.withColumn("supplier_address", F.lit(None)), version, "dim_supplier")
    listed = stock.where("product_name is not null").groupBy("product_name").agg(F.min("supplier_name").alias("supplier_name"))
    supplied = listed.join(stored_table(spark, version, "dim_supplier"), "supplier_name").select("product_name", "supplier_id")
    products = _with_kept_ids(orders.select("product_name"), old["dim_product"], "product_id")
    store_table(products.join(supplied, "product_name", "left"), version, "dim_product")
    store_table(build_dim_customer(orders), version, "dim_customer")
    store_table(build_dim_time(orders, reviews.where("reason is null"), stock), version, "dim_time")


def _facts(old: dict[str, DataFrame], products: DataFrame, before: dict[str, DataFrame], added: dict[str, DataFrame],
           replaced: DataFrame) -> dict[str, tuple[DataFrame, DataFrame, DataFrame]]:
    """For each fact the stored rows that stay, those that go, and new ones."""
    sales = old["fact_sales"]
    facts = {"fact_sales": (sales.join(replaced, "order_id", "left_anti"), sales.join(replaced, "order_id", "left_semi"),
                            build_fact_sales(added["orders"], products))}
    spark = products.sparkSession
    unknown_before = stored(products.join(old["dim_product"], "product_id", "left_anti").select("product_name"), scratch_path(spark, "new-products"))
    gone = stored(old["dim_product"].join(products, "product_id", "left_anti").select("product_id"), scratch_path(spark, "gone-products"))
    for table, name, build, key in (("fact_feedback", "reviews", build_fact_feedback, "feedback_id"),
                                    ("fact_inventory", "stock_list", build_fact_inventory, "inventory_id")):
        rows = added[name].unionByName(before[name].join(unknown_before, "product_name", "left_semi").select(*added[name].columns))
        if name == "reviews":
            rows = rows.where("reason is null")
        facts[table] = (old[table].join(gone, "product_id", "left_anti"), old[table].join(gone, "product_id", "left_semi"),
                        _after(build(rows, products), key, old[table]))
    return facts


def _changes(table: str, removed: DataFrame, added: DataFrame) -> DataFrame:
    """The numbers of rows found only among ``added`` and only among
    ``removed``, repeats counted.  Products and suppliers keep their ids, so
    equal ids stand for equal names."""
    columns = [c for c in removed.columns if c not in ROW_IDS]
    both = removed.select(*columns, F.lit(-1).alias("_n")).unionByName(added.select(*columns, F.lit(1).alias("_n")))
    left = both.groupBy(*columns).agg(F.sum("_n").alias("_n"))
    total = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0))
    return left.agg(total(F.col("_n")).alias("added_rows"), total(-F.col("_n")).alias("removed_rows")).withColumn("table_name", F.lit(table))
