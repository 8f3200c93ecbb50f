"""The star schema as a set of DataFrames, and how to build it from staging."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.expressions import time_key
from shelfwise.operators.dimensions import (
    build_dim_customer,
    build_dim_product,
    build_dim_supplier,
    build_dim_time,
    supplier_product_map,
)
from shelfwise.operators.facts import (
    build_fact_feedback,
    build_fact_inventory,
    build_fact_inventory_from_counts,
    build_fact_sales,
)
from shelfwise.sources.versions import latest_version
from shelfwise.sources.warehouse_store import stored_tables


@dataclass
class Staging:
    """Typed staging rows: current sales, parsed reviews and dated stock
    lists (see :mod:`shelfwise.sources`).  ``inventory_counts`` optionally
    holds the weekly integer-id stock counts.  ``sales_stored`` says that the
    sales are read from storage, so that reading them again costs little."""

    sales: DataFrame
    feedback: DataFrame
    stock_list: DataFrame
    inventory_counts: DataFrame | None = None
    sales_stored: bool = False

    def frames(self) -> list[DataFrame]:
        return [df for df in (self.sales, self.feedback, self.stock_list, self.inventory_counts) if df is not None]


@dataclass
class Warehouse:
    """The seven warehouse tables, for instance as read back from storage.
    Product names are unique in ``dim_product``, so reports may aggregate by
    ``product_id``.  Reports accept this, a :class:`WarehouseBuild`
    or a :class:`ReportWarehouse`."""

    dim_customer: DataFrame
    dim_supplier: DataFrame
    dim_product: DataFrame
    dim_time: DataFrame
    fact_sales: DataFrame
    fact_feedback: DataFrame
    fact_inventory: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_names(self, rows: DataFrame) -> DataFrame:
        """Rows that have a ``product_id``, with its ``product_name``."""
        return rows.join(self.dim_product.select("product_id", "product_name"), "product_id")

    def product_suppliers(self) -> DataFrame:
        """product_id and supplier_name of the products that have a supplier."""
        return _product_suppliers(self.dim_product, self.dim_supplier)


def _product_suppliers(dim_product: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    return dim_product.join(dim_supplier, "supplier_id").select("product_id", "supplier_name")


def open_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """The warehouse stored at ``path``, ready for every report."""
    return Warehouse(**stored_tables(spark, latest_version(spark, path)))


class ReportWarehouse:
    """The facts straight from staging, for reports that need no stored ids.

    Product names are unique, so here a name is its own ``product_id``.
    Nothing is numbered, copied or joined to find a sale's product; reviews
    and stock are matched with the names that were sold."""

    def __init__(self, staging: Staging):
        self._staging = staging

    @cached_property
    def _sold(self) -> DataFrame:
        names = self._staging.sales.where("product_name is not null").select("product_name").distinct()
        return names.withColumn("product_id", F.col("product_name"))

    @cached_property
    def fact_sales(self) -> DataFrame:
        sales = self._staging.sales.where("product_name is not null and order_date is not null")
        return sales.select("order_id", "customer_id", F.col("product_name").alias("product_id"),
                            time_key(F.col("order_date")).alias("time_id"), "quantity_sold", "sales_revenue")

    @cached_property
    def fact_feedback(self) -> DataFrame:
        return build_fact_feedback(self._staging.feedback, self._sold, with_ids=False)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return build_fact_inventory(self._staging.stock_list, self._sold, with_ids=False)

    def with_names(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("product_name", F.col("product_id"))

    def product_suppliers(self) -> DataFrame:
        """Supplier ids follow the order of names, so the product's lowest id
        belongs to its smallest name."""
        listed = self._staging.stock_list.where("product_name is not null and supplier_name is not null")
        return listed.groupBy(F.col("product_name").alias("product_id")).agg(F.min("supplier_name").alias("supplier_name"))


class WarehouseBuild:
    """Builds each table on first use and keeps it, so a report that reads
    three tables never pays for numbering the other four."""

    def __init__(self, staging: Staging, with_ids: bool, inventory_from_counts: bool):
        self._staging = staging
        self._with_ids = with_ids
        self._from_counts = inventory_from_counts and staging.inventory_counts is not None

    @cached_property
    def _sales(self) -> DataFrame:
        """Sales staging, checkpointed when the sales fact is first built.
        Finding the current version of each order costs a full shuffle, and
        the product ids and the fact both read it; tables built afterwards
        reuse the checkpoint.  A caller that never reads the sales fact
        (the stock reports) never pays for writing it."""
        return self._staging.sales if self._staging.sales_stored else self._staging.sales.checkpoint(eager=True)

    def _sales_source(self) -> DataFrame:
        return self.__dict__.get("_sales", self._staging.sales)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return build_dim_supplier(self._staging.stock_list)

    @cached_property
    def dim_product(self) -> DataFrame:
        suppliers = supplier_product_map(self._staging.stock_list, self.dim_supplier)
        return build_dim_product(self._sales_source(), suppliers)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return build_dim_customer(self._sales_source())

    @cached_property
    def dim_time(self) -> DataFrame:
        st = self._staging
        return build_dim_time(self._sales_source(), st.feedback, st.stock_list)

    @cached_property
    def fact_sales(self) -> DataFrame:
        sales = self._sales
        return build_fact_sales(sales, self._product_keys)

    @cached_property
    def fact_feedback(self) -> DataFrame:
        return build_fact_feedback(self._staging.feedback, self._product_keys, with_ids=self._with_ids)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        st = self._staging
        if self._from_counts:
            return build_fact_inventory_from_counts(st.inventory_counts, st.stock_list, self._product_keys,
                                                    with_ids=self._with_ids)
        return build_fact_inventory(st.stock_list, self._product_keys, with_ids=self._with_ids)

    def with_names(self, rows: DataFrame) -> DataFrame:
        """Rows that have a ``product_id``, with its ``product_name``."""
        return rows.join(self._product_keys, "product_id")

    def product_suppliers(self) -> DataFrame:
        return _product_suppliers(self.dim_product, self.dim_supplier)

    @cached_property
    def _product_keys(self) -> DataFrame:
        """Product ids by name.  Facts need only these two columns, which do
        not depend on the supplier mapping, so the supplier dimension is
        built only when a caller asks for it or for ``dim_product``."""
        if "dim_product" in self.__dict__:
            return self.dim_product.select("product_id", "product_name")
        return build_dim_product(self._sales_source()).select("product_id", "product_name")

    def tables(self) -> dict[str, DataFrame]:
        self._sales  # found once, before anything reads it
        return {f.name: getattr(self, f.name) for f in fields(Warehouse)}


def build_warehouse(staging: Staging, with_ids: bool = True, inventory_from_counts: bool = False) -> WarehouseBuild:
    """Load dimensions, then facts, from staging.

    Tables are built on first use.  The product ids are numbered once (an
    eager, checkpointed job) and shared by every fact.  ``with_ids=False``
    skips numbering the review and stock facts, which no report reads.
    """
    return WarehouseBuild(staging, with_ids, inventory_from_counts)
