"""One leading spelling for each product name."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _plain_name(name: str) -> str:
    return " ".join(unicodedata.normalize("NFC", name.lower()).split())


def conform_product_names(sales: DataFrame, feedback: DataFrame, stock_list: DataFrame) -> DataFrame:
    """Every spelling of a product name with the one that leads it, so that
    sales, reviews and stock of a product can be joined.

    Spellings belong together if they are equal once in lower case, in Unicode
    normal form C, and with each run of white space as one space and none at
    the ends.  The spelling on most sales leads, the smallest on a tie.  NULL
    names are left out.

    Rows are counted per spelling first.  Python only sees the distinct
    spellings, for the normal form, which Spark has no function for.
    """
    sources = {"sales_rows": sales, "review_rows": feedback, "stock_rows": stock_list}
    counted = [
        rows.where("product_name is not null").groupBy("product_name")
        .agg(*[F.count(F.lit(1) if column == own else F.lit(None)).alias(column) for column in sources])
        for own, rows in sources.items()
    ]
    spellings = reduce(DataFrame.unionByName, counted).groupBy("product_name").agg(*[F.sum(c).alias(c) for c in sources])

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(_plain_name)

    leaders = Window.partitionBy("plain").orderBy(F.desc("sales_rows"), "product_name")
    return spellings.withColumn("plain", plain("product_name")).select(
        "product_name", F.first("product_name").over(leaders).alias("leading_name"), *sources
    )
