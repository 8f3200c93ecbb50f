"""Feeds landed as files, and feeds whose lines are judged once.

A line is accepted or set aside in one pass: the judged lines are stored in
two folders, typed rows and rejects, and both are read from there.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import scratch_path, stored
from shelfwise.sources import csv_lines, feedback
from shelfwise.sources.versions import latest_version, new_version, qualified, remove_folder


class Feed(NamedTuple):
    """Where a feed's files lie, how its lines are judged, and its columns."""

    folder: str
    judge: Callable[[DataFrame], DataFrame]
    columns: list[str]


FEEDS = {
    "sales_export": Feed("exports/", csv_lines.judge_sales_export, csv_lines.SALES_EXPORT_COLUMNS),
    "feedback": Feed("landing/feedback/", lambda lines: feedback.judge_feedback(lines.withColumnRenamed("line", "feedback_json")), feedback.PARSED_COLUMNS),
    "stock_list": Feed("stock/", csv_lines.judge_stock_list, csv_lines.STOCK_LIST_COLUMNS),
    "inventory": Feed("inventory/", csv_lines.judge_inventory, csv_lines.INVENTORY_COLUMNS),
}


def split_once(judged: DataFrame, columns: list[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Store judged lines at ``path`` and return the accepted rows and the
    rejects, without judging a line twice."""
    judged = judged.withColumn("accepted", F.col("reason").isNull())
    judged.write.partitionBy("accepted").parquet(path)
    return _split(judged.sparkSession.read.schema(judged.schema).parquet(path), columns)


def _split(lines: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    accepted = F.col("accepted").cast("boolean")
    return lines.where(accepted).select(*columns), lines.where(~accepted).drop("accepted")


def _source(file_name: Column) -> Column:
    return F.coalesce(*[F.when(file_name.startswith(feed.folder), source) for source, feed in FEEDS.items()])


def numbered_lines(text: DataFrame, root: str, scratch: str) -> DataFrame:
    """``source``, ``file_name``, ``line_no`` from 1 and ``line`` of text files.

    ``text`` has the lines as Spark's text source reads them from the folder
    ``root``.  Spark cuts large files into blocks that different tasks read,
    so a line is first numbered inside its block and then moved behind the
    lines of the blocks before it.  The lines are stored at ``scratch`` in
    between, one folder for each source: read again, files might be cut
    elsewhere.  The blocks are stored too, so that Spark knows how few they are
    and sends them to the lines instead of shuffling these.
    """
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    name = F.substring(path, len(root) + 2, 1 << 20)
    found = text.select(
        _source(name).alias("source"), name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"),
    ).where("source is not null")
    found.write.partitionBy("source").parquet(f"{scratch}/lines")
    lines = text.sparkSession.read.schema(found.schema).parquet(f"{scratch}/lines")
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(lines.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift")), f"{scratch}/blocks")
    return lines.join(blocks, ["file_name", "block"]).select("source", "file_name", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line")


def load_source_files(spark: SparkSession, folder: str, target: str, overwrite: bool = False) -> DataFrame:
    """Load all feeds from the text files below ``folder`` and account for
    every file, also for those without a line.

    A feed is known by its subfolder (see ``FEEDS``); other files are left
    alone.  Only a line feed ends a line.  The typed rows and the rejected
    lines are stored below ``target`` as one new version (see
    :func:`read_landed`).  Returns, for each file, ``line_count`` with headers
    and empty lines, ``accepted_rows`` and ``rejected_lines``.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    root = qualified(spark, folder)
    # Spark lists the files itself, but reads no line of an empty one.
    names = [re.sub("^file:/+", "file:/", unquote(url))[len(root) + 1 :] for url in text.inputFiles()]
    files = spark.createDataFrame([(name,) for name in names], "file_name string").select(_source(F.col("file_name")).alias("source"), "file_name")
    scratch = scratch_path(spark, "landed-lines")
    counts = []
    try:
        with new_version(spark, target, overwrite) as version:
            lines = numbered_lines(text, root, scratch)
            for source, feed in FEEDS.items():
                own = lines.where(F.col("source") == source)
                for kind, rows in zip(("accepted_rows", "rejected_lines"), split_once(feed.judge(own), feed.columns, f"{version}/{source}")):
                    counts.append(rows.select("file_name", F.lit(kind).alias("kind")))
            total = stored(lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count")), f"{version}/line_counts")
    finally:
        remove_folder(spark, scratch)
    kinds = ["accepted_rows", "rejected_lines"]
    per_file = reduce(DataFrame.unionByName, counts).groupBy("file_name").pivot("kind", kinds).count()
    return (
        files.where("source is not null").join(total, "file_name", "left").join(per_file, "file_name", "left")
        .select("source", "file_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("line_count", *kinds)])
    )


def read_landed(spark: SparkSession, target: str, source: str) -> tuple[DataFrame, DataFrame]:
    """The typed rows of a feed as last loaded, and its rejected lines with
    file, line number and reason."""
    lines = spark.read.parquet(f"{latest_version(spark, target)}/{source}")
    return _split(lines, FEEDS[source].columns)
