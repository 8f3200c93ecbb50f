"""A text corpus made ready for training, stage by stage.

Each stage takes the documents that the one before kept.  All but the last
return documents with the columns that they had; the last returns the packed
sequences.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import language_id, packing, quality_rules, shingle_join, surrogates
from shelfwise.llm.jobs import vocabulary_path
from shelfwise.session import read_table, scratch_path, short_lived_scratch, stored


def _numbered(spark: SparkSession, docs: DataFrame, row: str) -> DataFrame:
    """Documents with the place of each in its file, which stays the same
    however often they are read, so no numbered copy is needed."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn(row, place)
    except AnalysisException:  # they don't come from Parquet files
        return stored(docs, scratch_path(spark, "documents")).withColumn(row, place)


def _without(spark: SparkSession, docs: DataFrame, judge: Callable[[DataFrame], DataFrame], rejected: Column) -> DataFrame:
    """Documents but for the rejected.

    Ids may be missing or repeated, so each row is judged by itself: ``judge``
    gets the id and the row's place as ``doc_id``, in whose order missing ids
    come last.  The rejected are stored first, so that Spark knows whether
    they are few enough to be sent to the documents, and what the judge wrote
    on the way is removed.
    """
    path, row = scratch_path(spark, "rejected"), "_" * (1 + max(map(len, docs.columns)))
    rows = _numbered(spark, docs, row)
    own = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    with short_lived_scratch(spark):
        judge(rows.withColumn("doc_id", own)).where(rejected).select(F.col("doc_id.row").alias(row)).write.parquet(path)
    return rows.join(spark.read.parquet(path), row, "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language is clear.  Null and empty texts have none."""
    nothing = F.lit(None).cast("string")

    def judge(rows: DataFrame) -> DataFrame:
        items = rows.select("doc_id", "text", F.lower("lang").alias("declared"), F.col("source").alias("host"), nothing.alias("domain"), nothing.alias("suffix"))
        return language_id.identify(spark, items)

    return _without(spark, docs, judge, ~F.col("accepted"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that pass the latest quality policy."""
    return _without(spark, docs, quality_rules.ledger, ~quality_rules.passes())


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies,
    and one row of it."""
    return _without(spark, docs, lambda rows: shingle_join.near_copy_groups(spark, rows), F.col("doc_id.row") != F.col("component_id.row"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts surrogates in the place of personal data and counts characters anew."""
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    changed = surrogates.replace_entities(spark, docs, key)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of all documents into training sequences."""
    return packing.pack_documents(spark, docs, vocabulary_path())


STAGES = [
    ("language", known_language),
    ("quality rules", good_quality),
    ("near copies", one_of_each_group),
    ("personal data", no_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
