"""Ready-made jobs over a folder of corpus tables.

Each takes a session and a folder that holds ``documents``, ``embeddings``,
``labels`` and ``pages`` as ``<name>.parquet``.  The folder of tokenizer
vocabularies comes from the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import byte_pairs, language_id, language_model, packing, quality_model, quality_rules, shingle_join, surrogates, topk_search, toxicity, whitening
from shelfwise.session import read_table


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    vectors = topk_search.quantise(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    found = topk_search.top_k(spark, vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and of the text decoded from them."""
    encoded = byte_pairs.encode_texts(read_table(spark, tables_dir, "documents"), vocabulary_path())
    return encoded.select(
        "doc_id",
        F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return packing.pack_documents(spark, read_table(spark, tables_dir, "documents"), vocabulary_path())


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the latest policy's verdict for every document."""
    rows = quality_rules.ledger(read_table(spark, tables_dir, "documents"))
    return rows.withColumn("base_failed", ~quality_rules.passes("base")).withColumn("kept", quality_rules.passes())


def _held_out(parts: int, part: int) -> Column:
    """Documents whose labels are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _verdict(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic; a fifth of the labels is held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _held_out(5, 0)
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return _verdict(toxicity.score(spark, docs, model), held_out)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a third of the labels is held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _held_out(3, 1)
    return _verdict(quality_model.score(spark, docs, read_table(spark, tables_dir, "labels").where(~held_out)), held_out)


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model learned from nine tenths of them."""
    held_out = _held_out(10, 0)
    return language_model.score(spark, read_table(spark, tables_dir, "documents"), ~held_out).withColumn("held_out", held_out)


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every web page.

    A document's declared language is its ``lang`` and its host the source; a
    page declares its own in the markup.  ``doc_id`` or ``page_id`` is null.
    """
    nothing = F.lit(None).cast("string")
    docs = read_table(spark, tables_dir, "documents").select(
        F.struct(F.col("doc_id"), F.lit(None).cast("long").alias("page_id")).alias("item"),
        "text", F.lower("lang").alias("declared"), F.col("source").alias("host"), nothing.alias("domain"), nothing.alias("suffix"),
    )
    host, domain, suffix = language_id.web_address("url")
    declared = F.lower(F.substring(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z]{2})", 1), 1, 2))
    pages = read_table(spark, tables_dir, "pages").select(
        F.struct(F.lit(None).cast("long").alias("doc_id"), F.col("page_id")).alias("item"),
        language_id.page_text("html").alias("text"), declared.alias("declared"), host.alias("host"), domain.alias("domain"), suffix.alias("suffix"),
    )
    return language_id.identify(spark, docs.unionByName(pages), id_column="item").select("item.*", "language", "probability", "accepted")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with surrogates for personal data.  Without a key in
    SURROGATE_KEY, each run has surrogates of its own."""
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return surrogates.replace_entities(spark, read_table(spark, tables_dir, "documents"), key)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's shingle set and the group of near copies it belongs to."""
    return shingle_join.near_copy_groups(spark, read_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 main components of every vector, uncorrelated and of variance 1."""
    vectors = topk_search.quantise(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", scale=64)
    shifted = vectors.withColumn("vector", F.transform("vector", lambda x: x + 1_000_000))
    return whitening.whiten(spark, shifted, k=16).withColumnRenamed("id", "vec_id")
