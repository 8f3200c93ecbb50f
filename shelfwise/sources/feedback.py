"""The review feed: one JSON document per delivered line.

Lines are parsed with ``from_json`` into string fields, then typed with
strict casts, so no row passes through Python.  Field names are matched
exactly and case-sensitively; a key given twice counts by its last value.
A line that is not a JSON object, or whose rating or date does not convert,
is set aside with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELDS = "Customer_ID:string,Product_ID:string,Rating:string,Review_Text:string,Feedback_Date:string"
_RATING = r"^[+-]?[0-9]+$"
_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ].*)?$"
# What stands before a number, with whole texts passed over, and the number.
# Matches follow on each other, so a malformed number ends the search and stays
# for the parser to judge.
_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,}\]])"
)

PARSED_COLUMNS = ["file_name", "line_no", "customer_id", "product_name", "rating", "review_text", "feedback_date"]


def read_feedback_raw(feed: DataFrame) -> DataFrame:
    """Each delivered file line once: redeliveries and repeated rows collapse
    to one row per (file_name, line_no) with its earliest delivery time."""
    return feed.groupBy("file_name", "line_no").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("feedback_json", "received_at").alias("feedback_json"),
    )


def _numbers_as_written(line: Column) -> Column:
    """The line with each number outside of texts put in quotes.  A JSON
    parser would hand on 12.50 as 12.5 and cut long decimals.  Only lines that
    may hold such a number are rewritten."""
    return F.when(line.rlike(r":\s*-?[0-9]+[.eE]"), F.regexp_replace(line, _NUMBER, '$1"$2"')).otherwise(line)


def judge_feedback(raw: DataFrame) -> DataFrame:
    """Every line with its parsed values and the ``reason`` to set it aside,
    NULL if there is none."""
    # The line is parsed as the first of two array elements.  Whatever follows
    # its object either breaks the array or changes the number of elements.
    pair = F.from_json(
        F.concat(F.lit("["), _numbers_as_written(F.col("feedback_json")), F.lit(",null]")), f"array<struct<{_FIELDS}>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    is_object = F.col("feedback_json").rlike(r"^\s*\{") & (F.size("_pair") == 2) & F.col("_doc").isNotNull()
    rating_text = F.col("_doc.Rating")
    rating = F.when(rating_text.rlike(_RATING), rating_text.try_cast("int"))
    date_text = F.col("_doc.Feedback_Date")
    feedback_date = F.regexp_extract(date_text, _DATE, 1).try_cast("date")
    reason = (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit("not_object"))
        .when(rating_text.isNotNull() & rating.isNull(), F.lit("rating"))
        .when(date_text.isNotNull() & feedback_date.isNull(), F.lit("date"))
    )
    record = F.struct(
        F.col("file_name"),
        F.col("line_no"),
        F.col("_doc.Customer_ID").alias("customer_id"),
        F.col("_doc.Product_ID").alias("product_name"),
        rating.alias("rating"),
        F.col("_doc.Review_Text").alias("review_text"),
        feedback_date.alias("feedback_date"),
        reason.alias("reason"),
    )
    # Unpacking one struct with inline keeps a later filter on the reason
    # above the Generate, so each document is parsed once.
    return raw.withColumn("_pair", pair).withColumn("_doc", F.try_element_at("_pair", F.lit(1))).select(F.inline(F.array(record)))


def parse_feedback(raw: DataFrame) -> DataFrame:
    """Typed review staging, one row per valid line of ``read_feedback_raw``.

    ``rating`` is an integer or a string holding a signed integer, in 32
    bits, with no range check.  ``feedback_date`` is a string starting
    yyyy-mm-dd, optionally followed by 'T' or a space and an ignored time.
    A missing or null field gives NULL.  Texts are not trimmed; a number in
    the place of a text is kept as written.
    """
    return judge_feedback(raw).where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def feedback_rejects(raw: DataFrame) -> DataFrame:
    """Lines that ``parse_feedback`` sets aside, with the first reason of
    ``not_object``, ``rating`` and ``date``."""
    return judge_feedback(raw).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


# Reference SQL (DuckDB).
READ_FEEDBACK_RAW_SQL = """
select file_name, line_no, min(received_at) as received_at, arg_min(feedback_json, received_at) as feedback_json
from feedback_raw
group by file_name, line_no
"""
