"""Continuous ingestion of the review feed with Structured Streaming.

Delivered lines are read from a landing folder in arrival order, reduced to
one row per (file_name, line_no) by a stateful ``dropDuplicates`` (so a line
redelivered in a later batch is dropped), parsed, and written per batch to
a staging folder; invalid lines go to a quarantine folder.  There is no
watermark: a line arriving long after its review date is still kept, and a
redelivery arriving any time later is still recognised.  Each batch is
written to a folder named by its batch id, so a batch replayed after a
restart overwrites its own output and the result has no loss or repeat.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.feedback import PARSED_COLUMNS, feedback_rejects, parse_feedback

FEED_SCHEMA = "file_name string, line_no int, received_at timestamp, feedback_json string"
#: Delivered files that are taken together.
BATCH_BYTES = 128 << 20


def _batch_writer(staging_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parse_feedback(batch).write.mode("overwrite").parquet(os.path.join(staging_path, f"batch={batch_id}"))
            feedback_rejects(batch).write.mode("overwrite").parquet(
                os.path.join(quarantine_path, f"batch={batch_id}")
            )
        finally:
            batch.unpersist()

    return write


def start_feedback_stream(spark: SparkSession, source_path: str, staging_path: str, quarantine_path: str,
                          checkpoint_path: str, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start ingesting Parquet files of delivered lines (``FEED_SCHEMA``)
    from ``source_path``, oldest file first.

    A batch takes files of ``BATCH_BYTES`` together, or ``files_per_batch``
    files.  Every batch opens the whole state and reports on each part of it,
    so many small batches cost far more than a few large ones."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    lines = (
        spark.readStream.schema(FEED_SCHEMA)
        .option(*limit)
        .parquet(source_path)
    )
    writer = (
        lines.dropDuplicates(["file_name", "line_no"])
        .writeStream.foreachBatch(_batch_writer(staging_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_staged_feedback(spark: SparkSession, staging_path: str) -> DataFrame:
    """The staged reviews written so far."""
    schema = "file_name string, line_no int, customer_id string, product_name string, rating int, " \
             "review_text string, feedback_date date, batch long"
    return spark.read.schema(schema).parquet(staging_path).select(*PARSED_COLUMNS)


def read_quarantined_feedback(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The invalid lines set aside so far, with their reason."""
    return spark.read.schema("file_name string, line_no int, reason string, batch long").parquet(
        quarantine_path
    ).select("file_name", "line_no", "reason")
