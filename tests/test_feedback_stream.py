"""The review feed as a stream of delivered files."""

from pyspark.sql import functions as F

from shelfwise.streaming.feedback_stream import FEED_SCHEMA, read_quarantined_feedback, read_staged_feedback, start_feedback_stream


def test_small_files_are_taken_together(spark, tmp_path):
    # Made-up lines, each in a file of its own; then some of them again with a new one.
    landing, staging, quarantine, checkpoint = (str(tmp_path / name) for name in ("landing", "staging", "quarantine", "checkpoint"))
    line = F.when(F.col("id") % 4 > 0, '{"Rating":5}').otherwise("broken")
    for first, last in ((0, 6), (4, 7)):
        lines = spark.range(first, last, 1, last - first).select(
            F.lit("f").alias("file_name"), F.col("id").cast("int").alias("line_no"), F.lit("2024-01-01").cast("timestamp").alias("received_at"), line.alias("feedback_json"))
        lines.select(*[c.split()[0] for c in FEED_SCHEMA.split(", ")]).write.mode("append").parquet(landing)
        start_feedback_stream(spark, landing, staging, quarantine, checkpoint).awaitTermination()
    assert len(list((tmp_path / "staging").glob("batch=*"))) == 2
    assert sorted(r["line_no"] for r in read_staged_feedback(spark, staging).collect()) == [1, 2, 3, 5, 6]
    assert sorted(r["line_no"] for r in read_quarantined_feedback(spark, quarantine).collect()) == [0, 4]
