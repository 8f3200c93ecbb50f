"""Sentiment of reviews, judged by models that didn't learn from them."""

from collections import Counter

from pyspark.ml import PipelineModel

import shelfwise.jobs as jobs
from shelfwise.operators.sentiment import judge, review_sentiment
from shelfwise.session import scratch_path

SCHEMA = "file_name string, line_no int, rating int, review_text string"
MEANS = {1: "negative", 2: "negative", 3: "neutral", 4: "positive", 5: "positive"}


def test_most_rated_reviews_are_judged_right(spark, sf001):
    path = scratch_path(spark, "sentiment")
    feedback = jobs.parse_feedback(spark, sf001)
    rows = review_sentiment(feedback, path).collect()
    written = [r for r in feedback.collect() if (r["review_text"] or "").strip()]
    assert Counter((r["file_name"], r["line_no"], r["rating"]) for r in rows) == Counter((r["file_name"], r["line_no"], r["rating"]) for r in written)
    rated = [MEANS[r["rating"]] == r["sentiment"] for r in rows if r["rating"] in MEANS]
    assert sum(rated) >= 0.9 * len(rated)
    assert tuple(spark.read.parquet(f"{path}/accuracy").first()) == (len(rated), sum(rated) / len(rated))
    # Made-up later reviews: case and white space around a text change nothing.
    texts = ["Would buy again.", "  WOULD BUY AGAIN. \n", "Arrived damaged. " * 2000, "Qualité médiocre."]
    later = spark.createDataFrame([("f", n, None, text) for n, text in enumerate(texts)], SCHEMA)
    found = [r["sentiment"] for r in judge(later, PipelineModel.load(f"{path}/model")).orderBy("line_no").collect()]
    assert found == ["positive", "positive", "negative", "negative"]


def test_few_and_odd_reviews(spark):
    rows = [("f", 1, 9, "fine"), ("f", 2, None, "👍"), ("f", 3, 5, " \n "), ("f", 4, 1, None), ("f", 4, 1, "bad")]
    feedback = spark.createDataFrame(rows, SCHEMA)
    judged = review_sentiment(feedback, scratch_path(spark, "sentiment")).collect()
    assert sorted(r["line_no"] for r in judged) == [1, 2, 4] and all(r["sentiment"] in MEANS.values() for r in judged)
    assert review_sentiment(feedback.limit(0), scratch_path(spark, "sentiment")).count() == 0
