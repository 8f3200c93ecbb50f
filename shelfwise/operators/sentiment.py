"""Sentiment of written reviews, learned from those with a star rating.

Words are hashed into a fixed number of features, so the model has the same
size for any number of reviews and each task gets a copy of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import scratch_path, stored
from shelfwise.sources.versions import remove_folder

SENTIMENTS = ["negative", "neutral", "positive"]
FEATURES = 1 << 18
#: Reviews are judged in as many parts, each by a model of the other parts.
PARTS = 3
# Runs of letters and digits, and each other sign by itself: emoji speak too.
_WORD = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\p{Z}\s]"


def meaning() -> Column:
    """0, 1 or 2 for the sentiment that a rating from 1 to 5 stands for."""
    rating = F.col("rating")
    return F.when(rating.between(1, 2), 0.0).when(rating == 3, 1.0).when(rating.between(4, 5), 2.0)


def train(reviews: DataFrame) -> PipelineModel:
    """A model of the words in reviews rated 1 to 5; other ratings teach
    nothing.  Each sentiment also gets an empty review, so that all three are
    known however few reviews there are."""
    rated = reviews.select("review_text", meaning().alias("label")).where("label is not null")
    empty = reviews.sparkSession.createDataFrame([("", float(n)) for n in range(len(SENTIMENTS))], rated.schema)
    return Pipeline(stages=[
        RegexTokenizer(gaps=False, pattern=_WORD, inputCol="review_text", outputCol="_words"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_features"),
        NaiveBayes(smoothing=0.1, featuresCol="_features", predictionCol="_sentiment"),
    ]).fit(rated.unionByName(empty))


def judge(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """The reviews with their ``sentiment``, judged from the whole text alone.
    Letter case and white space don't matter."""
    names = F.array(*map(F.lit, SENTIMENTS))
    return model.transform(reviews).withColumn("sentiment", names[F.col("_sentiment").cast("int")]).select(*reviews.columns, "sentiment")


def review_sentiment(feedback: DataFrame, path: str) -> DataFrame:
    """``sentiment`` of every parsed review that has a text.

    No review is judged by a model that learned from it, nor from another with
    the same text.  A model of all reviews is stored at ``path/model`` for
    reviews to come (``PipelineModel.load``, then :func:`judge`), and the share
    of right answers on the rated reviews at ``path/accuracy``.
    """
    spark = feedback.sparkSession
    part = F.pmod(F.xxhash64(F.lower(F.regexp_replace("review_text", r"[\p{Z}\s]+", ""))), F.lit(PARTS))
    written = feedback.where(F.col("review_text").rlike(r"[^\p{Z}\s]")).select("file_name", "line_no", "rating", "review_text", part.alias("part"))
    scratch = scratch_path(spark, "reviews")
    try:
        reviews = stored(written, scratch)
        judged = stored(reduce(DataFrame.unionByName, [
            judge(reviews.where(F.col("part") == n), train(reviews.where(F.col("part") != n))) for n in range(PARTS)
        ]).select("file_name", "line_no", "rating", "sentiment"), f"{path}/judged")
        train(reviews).write().save(f"{path}/model")
    finally:
        remove_folder(spark, scratch)
    rated = judged.where(meaning().isNotNull())
    right = F.array_position(F.array(*map(F.lit, SENTIMENTS)), F.col("sentiment")) == meaning() + 1
    rated.agg(F.count(F.lit(1)).alias("rated_reviews"), F.avg(right.cast("int")).alias("right_share")).write.parquet(f"{path}/accuracy")
    return judged
