"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import scratch_path


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that its edges lead to.

    ``edges`` has the columns ``a`` and ``b``, which aren't null.  Every round
    ties each node's neighbours to the smallest of them, first the larger
    ones, then the smaller; the graph ends as stars after a number of rounds
    that grows with the logarithm of its size.  Each round is written below
    the shared checkpoint folder.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        path = scratch_path(spark, "edges")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = larger.unionByName(least.where("a != least").select("a", F.col("least").alias("b"))).distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("least"))
        smaller = tied.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
