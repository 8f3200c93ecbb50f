"""Exact search for the vectors with the highest inner products.

Vectors are laid out by dimension.  Scores grow block of dimensions by block;
after each block a bound on what the remaining dimensions can add drops the
candidates that can't reach a query's best scores any more, and the
survivors are moved together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Queries that are searched for in one pass over all vectors; they are broadcast.
QUERIES_A_PASS = 32_768
#: Dimensions whose products are added before candidates are dropped.
BLOCK = 16
#: Vectors in a column layout at once.
CANDIDATES = 4_096


def quantise(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """Components as floor(scale * x).  Vectors that are null or empty, or
    hold a null or non-finite component, are left out."""
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & usable).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )


def top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but
    its own.

    Both inputs have ``id`` (unique) and ``vector`` (whole numbers, equally
    many in both).  Ties go to the smaller id; fewer vectors than ``k`` give
    fewer rows, and an empty input gives none.  Queries are taken in passes of
    bounded size, each over all vectors.
    """
    passes = -(-queries.count() // (QUERIES_A_PASS // 2))
    part = F.pmod(F.xxhash64("id"), F.lit(max(passes, 1)))
    found = [_one_pass(spark, vectors, queries.where(part == n), k) for n in range(passes)]
    schema = "query_id long, id long, score long"
    scores = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _one_pass(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    rows = queries.toArrow()
    shared = spark.sparkContext.broadcast((rows.column("id").to_numpy(), _matrix(rows.column("vector").combine_chunks())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted = shared.value
        best = _Best(ids, wanted, k)
        for batch in batches:
            for start in range(0, batch.num_rows, CANDIDATES):
                piece = batch.slice(start, CANDIDATES)
                best.add(piece.column(0).to_numpy(), _matrix(piece.column(1)))
        yield best.rows()

    schema = StructType([StructField(name, LongType()) for name in ("query_id", "id", "score")])
    return vectors.select("id", "vector").mapInArrow(run, schema)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as columns: a row for each dimension."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.ascontiguousarray(values.reshape(len(column), -1).T) if len(column) else np.empty((0, 0))


class _Best:
    """The best scores so far of every query of a pass.

    Whole numbers below 2**53 are exact in double precision, so block
    products use the fast floating-point routines.
    """

    def __init__(self, ids: np.ndarray, wanted: np.ndarray, k: int):
        self.ids, self.wanted, self.k = ids, wanted, k
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.cuts = range(0, len(wanted), BLOCK)
        self.mass = [np.sqrt((wanted[cut:] ** 2).sum(0)) for cut in self.cuts]

    def add(self, ids: np.ndarray, columns: np.ndarray) -> None:
        mass = [np.sqrt((columns[cut:] ** 2).sum(0)) for cut in self.cuts]
        for start in range(0, len(self.ids), 512):
            self._add(slice(start, start + 512), ids, columns, mass)

    def _add(self, some: slice, ids: np.ndarray, columns: np.ndarray, mass: list[np.ndarray]) -> None:
        wanted, least = self.wanted[:, some], self.score[some, -1]
        alive = np.arange(len(ids))
        scores = np.zeros((wanted.shape[1], len(ids)))
        for n, cut in enumerate(self.cuts):
            # What is left can add at most the product of the remaining lengths.
            reach = scores + np.outer(self.mass[n][some], mass[n][alive]) * (1 + 1e-9)
            stay = (reach >= least[:, None]).any(0)
            if not stay.all():
                alive, scores = alive[stay], scores[:, stay]
            if not len(alive):
                return
            scores = scores + wanted[cut : cut + BLOCK].T @ columns[cut : cut + BLOCK, alive]
        scores[self.ids[some][:, None] == ids[alive][None, :]] = -np.inf
        for row in np.flatnonzero((scores >= least[:, None]).any(1)):
            q = some.start + row
            better = np.flatnonzero(scores[row] >= self.score[q, -1])
            score = np.concatenate([self.score[q], scores[row, better]])
            found = np.concatenate([self.found[q], ids[alive[better]]])
            order = np.lexsort((found, -score))[: self.k]
            self.score[q], self.found[q] = score[order], found[order]

    def rows(self) -> pa.RecordBatch:
        row, place = np.nonzero(np.isfinite(self.score))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[row]), pa.array(self.found[row, place]), pa.array(self.score[row, place].astype(np.int64))], ["query_id", "id", "score"]
        )
