"""Whitening of vectors: projected on their main components, centred and
scaled so that the components don't correlate and each has variance 1.

The covariance is added up over all tasks.  Its matrix has as many rows as a
vector has entries, however many vectors there are, so it is decomposed on the
driver: brought to tridiagonal form by Householder reflections, eigenvalues by
bisection on Sturm counts, eigenvectors by inverse iteration.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from shelfwise.llm.texts import batch_of
from shelfwise.session import scratch_path, stored

#: Eigenvalues closer than this share of the largest count as one cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Main diagonal, side diagonal and orthogonal ``q`` of a symmetric matrix
    ``q @ t @ q.T`` with tridiagonal ``t``, by Householder reflections."""
    a, n = matrix.astype(float), len(matrix)
    q, side = np.eye(n), np.zeros(max(n - 1, 0))
    for k in range(n - 1):
        mirror = a[k + 1 :, k].copy()
        side[k] = mirror[0] if not mirror[1:].any() else -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= side[k]
        if length := np.linalg.norm(mirror):
            mirror /= length
            rest = a[k + 1 :, k + 1 :]
            image = rest @ mirror
            image -= (mirror @ image) * mirror
            rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), side, q


def largest_eigenvalues(main: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a tridiagonal matrix, falling, by halving
    intervals.  The number of negative terms of the Sturm sequence at x is the
    number of eigenvalues below x."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low, high = np.full(k, (main - reach).min()), np.full(k, (main + reach).max())
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    below = len(main) - np.arange(1, k + 1)  # eigenvalues smaller than the wanted one
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        count, term = np.zeros(k, int), np.ones(k)
        for diagonal, square in zip(main, np.append(0, side**2)):
            term = diagonal - middle - square / term
            term[np.abs(term) < tiny] = -tiny
            count += term < 0
        low, high = np.where(count > below, low, middle), np.where(count > below, middle, high)


def _solve(main: np.ndarray, side: np.ndarray, value: float, right: np.ndarray, smallest: float) -> np.ndarray:
    """The solution x of (t - value) x = right for a tridiagonal t, by
    elimination with row exchange."""
    n = len(main)
    rows, x = np.zeros((n + 1, 3)), np.append(right, [0.0, 0.0])
    row = np.array([main[0] - value, side[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        below = np.array([side[i], main[i + 1] - value, side[i + 1] if i + 2 < n else 0.0])
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(row[0]) < smallest:
            row[0] = smallest
        factor = below[0] / row[0]
        rows[i] = row
        row = np.array([below[1] - factor * row[1], below[2] - factor * row[2], 0.0])
        x[i + 1] -= factor * x[i]
    rows[n - 1] = [row[0] if abs(row[0]) >= smallest else smallest, 0.0, 0.0]
    for i in reversed(range(n)):
        x[i] = (x[i] - rows[i, 1] * x[i + 1] - rows[i, 2] * x[i + 2]) / rows[i, 0]
    return x[:n]


def eigenvectors(main: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of a tridiagonal matrix by inverse
    iteration.  Vectors of close eigenvalues are kept at right angles."""
    largest = max(np.abs(main).max(), np.abs(side).max(initial=0.0))
    smallest = max(largest, 1.0) * np.finfo(float).eps
    random, found, start = np.random.default_rng(0), np.zeros((len(main), len(values))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * largest:
            start = k
        vector = random.standard_normal(len(main))
        for _ in range(5):
            vector = _solve(main, side, value, vector / np.linalg.norm(vector), smallest)
            for _ in range(2):
                vector -= found[:, start:k] @ (found[:, start:k].T @ vector)
        found[:, k] = vector / np.linalg.norm(vector)
    return found


def main_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues and their unit eigenvectors (columns), but
    for directions without any variance."""
    main, side, q = tridiagonal(covariance)
    values = largest_eigenvalues(main, side, min(k, len(main)))
    values = values[values > len(main) * np.finfo(float).eps * np.trace(covariance)]
    return values, q @ eigenvectors(main, side, values)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _added_up(vectors: DataFrame, cells: Callable[[np.ndarray], np.ndarray], like: np.dtype) -> np.ndarray:
    """The sum of ``cells`` over all batches of vectors.  Each task sends one
    row for each cell, and Spark sums these by cell, so no task gets more than
    its share of cells."""

    def run(batches):
        total = sum(cells(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield batch_of(["cell", "value"], np.arange(len(total)), total)

    number = DoubleType() if like == np.float64 else LongType()
    parts = vectors.select("vector").mapInArrow(run, StructType([StructField("cell", LongType()), StructField("value", number)]))
    return np.array([r["value"] for r in parts.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()], like)


def whiten(spark: SparkSession, vectors: DataFrame, k: int = 16) -> DataFrame:
    """The main components of whole-numbered vectors, one row for each.

    ``vectors`` has the columns ``id`` and ``vector``, an array of whole numbers.
    Mean and covariance are those of the distinct vectors, so copies don't
    weigh more.  Null vectors and those with another length than most (the
    longer on a tie) are left out.  Returns ``id``, ``component`` from 1,
    ``n`` (distinct vectors), ``deviation`` (squared distance from the mean,
    times n squared), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``, the largest entry by which the
    covariance of the whitened distinct vectors differs from the identity.
    Directions without variance give no row, so equal vectors give none.
    """
    schema = StructType([
        StructField("id", vectors.schema["id"].dataType), StructField("component", IntegerType()), StructField("n", LongType()),
        StructField("deviation", LongType()), *[StructField(c, DoubleType()) for c in ("whitened", "explained", "identity_error")],
    ])
    nothing = spark.createDataFrame([], schema)
    width = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return nothing
    vectors = vectors.where(F.size("vector") == width["width"])
    distinct = stored(vectors.select("vector").distinct(), scratch_path(spark, "distinct-vectors"))

    n = distinct.count()
    sums = _added_up(distinct, lambda x: x.sum(axis=0), np.int64)
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return ((x - mean).T @ (x - mean)).ravel()

    covariance = _added_up(distinct, products, np.float64).reshape(len(mean), -1) / n
    values, directions = main_components(covariance, k)
    if not len(values):
        return nothing
    projection = directions / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ projection
        return (y.T @ y).ravel()

    identity = _added_up(distinct, whitened_products, np.float64).reshape(len(values), -1) / n
    error = float(np.abs(identity - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches):
        for batch in batches:
            x, rows = _matrix(batch.column(1)), len(values)
            if len(x):
                yield batch_of(
                    schema.fieldNames(), batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), rows))),
                    np.tile(np.arange(1, rows + 1, dtype=np.int32), len(x)), np.full(len(x) * rows, n), np.repeat(((n * x - sums) ** 2).sum(axis=1), rows),
                    ((x - mean) @ projection).ravel(), np.tile(explained, len(x)), np.full(len(x) * rows, error),
                )

    return vectors.select("id", "vector").mapInArrow(project, schema)
