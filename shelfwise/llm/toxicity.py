"""Toxicity scores from a sparse linear model over hashed word n-grams.

The model is logistic regression trained by FTRL-proximal: every coordinate
has its own learning rate, and an L1 penalty keeps all but a few weights at
zero, so that the model is small enough to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from shelfwise.llm.texts import LOWER_WORDS, WordHashes, batch_of, labelled_sample, map_texts, mix, slices

#: The number of coordinates as a power of two.  Coordinate 0 is the bias.
BITS = 20


#: Bytes of a word that stand for all its inflected forms.
STEM = 5


class Features:
    """Coordinates of texts: their words, the words' stems, pairs of
    neighbours, and pairs with one word skipped, each counted once."""

    def __init__(self):
        self.words, self.stems = WordHashes(), WordHashes(STEM)

    def of(self, texts: list[bytes]) -> list[np.ndarray]:
        words, ends = self.words.of(texts, LOWER_WORDS)
        stems, _ = self.stems.of(texts, LOWER_WORDS)
        return [self._one(words[a:b], stems[a:b]) for a, b in zip(ends, ends[1:])]

    def _one(self, words: np.ndarray, stems: np.ndarray) -> np.ndarray:
        step = np.uint64(0x9E3779B97F4A7C15)
        near = words[:-1] * step + words[1:]
        skip = words[:-2] * step + (words[2:] ^ step)
        hashed = mix(np.concatenate([words, stems ^ step, near, skip])) >> np.uint64(64 - BITS)
        return np.union1d(hashed.astype(np.int32), np.zeros(1, np.int32))


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    most_rows: int = 16_000,
    epochs: int = 4,
    rate: float = 1.0,
    l1: float = 3.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates with a weight, and the weights.

    Learns from a sample of at most ``most_rows`` labelled documents, in one
    task.  Without any labels there are no weights, and every score is 0.5.
    """
    rows = labelled_sample(docs.select(id_column, text_column), labels, label_column, most_rows, id_column).select(text_column, "label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, texts, known = Features(), [], []
        for batch in batches:
            for label, some in slices(batch.column(1), batch.column(0)):
                texts += features.of(some)
                known += label.to_pylist()
        weights = _ftrl(texts, known, epochs, rate, l1)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used])], ["at", "weight"])

    schema = StructType([StructField("at", IntegerType()), StructField("weight", DoubleType())])
    model = rows.repartition(1).sortWithinPartitions(text_column, "label").mapInArrow(fit, schema).toArrow()
    return model.column("at").to_numpy(), model.column("weight").to_numpy()


def _ftrl(texts: list[np.ndarray], labels: list[float], epochs: int, rate: float, l1: float) -> np.ndarray:
    z, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at) -> np.ndarray:
        towards_zero = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, towards_zero * rate / (1 + np.sqrt(squares[at])))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for n in order.permutation(len(texts)):
            at = texts[n]
            w = weights(at)
            slope = _sigmoid(w.sum()) - labels[n]
            new = squares[at] + slope**2
            z[at] += slope - (np.sqrt(new) - np.sqrt(squares[at])) / rate * w
            squares[at] = new
    return weights(slice(None))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score(
    spark: SparkSession, docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``score``, the probability that a text is toxic, for every row.  Null
    and empty texts get the score of the bias alone."""
    shared = spark.sparkContext.broadcast(model)

    def start():
        features, weights = Features(), np.zeros(1 << BITS)
        at, value = shared.value
        weights[at] = value

        def work(ids, texts):
            sums = [weights[at].sum() for at in features.of(texts)]
            yield batch_of([id_column, "score"], ids, _sigmoid(np.array(sums, float)))

        return work

    return map_texts(docs, start, [StructField("score", DoubleType())], id_column, text_column)
