"""Quality scores from random-indexing word vectors and a small network.

Every token has three units: its letters, its other characters and the way it
is written.  A unit's vector sums fixed random directions of the units beside
it, over the whole corpus.  A document is the mean of its units' vectors; a
two-layer network turns that into a probability, whose temperature is set on
documents the network hasn't seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, StructField, StructType

from shelfwise.llm.texts import MOST_REMEMBERED, added_up, batch_of, labelled_sample, map_texts

#: Hashed vocabularies of the three kinds of unit, one after the other.
LETTERS, SIGNS, SHAPES = 1 << 14, 1 << 10, 5
FIRST = (0, LETTERS, LETTERS + SIGNS)
UNITS = LETTERS + SIGNS + SHAPES
DIMENSIONS = 32
#: Rows of the vector table that are summed together.
BLOCK = 512

_NOT_LETTERS = re.compile(rb"[^A-Za-z\x80-\xff]+")
_LETTERS = re.compile(rb"[A-Za-z\x80-\xff]+")


class Units(dict):
    """The three units of each token, packed into one number."""

    def __missing__(self, token: bytes) -> int:
        letters = _NOT_LETTERS.sub(b"", token)
        word = letters.decode("utf-8", "replace")
        shape = 0 if not word else 1 if word.islower() else 2 if len(word) > 1 and word.isupper() else 3 if word.istitle() else 4
        value = xxhash.xxh3_64_intdigest(word.lower().encode()) % LETTERS
        signs = xxhash.xxh3_64_intdigest(_LETTERS.sub(b"", token)) % SIGNS
        packed = self[token] = value | signs << 20 | shape << 40
        return packed

    def of(self, text: bytes) -> np.ndarray:
        """A row for each kind of unit, a column for each token."""
        tokens = text.split()
        packed = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        return np.stack([(packed >> 20 * kind & 0xFFFFF) + FIRST[kind] for kind in range(3)])


def unit_vectors(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """The vector table, learned from every text of the corpus.

    Tasks add up their own texts; the sums, whose size doesn't depend on the
    corpus, are added by block of the table, in steps.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(0)
        place, sign = random.integers(0, DIMENSIONS, UNITS), random.choice([-1.0, 1.0], UNITS)
        units, table = Units(), np.zeros(UNITS * DIMENSIONS)
        for batch in batches:
            for text in batch.column(0):
                if len(units) > MOST_REMEMBERED:
                    units.clear()
                rows = units.of((text.as_py() or "").encode())
                for left, right in ((rows[:, :-1], rows[:, 1:]), (rows[:, 1:], rows[:, :-1])):
                    for beside in right:
                        np.add.at(table, left * DIMENSIONS + place[beside], np.broadcast_to(sign[beside], left.shape))
        table = table.reshape(UNITS, DIMENSIONS)
        blocks = range(0, UNITS, BLOCK)
        yield batch_of(["block", "sums"], pa.array(blocks, pa.int32()), pa.array([table[b : b + BLOCK].tobytes() for b in blocks], pa.binary()))

    schema = StructType([StructField("block", IntegerType()), StructField("sums", BinaryType())])
    rows = added_up(docs.select(docs[text_column]).mapInArrow(learn, schema), "block").collect()
    if not rows:
        return np.zeros((UNITS, DIMENSIONS))
    table = np.frombuffer(b"".join(r["sums"] for r in sorted(rows, key=lambda r: r["block"]))).reshape(UNITS, DIMENSIONS)
    length = np.linalg.norm(table, axis=1, keepdims=True)
    return table / np.maximum(length, 1)


def pooled(spark: SparkSession, docs: DataFrame, vectors: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``pool`` for every text: the mean vector of each kind of unit, the
    mean length of what tokens share with their neighbour, and the log of the
    number of tokens."""
    shared = spark.sparkContext.broadcast(vectors.astype(np.float32))

    def start():
        units = Units()

        def work(ids, texts):
            if len(units) > MOST_REMEMBERED:
                units.clear()
            pools = [_pool(units.of(text), shared.value) for text in texts]
            yield batch_of([id_column, "pool"], ids, pa.array(pools, pa.list_(pa.float64())))

        return work

    return map_texts(docs, start, [StructField("pool", ArrayType(DoubleType()))], id_column, text_column)


def _pool(rows: np.ndarray, vectors: np.ndarray) -> list[float]:
    n = rows.shape[1]
    if not n:
        return [0.0] * (3 * DIMENSIONS + 2)
    means = [vectors[row].mean(0) for row in rows]
    same = (rows[0, 1:] == rows[0, :-1]).mean() if n > 1 else 0.0
    return [*np.concatenate(means).tolist(), float(same), float(np.log1p(n))]


class Network:
    """Two layers, and a temperature that makes the output a probability."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 24, steps: int = 1500, rate: float = 0.01):
        random = np.random.default_rng(0)
        order = random.permutation(len(labels))
        learn, tune = order[len(order) // 5 :], order[: len(order) // 5]
        self.mean, self.spread = inputs[learn].mean(0), inputs[learn].std(0) + 1e-6
        size = inputs.shape[1]
        self.layers = [random.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        first, second = [np.zeros_like(p) for p in self.layers], [np.zeros_like(p) for p in self.layers]
        for step in range(1, steps + 1):
            some = random.choice(learn, min(256, len(learn)))
            for p, slope, a, b in zip(self.layers, self._slopes(inputs[some], labels[some]), first, second):
                a += 0.1 * (slope - a)
                b += 0.001 * (slope**2 - b)
                p -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
        if len(tune):
            margin = self.margin(inputs[tune])
            losses = {t: np.logaddexp(0, np.where(labels[tune] == 1, -margin, margin) / t).mean() for t in np.geomspace(0.2, 10, 60)}
            self.temperature = min(losses, key=losses.get)

    def _slopes(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inside, hidden, out = (inputs - self.mean) / self.spread, *self._forward(inputs)
        error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels) / len(labels)
        back = np.outer(error, self.layers[2]) * (1 - hidden**2)
        return [inside.T @ back + 1e-4 * self.layers[0], back.sum(0), hidden.T @ error, np.array([error.sum()])]

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.layers
        hidden = np.tanh((inputs - self.mean) / self.spread @ a + b)
        return hidden, hidden @ c + d[0]

    def margin(self, inputs: np.ndarray) -> np.ndarray:
        return self._forward(inputs)[1]

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(inputs) / self.temperature, -30, 30)))


def score(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    most_rows: int = 12_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``score``, the probability of good quality, for every row of ``docs``.

    Word vectors come from all texts; the network learns from at most
    ``most_rows`` labelled ones.  Null and empty texts are scored as texts
    without tokens.  Without any labels every score is 0.5.
    """
    vectors = unit_vectors(docs, id_column, text_column)
    sample = labelled_sample(docs.select(id_column, text_column), labels, label_column, most_rows, id_column)
    known = sample.select(id_column, "label").dropDuplicates([id_column])
    rows = pooled(spark, sample, vectors, id_column, text_column).join(known, id_column).orderBy(id_column).toArrow()
    inputs = np.array(rows.column("pool").to_pylist(), float)
    network = spark.sparkContext.broadcast(Network(inputs, rows.column("label").to_numpy()) if len(inputs) else None)

    def judge(batches):
        for batch in batches:
            pools = np.array(batch.column(1).to_pylist(), float)
            result = network.value.probability(pools) if network.value and len(pools) else np.full(len(pools), 0.5)
            yield batch_of([id_column, "score"], batch.column(0), result)

    every = pooled(spark, docs, vectors, id_column, text_column)
    return every.mapInArrow(judge, StructType([every.schema[id_column], StructField("score", DoubleType())]))
