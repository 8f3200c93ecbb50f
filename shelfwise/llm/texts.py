"""Running a function over whole texts in bounded memory, and the words,
hashes and word windows that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Also turns ASCII punctuation into spaces.
LOWER_WORDS = LOWER.translate(bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32))
#: Text bytes that are worked on at once; one longer text is a slice of its own.
SLICE_BYTES = 8 << 20
#: Distinct words a task remembers before it starts afresh.
MOST_REMEMBERED = 1_000_000


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[[pa.Array, list[bytes]], Iterator[pa.RecordBatch]]],
    fields: list[StructField],
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_id: bool = True,
) -> DataFrame:
    """Rows that a function makes of slices of the texts.

    ``start`` is called once per task and returns the function, which gets
    the ids and the UTF-8 texts of a slice.  A null text counts as empty.
    Only the two named columns are read.  The result starts with the id
    column unless ``keep_id`` is False.
    """
    narrow = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    schema = StructType(([StructField(id_column, docs.schema[id_column].dataType)] if keep_id else []) + fields)

    def run(batches):
        work = start()
        for batch in batches:
            for ids, texts in slices(batch.column(0), batch.column(1)):
                yield from work(ids, texts)

    return narrow.mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> list[bytes]:
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def slices(ids: pa.Array, column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Cut a batch so that each slice but a single long text stays small."""
    texts = as_bytes(column)
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most_bytes:
            yield ids.slice(start, i - start), texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield ids.slice(start), texts[start:]


def batch_of(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


class WordHashes(dict):
    """64-bit hashes of words, or of their first ``cut`` bytes, each computed
    once."""

    def __init__(self, cut: int | None = None):
        super().__init__()
        self.cut = cut

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word[: self.cut])
        return value

    def of(self, texts: list[bytes], table: bytes | None = LOWER) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words of the texts, split at ASCII white space,
        and where each text's words begin and end.  ``table`` first translates
        each byte."""
        if len(self) > MOST_REMEMBERED:
            self.clear()
        parts, ends = [], [0]
        for text in texts:
            words = text.translate(table).split()
            parts.append(np.fromiter(map(self.__getitem__, words), np.uint64, len(words)))
            ends.append(ends[-1] + len(words))
        return np.concatenate(parts) if parts else np.empty(0, np.uint64), np.array(ends)


#: Sums of tasks that are added up in one group.
ADDED_TOGETHER = 128


def added_up(sums: DataFrame, key: str) -> DataFrame:
    """One row for each ``key``, whose ``sums`` (the bytes of doubles) add up
    those of all tasks.

    Every task may send a row for each key, so they are added in steps: first
    those of neighbouring tasks, then their totals, and at last what is left.
    A group then stays small with any number of tasks.
    """
    schema, part = sums.schema, F.floor(F.col("part") / ADDED_TOGETHER).cast("int").alias("part")

    def add(rows: pa.Table) -> pa.Table:
        total = 0
        for values in rows.column("sums"):
            total = total + np.frombuffer(values.as_buffer())
        return rows.slice(0, 1).set_column(rows.schema.get_field_index("sums"), "sums", pa.array([total.tobytes()], pa.binary()))

    sums = sums.withColumn("part", F.spark_partition_id())
    for _ in range(2):
        sums = sums.select(*schema.names, part)
        sums = sums.groupBy(key, "part").applyInArrow(add, sums.schema)
    return sums.drop("part").groupBy(key).applyInArrow(add, schema)


_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def windows(hashes: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``width`` words inside one text, and the
    position of its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rolled = hashes[:n].copy()
    for k in range(1, width):
        rolled *= _STEP
        rolled += hashes[k : k + n]
    inside = np.ones(n, bool)
    for k in range(1, width):  # a run may not begin in the last words of a text
        late = ends[1:-1] - k
        inside[late[(late >= 0) & (late < n)]] = False
    first = np.flatnonzero(inside)
    # Short texts can make a run reach over several ends.
    text_end = ends[np.searchsorted(ends, first, side="right")]
    first = first[first + width <= text_end]
    return mix(rolled[first]), first


def labelled_sample(docs: DataFrame, labels: DataFrame, label_column: str, most_rows: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``most_rows`` labelled documents, chosen by a hash of their id,
    with the label as ``label``.  The chosen labels are few, so they are sent
    to the documents."""
    order = F.xxhash64(id_column)
    chosen = labels.where(F.col(label_column).isNotNull()).select(id_column, F.col(label_column).cast("double").alias("label"))
    return docs.join(F.broadcast(chosen.orderBy(order, id_column, "label").limit(most_rows)), id_column)
