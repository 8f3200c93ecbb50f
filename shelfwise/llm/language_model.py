"""Scoring texts with a language model kept in a log-frequency Bloom filter.

The model judges each word by the two before it.  How often pairs and triples
of words occur in the training texts is stored as powers of two: an n-gram that
occurs ``2**k`` times or more is put into the filter with each of the numbers 1
to k, so asking with 1, 2, 3 ... until the answer is no tells its frequency.
N-grams that occur once stay at power 0, like those never seen.  Single words
keep their exact counts.

The filter has a segment for every range of hashes, and more segments the more
text there is.  A set of segments of bounded size is broadcast at a time; each
set is asked about all texts, which costs a reading of the texts per set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from shelfwise.llm.texts import batch_of, mix, slices
from shelfwise.llm.word_keys import word_keys
from shelfwise.session import scratch_path, stored

#: Most bytes of the model that are broadcast at once.
MOST_SHARED = 160 << 20
#: Text bytes per segment, text bytes read at once, and words counted before they are passed on.
SEGMENT_BYTES, TEXT_BYTES, MOST_COUNTED = 8 << 20, 1 << 20, 1_500_000
#: Bits of the filter per entry; four are set, so that 0.7% of the answers are a wrong yes.
ENTRY_BITS = 12
#: Weight of the shorter context's estimate, in occurrences.
PRIOR = 4.0
#: Share of a word's probability that the words before it decide at most.
MOST_TRUST = 0.8
#: Stand before the first and after the last word of a text.
TEXT_START, TEXT_END = np.uint64(0x1F83D9ABFB41BD6B), np.uint64(0x5BE0CD19137E2179)
#: A word's count is told in steps of a sixth of a power of two.
STEPS = 6

_STEP = np.uint64(0x9E3779B97F4A7C15)


class RunningText:
    """Keys of the words of some texts (``one``), of each word with the word
    before it (``two``) and with both before it (``three``), or 0 where a text
    has none.  A text goes from its start mark to its end mark."""

    def __init__(self, texts: list[bytes]):
        words, ends = word_keys(texts)
        n = np.arange(len(texts))
        first, last = ends[:-1] + 2 * n, ends[1:] + 2 * n + 1
        self.size = last - first + 1
        self.first = first
        self.one = one = np.empty(len(words) + 2 * len(texts), np.uint64)
        inside = np.ones(len(one), bool)
        inside[first] = inside[last] = False
        one[inside], one[first], one[last] = words, TEXT_START, TEXT_END
        self.two, self.three = np.zeros_like(one), np.zeros_like(one)
        both = one[:-1] * _STEP + one[1:]
        self.two[1:] = mix(both)
        self.three[2:] = mix(both[:-1] * _STEP + one[2:] + np.uint64(3))
        self.two[first] = self.three[first] = self.three[first + 1] = 0


def _low(keys: np.ndarray, bits: int) -> np.ndarray:
    """What tells the n-grams of one segment apart: 32 bits after the ``bits`` that name it."""
    return keys << np.uint64(bits) >> np.uint64(32)


def _bits_of(low: np.ndarray, power: int) -> Iterator[np.ndarray]:
    """Four numbers below 2**32 for every n-gram with one power."""
    drawn = low + np.uint64(power << 32)
    for _ in range(2):
        drawn = mix(drawn * _STEP + np.uint64(1))
        yield drawn >> np.uint64(32)
        yield drawn & np.uint64(0xFFFFFFFF)


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = _starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64) if len(starts) else np.empty(0, np.int64)


def filled(low: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bytes of a segment that holds these n-grams' counts."""
    low, counts = low[counts > 1], counts[counts > 1]
    powers = np.log2(counts).astype(np.int64)
    size = -(-ENTRY_BITS * int(powers.sum()) // 8) * 8
    bits = np.zeros(size, bool)
    for power in range(1, int(powers.max(initial=0)) + 1):
        for drawn in _bits_of(low[powers >= power].astype(np.uint64), power):
            bits[drawn * np.uint64(size) >> np.uint64(32)] = True
    return np.packbits(bits, bitorder="little")


def _in_turn(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in small parts, of which one at a time is copied."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


_COUNTED = StructType([StructField("segment", LongType()), *[StructField(name, BinaryType()) for name in ("words", "word_counts", "grams", "gram_counts")]])
_SEGMENT = StructType(
    [StructField("segment", LongType()), *[StructField(name, BinaryType()) for name in ("words", "counts", "filter")], StructField("tokens", LongType()), StructField("distinct", LongType())]
)


def segments(texts: DataFrame, bits: int) -> DataFrame:
    """The model in ``2**bits`` segments, from one column of training texts."""

    def dealt(words: list[np.ndarray], grams: list[np.ndarray]) -> pa.RecordBatch:
        edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        columns = []
        for parts in (words, grams):
            keys = np.concatenate(parts)
            parts.clear()  # there may be little memory
            keys.sort()
            starts = _starts(keys)
            counts, keys = np.diff(starts, append=len(keys)).astype(np.uint32), keys[starts]
            cuts = np.searchsorted(keys, edges)
            keys = _low(keys, bits).astype(np.uint32) if parts is grams else keys
            columns += [pa.array([part.tobytes() for part in np.split(values, cuts)], pa.binary()) for values in (keys, counts)]
        return batch_of(_COUNTED.names, np.arange(1 << bits), *columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams, held = [], [], 0
        for batch in _in_turn(batches):
            for _, some in slices(batch.column(0), batch.column(0), TEXT_BYTES):
                text = RunningText(some)
                words.append(text.one)
                grams += [text.two[text.two > 0], text.three[text.three > 0]]
                held += len(text.one)
                if held >= MOST_COUNTED:
                    yield dealt(words, grams)
                    held = 0
        if held:
            yield dealt(words, grams)

    def build(rows: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
        words, counts = _summed(read("words", np.uint64), read("word_counts", np.uint32))
        grams = filled(*_summed(read("grams", np.uint32), read("gram_counts", np.uint32)))
        real = words != TEXT_START
        values = [words.tobytes(), counts.tobytes(), grams.tobytes(), int(counts[real].sum()), int(real.sum())]
        return pa.table([rows.column("segment")[:1], *[pa.array([v]) for v in values]], _SEGMENT.names)

    return texts.mapInArrow(count, _COUNTED).groupBy("segment").applyInArrow(build, _SEGMENT)


class SharedSegments:
    """Consecutive segments of the model, as they are broadcast."""

    def __init__(self, rows: pa.Table, bits: int):
        rows = rows.sort_by("segment")
        join = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
        counts = join("counts", np.int64)
        self.bits, self.words = bits, join("words", np.uint64)
        self.counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        self.filter = join("filter", np.uint8)
        sizes = np.zeros(1 << bits, np.int64)
        sizes[rows.column("segment").to_numpy()] = [len(x) for x in rows.column("filter").to_pylist()]
        self.sizes, self.starts = sizes * 8, (np.cumsum(sizes) - sizes) * 8

    def words_seen(self, keys: np.ndarray) -> np.ndarray:
        """Exact counts of words; 0 for those of other segments."""
        at, found = pd.factorize(keys)
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        places = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        return np.where(self.words[places] == found, self.counts[places], 0).astype(np.int64)[at]

    def powers(self, keys: np.ndarray) -> np.ndarray:
        """Powers of two of the counts of n-grams; 0 for those of other segments."""
        powers = np.zeros(len(keys), np.uint8)
        segment = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        alive = np.flatnonzero((keys > 0) & (self.sizes[segment] > 0))
        low, start, size = _low(keys[alive], self.bits), self.starts[segment[alive]], self.sizes[segment[alive]].astype(np.uint64)
        for power in range(1, 64):
            yes = np.arange(len(alive))
            for drawn in _bits_of(low, power):
                place = start[yes] + (drawn[yes] * size[yes] >> np.uint64(32)).astype(np.int64)
                yes = yes[self.filter[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0]
            if not len(yes):
                break
            alive, low, start, size = alive[yes], low[yes], start[yes], size[yes]
            powers[alive] = power
        return powers


_ANSWERS = {"file": LongType(), "row": LongType(), "n_known": LongType(), "base": DoubleType(), "told": BinaryType()}


def _asked(texts: DataFrame, shared, part: int, parts: int) -> tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], StructType]:
    """What one set of segments tells about every text: how many of its words
    it knows, the sum of log10(count + 0.1) over the words that belong to the
    set, and a byte for each word, pair and triple.  Returned are the function
    that asks and the schema of its answers."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: SharedSegments = shared.value
        for batch in _in_turn(batches):
            done = 0
            for ids, some in slices(batch.column("id"), batch.column("text"), TEXT_BYTES):
                text = RunningText(some)
                seen = model.words_seen(text.one)
                own = (text.one >> np.uint64(64 - model.bits)).astype(np.int64) * parts >> model.bits == part
                own[text.first] = False
                told = np.stack([np.minimum(np.rint(STEPS * np.log2(seen + 1)), 255).astype(np.uint8), model.powers(text.two), model.powers(text.three)], axis=1)
                cuts = text.first.tolist() + [len(told)]
                by_text = lambda values: np.add.reduceat(values, text.first)
                columns = [by_text((own & (seen > 0)).astype(np.int64)), by_text(np.where(own, np.log10(seen + 0.1), 0))]
                places = [batch.column(name).slice(done, len(some)) for name in ("file", "row")]
                yield batch_of(["id", *_ANSWERS], ids, *places, *columns, pa.array([told[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
                done += len(some)

    return ask, StructType([texts.schema["id"], *[StructField(name, kind) for name, kind in _ANSWERS.items()]])


def _given(both: np.ndarray, before: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of a word after others, mixed with that after fewer of them.
    The longer context counts for more the more often it was seen."""
    return (MOST_TRUST * np.minimum(both, before) + (PRIOR + (1 - MOST_TRUST) * before) * shorter) / (before + PRIOR)


def _judged(told: np.ndarray, first: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
    """log10 probability of each text, from the three bytes of every word."""
    one = 2 ** (told[:, 0] / STEPS) - 1
    two, three = (np.where(told[:, k] > 0, 2.0 ** told[:, k], 0) for k in (1, 2))
    chance = (one + 0.1) / (tokens + 0.1 * (distinct + 1))
    chance[1:] = _given(two[1:], one[:-1], chance[1:])
    chance[2:] = np.where(two[1:-1] > 0, _given(three[2:], two[1:-1], chance[2:]), chance[2:])
    chance[first] = 1
    return np.add.reduceat(np.log10(chance), first)


def _placed(spark: SparkSession, docs: DataFrame, columns: list[Column]) -> DataFrame:
    """The columns with each row's place in its file, which stays the same
    however often the rows are read."""
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    try:
        return docs.select(*columns, *place)
    except AnalysisException:  # they don't come from Parquet files
        return stored(docs.select(*columns), scratch_path(spark, "texts")).select("*", *place)


def score(
    spark: SparkSession, docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", most_shared: int = MOST_SHARED
) -> DataFrame:
    """Probability of every whole text under the model, beside that of a plain
    word-frequency model.

    ``training`` says which rows are learned from.  Columns: the id,
    ``n_tokens`` (words and the end of the text), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` and ``score``, both log10.
    Each word is judged by the two before it.  A null text is an empty one,
    which has its end alone; repeated rows get a row each.  At most
    ``most_shared`` bytes of the model, or one segment, are broadcast at once.
    """
    texts = _placed(spark, docs, [F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("learn")])
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    bits = max(size // SEGMENT_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")), 1).bit_length()
    model = stored(segments(texts.where("learn").select("text"), bits), scratch_path(spark, "language-model"))
    bytes_held = F.octet_length("words") * 1.5 + F.octet_length("filter")
    tokens, distinct, held = model.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in ("tokens", "distinct", bytes_held)]).first()
    parts = min(int(held // most_shared) + 1, 1 << bits)

    def finish(rows: pa.Table) -> pa.Table:
        """Adds up what the sets of segments told, if there are several."""
        rows = rows.sort_by([("file", "ascending"), ("row", "ascending")])
        told, known, base = 0, 0, 0
        for part in range(parts):  # every set has a row for every text
            own = rows.take(np.arange(part, len(rows), parts))
            told = told + np.frombuffer(b"".join(own.column("told").to_pylist()), np.uint8).reshape(-1, 3)
            known, base = known + own.column("n_known").to_numpy(), base + own.column("base").to_numpy()
        size = np.array([len(x) // 3 for x in own.column("told").to_pylist()])
        found = _judged(told, np.cumsum(size) - size, tokens, distinct)
        floor = np.log10(tokens + 0.1 * (distinct + 1))
        return pa.table([own.column("id"), *map(pa.array, (size - 1, known, np.full(len(size), tokens), base - (size - 1) * floor, found))], schema.names)

    kinds = {"n_tokens": LongType(), "n_known": LongType(), "train_tokens": LongType(), "base_score": DoubleType(), "score": DoubleType()}
    schema = StructType([StructField(id_column, docs.schema[id_column].dataType), *[StructField(name, kind) for name, kind in kinds.items()]])
    answers = []
    for part in range(parts):
        chosen = model.where((F.col("segment") * parts).bitwiseAND(-(1 << bits)) == part << bits)
        shared = spark.sparkContext.broadcast(SharedSegments(chosen.select("segment", "words", "counts", "filter").toArrow(), bits))
        ask, answer = _asked(texts, shared, part, parts)
        if parts == 1:
            return texts.drop("learn").mapInArrow(lambda batches: (out for told in ask(batches) for out in finish(pa.Table.from_batches([told])).to_batches()), schema)
        answers.append(stored(texts.drop("learn").mapInArrow(ask, answer), scratch_path(spark, "answers")))
        shared.unpersist(blocking=True)
    together = answers[0]
    for more in answers[1:]:
        together = together.unionAll(more)
    group = F.pmod(F.xxhash64("file", "row"), F.lit(max(size * parts // SEGMENT_BYTES, 1)))
    return together.groupBy(group.alias("group")).applyInArrow(finish, schema)
