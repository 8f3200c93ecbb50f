"""Packing tokenised documents into sequences of a fixed length.

The plan is made from the number of pieces of each length, of which there are
never more than the length of a sequence.  A piece's gap is filled exactly by
one, two or three other lengths as long as there are enough of them; what
remains goes where it fits best.  Spark then numbers the pieces of each length
and looks up each one's place.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfwise.llm.byte_pairs import CUTTING_RULE, SETTLED, TextEncoder, Vocabulary
from shelfwise.llm.texts import batch_of, map_texts
from shelfwise.session import scratch_path

#: Texts whose words are held at once.
PORTION = 256


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, longest first, and how often each is used.

    Every length is used exactly as often as ``counts`` says.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...]) -> None:
        times = min(left[length] // n for length, n in Counter(lengths).items())
        for length in lengths:
            left[length] -= times
        plan.append((lengths, int(times)))

    for longest in range(capacity, 0, -1):
        while left[longest]:
            fill = _exact_fill(left, longest, capacity - longest)
            if fill is None:
                break
            use((longest, *fill))
    return plan + _best_fit(left, capacity)


def _exact_fill(left: np.ndarray, first: int, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to the gap."""
    if gap == 0:
        return ()
    left = left.copy()
    left[first] -= 1
    if gap < len(left) and left[gap]:
        return (gap,)
    there = np.flatnonzero(left[: gap + 1])
    pair = _pair(left, there, gap)
    if pair:
        return pair
    for third in there[::-1]:
        left[third] -= 1
        pair = _pair(left, there, gap - third)
        left[third] += 1
        if pair:
            return (int(third), *pair)
    return None


def _pair(left: np.ndarray, there: np.ndarray, total: int) -> tuple[int, int] | None:
    big = there[(there < total) & (2 * there >= total)]
    fits = big[(left[big] > 0) & (left[total - big] > (2 * big == total))]
    return (int(fits[-1]), int(total - fits[-1])) if len(fits) else None


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first into the fullest sequence with room, whole groups of
    equal sequences at a time."""
    room: dict[int, list[list]] = {}  # free tokens -> [lengths, times]
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            gap = min((g for g in room if g >= length), default=None)
            if gap is None:
                each = capacity // length
                full, rest = divmod(n, each)
                for lengths, times in (((length,) * each, full), ((length,) * rest, 1 if rest else 0)):
                    if times:
                        room.setdefault(capacity - length * len(lengths), []).append([lengths, times])
                break
            lengths, times = room[gap].pop()
            if not room[gap]:
                del room[gap]
            used = min(times, n)
            if times > used:
                room.setdefault(gap, []).append([lengths, times - used])
            room.setdefault(gap - length, []).append([(*lengths, length), used])
            n -= used
    return [(tuple(lengths), times) for groups in room.values() for lengths, times in groups]


#: More pieces than there can be of one length.
_SPREAD = 1 << 48


def _runs(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Runs of equally long pieces that go to one place of successive
    sequences.  Rows: search key, number of the first piece, its sequence, and
    the offset of all."""
    runs: list[tuple[int, int, int, int]] = []
    placed: Counter = Counter()
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            runs.append((length * _SPREAD + placed[length], placed[length], sequence, offset))
            placed[length] += times
            offset += length
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4).T


def cut_pieces(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece; of a long document the first is shorter."""
    first = n_ids % capacity or min(n_ids, capacity)
    starts = [0, *range(first, n_ids, capacity)] if n_ids else []
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n_ids])]


def _encoder(vocabulary_path: str) -> TextEncoder:
    """Encodes words with the compiled library; those with characters whose
    class differs between Unicode versions are left to the vocabulary."""
    vocabulary = Vocabulary(vocabulary_path)
    ranks = {text: i for i, text in enumerate(vocabulary.bytes_of) if text and i not in vocabulary.special.values()}
    fast = tiktoken.Encoding("words", pat_str=CUTTING_RULE, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(pieces: list[str]) -> list[bytes]:
        return [array("I", fast(p)).tobytes() if max(p) < SETTLED else vocabulary.encode_pieces([p])[0] for p in pieces]

    return TextEncoder(encode, vocabulary.special)


def cut_documents(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of every tokenised document, each followed by ``end_id``.

    ``block`` and ``nth`` number the pieces of equal length: ``nth`` counts
    them within the task that wrote them, which ``block`` names.
    """
    end = array("I", [end_id]).tobytes()
    names = ["piece", "start", "length", "ids_crc32", "block", "nth"]

    def start():
        encoder, seen, block = _encoder(vocabulary_path), Counter(), TaskContext.get().partitionId()

        def work(row_ids, texts):
            rows, of = [], []
            portions = (texts[k : k + PORTION] for k in range(0, len(texts), PORTION))
            for n, ids in enumerate(ids for some in portions for ids in encoder.encode([text.decode() for text in some])):
                ids += end
                for piece, (at, length) in enumerate(cut_pieces(len(ids) // 4, capacity)):
                    of.append(n)
                    rows.append((piece, at, length, zlib.crc32(ids[4 * at : 4 * (at + length)]), block, seen[length]))
                    seen[length] += 1
            yield batch_of([id_column, *names], row_ids.take(pa.array(of, pa.int64())), *np.array(rows, np.int64).T)

        return work

    return map_texts(docs, start, [StructField(name, LongType()) for name in names], id_column, text_column)


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every piece of every document with its sequence and place in it.

    Documents longer than ``capacity`` are cut, others stay whole.  A null or
    empty text is its end token alone.  Repeated rows are packed like any
    other; an empty table gives no rows.  The pieces are written once below
    the shared checkpoint folder, because their numbers must not change.
    """
    path = scratch_path(spark, "pieces")
    cut_documents(docs, vocabulary_path, capacity, end_id, id_column, text_column).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "block").agg((F.max("nth") + 1).alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row per length
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(offsets, ["length", "block"]).withColumn("nth", F.col("nth") + F.col("before"))
    runs = spark.sparkContext.broadcast(_runs(plan_sequences(totals, capacity)))

    def place(batches):
        keys, first, sequence, offset = runs.value
        for batch in batches:
            length, nth = (batch.column(name).to_numpy() for name in ("length", "nth"))
            at = np.searchsorted(keys, length * _SPREAD + nth, side="right") - 1
            kept = [batch.column(name) for name in columns[:5]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence[at] + nth - first[at]), pa.array(offset[at])], columns)

    columns = [id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    schema = StructType([pieces.schema[id_column], *[StructField(name, LongType()) for name in columns[1:]]])
    return numbered.select(*columns[:5], "nth").mapInArrow(place, schema)
