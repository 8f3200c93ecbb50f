"""Spelling variants: each word with the more common word that it's one error
away from.

If two words differ by one inserted, deleted or replaced letter, they agree in
the first or in the second half of either.  So words are dealt out by their
halves, and each part of the vocabulary gets an index in which the exact half
is found as an interval of sorted word endings.  The interval is then extended
across the other half, once with an error.  For a common first half all words
of the part are read backwards, so both directions of search are the same.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwise.llm.texts import LOWER, MOST_REMEMBERED, as_bytes, batch_of
from shelfwise.session import scratch_path, stored

#: Letters of Western European languages.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: About so many words are indexed at once, and so many searched for.
INDEXED, SEARCHED = 20_000, 4_000


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``, its number in all texts, with A-Z in lower case."""

    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])

    def run(batches):
        runs, counts = re.compile(LETTERS), Counter()

        def counted() -> pa.RecordBatch:
            long = [(word, n) for word, n in counts.items() if len(word) >= least_letters]
            counts.clear()
            return batch_of(schema.fieldNames(), pa.array([word for word, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64()))

        for batch in batches:
            for text in as_bytes(batch.column(0)):
                counts.update(runs.findall(text.translate(LOWER).decode()))
                if len(counts) > MOST_REMEMBERED:
                    yield counted()
        yield counted()

    found = docs.select(F.col(text_column).cast("string")).mapInArrow(run, schema)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class WordEndings:
    """An FM-index over words, each ended by a 0 that sorts before all letters.

    A row is an ending of a word; rows are in order of their text, equal ones
    by word.  An interval of rows has all endings that begin alike.
    """

    def __init__(self, words: list[str]):
        self.letters = np.unique(_points("".join(words)))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(int(ends[-1]) + 1, np.int64)
        text[np.setdiff1d(np.arange(len(text)), ends, assume_unique=True)] = np.searchsorted(self.letters, _points("".join(words))) + 1
        word = np.repeat(np.arange(len(words)), lengths + 1)
        rows = self._sorted(text, ends[word] - np.arange(len(text)))
        before = np.append(0, text[:-1])[rows]
        self.size, self.word = len(text), word[rows]
        # A letter's place among all letters before rows is where its row went.
        self.places = np.sort(before * self.size + np.arange(self.size))
        self.before = before

    def _sorted(self, text: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Rows in order, by doubling the length that is compared; ``left`` is
        the number of letters before the word's end."""
        bits = int(len(self.letters)).bit_length()
        width, place = 62 // bits, np.arange(len(text))
        key = np.zeros(len(text), np.int64)
        for k in range(width):
            key = key << bits | np.where(k <= left, text[np.minimum(place + k, len(text) - 1)], 0)
        while True:
            rows = np.argsort(key, kind="stable")
            if width > left.max():
                return rows
            rank = np.empty(len(text), np.int64)
            rank[rows] = np.cumsum(np.append(1, key[rows][1:] != key[rows][:-1]))
            key = rank * (len(text) + 1) + np.where(width <= left, rank[np.minimum(place + width, len(text) - 1)], 0)
            width *= 2

    def codes(self, words: list[str]) -> np.ndarray:
        """The words' letters as numbers, -1 for those that the index lacks."""
        points = _points("".join(words))
        place = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[place] == points, place + 1, -1)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with one more letter in front."""
        low, high = (np.searchsorted(self.places, letter * self.size + at) for at in (low, high))
        return np.where(letter > 0, low, 0), np.where(letter > 0, high, 0)

    def fronts(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters stand before which interval's rows.  Small intervals
        are read; for large ones every letter is tried."""
        size, every = high - low, len(self.letters)
        small, large = np.flatnonzero(size <= every), np.flatnonzero(size > every)
        state = np.repeat(small, size[small])
        row = np.arange(len(state)) + np.repeat(low[small] - np.append(0, np.cumsum(size[small]))[:-1], size[small])
        seen = np.unique(state * (every + 1) + self.before[row])
        seen = seen[seen % (every + 1) > 0]
        return np.append(seen // (every + 1), np.repeat(large, every)), np.append(seen % (every + 1), np.tile(np.arange(1, every + 1), len(large)))


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


def one_error_apart(index: WordEndings, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words and of indexed words that end in the same ``exact``
    letters and have one error before them."""
    codes = index.codes(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)

    def step(states: np.ndarray) -> np.ndarray:
        """States one more letter of their own word further on."""
        word, used, low, high = states
        low, high = index.extend(codes[ends[word] - 1 - used], low, high)
        return np.stack([word, used + 1, low, high])[:, low < high]

    n = len(words)
    # State: word, letters used, interval.  At first, all rows that are the end of a word.
    right = np.stack([np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, np.count_nonzero(index.places < index.size))])
    wrong, found, waiting = np.empty((4, 0), np.int64), [], right
    while waiting.size or wrong.size:
        ready = waiting[1] >= exact[waiting[0]]
        word, used, low, high = waiting[:, ready]
        state, letter = index.fronts(low, high)
        new_low, new_high = index.extend(letter, low[state], high[state])
        inserted = np.stack([word[state], used[state], new_low, new_high])
        inside = used[state] < lengths[word[state]]
        own = codes[np.where(inside, ends[word[state]] - 1 - used[state], 0)]
        replaced = (inserted + [[0], [1], [0], [0]])[:, inside & (own != letter)]
        deleted = (waiting[:, ready] + [[0], [1], [0], [0]])[:, used < lengths[word]]
        wrong = np.concatenate([wrong, inserted, replaced, deleted], axis=1)
        wrong = wrong[:, wrong[2] < wrong[3]]
        whole = wrong[1] == lengths[wrong[0]]
        found.append(wrong[:, whole])
        wrong = step(wrong[:, ~whole])
        waiting = step(waiting[:, waiting[1] < lengths[waiting[0]]])
    word, _, low, high = np.concatenate(found, axis=1)
    # Rows with a word's end before them are whole words.
    low, high = np.searchsorted(index.places, low), np.searchsorted(index.places, high)
    whole = low < high
    pairs = np.unique(word[whole] * index.size + index.word[index.places[low[whole]]])
    return pairs // index.size, pairs % index.size


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each two distinct words that are
    one inserted, deleted or replaced letter apart, in both orders.

    ``vocabulary`` has distinct words of at least two letters and their ``n``.
    A word is searched for among those that share its first half and among
    those that share its second half.  If very many words share one, they are
    indexed in several parts, each of which the word is searched for in.
    """

    def keys(letters: Column, asked: bool) -> list[Column]:
        halves = F.left("word", F.floor(letters / 2).cast("int")), F.right("word", F.ceil(letters / 2).cast("int"))
        return [F.struct(F.lit(first).alias("first"), half.alias("half"), F.lit(asked).alias("asked")) for first, half in zip((True, False), halves)]

    # A word may be one letter longer or shorter than the one that looks for it.
    length = F.char_length("word")
    every = F.array(*keys(length, True), *[key for more in (-1, 0, 1) for key in keys(length + more, False)])
    dealt = vocabulary.select("word", "n", F.inline(F.array_distinct(every)))
    crowded = dealt.where("not asked").groupBy("first", "half").agg(F.ceil(F.count(F.lit(1)) / INDEXED).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    part = F.when(F.col("asked"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("word"), parts)))
    groups = 1 + vocabulary.count() * 4 // INDEXED
    dealt = (
        dealt.join(crowded, ["first", "half"], "left").select("word", "n", "asked", "first", "half", F.explode(part).alias("part"))
        .select("word", "n", "asked", "first", F.pmod(F.xxhash64("half", "part"), F.lit(groups)).alias("group"))
    )
    schema = StructType([StructField("word", StringType()), StructField("near", StringType()), StructField("near_n", LongType())])

    def search(rows: pa.Table) -> pa.Table:
        first = rows.column("first")[0].as_py()
        turned = [word[:: -1 if first else 1] for word in rows.column("word").to_pylist()]
        found, columns = [], list(zip(turned, rows.column("n").to_pylist(), rows.column("asked").to_pylist()))
        known, wanted = {word: n for word, n, asked in columns if not asked}, list({word: 0 for word, _, asked in columns if asked})
        if known:
            index, n = WordEndings(list(known)), np.fromiter(known.values(), np.int64)
            words = pa.array([word[:: -1 if first else 1] for word in known])
            for start in range(0, len(wanted), SEARCHED):
                some = wanted[start : start + SEARCHED]
                a, b = one_error_apart(index, some, np.array([(len(word) + (not first)) // 2 for word in some]))
                own = pa.array([word[:: -1 if first else 1] for word in some])
                found.append(batch_of(schema.fieldNames(), own.take(pa.array(a)), words.take(pa.array(b)), n[b]))
        return pa.Table.from_batches(found, to_arrow_schema(schema))

    # Groups are small in bytes but take long, so each may have a task of its own.
    return dealt.repartition(2 * groups, "first", "group").groupBy("first", "group").applyInArrow(search, schema).distinct()


def group_variants(spark: SparkSession, vocabulary: DataFrame, times: int = 2) -> DataFrame:
    """Each word with the spelling that it is probably meant to be.

    ``vocabulary`` has distinct words and their numbers ``n``.  A word's
    ``form`` is the most common word one letter away (the smallest on a tie),
    if that is at least ``times`` as common, which must be more than once.
    ``root`` is where following the forms ends, the word itself if it has no
    form.  ``n_near`` counts the words one letter away and ``form_n`` is the
    form's number.
    """
    path = scratch_path(spark, "spelling")
    vocabulary = stored(vocabulary.select("word", "n"), f"{path}/words")
    best = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    words = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    ), f"{path}/forms")
    # Each round doubles the number of forms that are followed.
    roots, turn = words.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{path}/roots-{turn}")
        roots, turn = moved.select("word", "root"), turn + 1
        if moved.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
