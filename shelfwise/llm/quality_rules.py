"""Quality rules kept as a ledger: every rule is judged once per text, its
failures are stored as bits beside the measurements, and versioned policies
choose afterwards which bits reject a text."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from shelfwise.llm.texts import WordHashes, batch_of, map_texts, windows

SYMBOLS = b"#*$%&|<>"
_SPACE = b"\t\n\x0b\x0c\r "
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CONTINUATION = bytes(range(0x80, 0xC0))
#: Words in a window whose second occurrence counts as repetition.
WINDOW = 5

MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]


#: Each rule by name, as the condition under which a text fails it.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 50 * word_chars",
}
#: The bit of each rule.  New rules go at the end, so that stored ledgers stay valid.
RULE_BITS = {name: 1 << n for n, name in enumerate(RULES)}
#: Which rules reject a text, by version of the policy.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "2": ("too_few_words", "repeated_windows", "many_symbols", "odd_word_length", "repeated_lines", "shouting"),
}
LATEST = "2"


def policy_mask(version: str) -> int:
    return sum(RULE_BITS[name] for name in POLICIES[version])


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measurements of every whole text; zeros for null and empty ones."""

    def start():
        hashes = WordHashes()

        def work(ids, texts):
            words, ends = hashes.of(texts, table=None)
            repeated = _repeated_words(words, ends)
            rows = []
            for text in texts:
                lines = [line for line in text.split(b"\n") if line.strip()]
                rows.append((
                    len(text.translate(None, _SPACE + _CONTINUATION)),
                    len(text) - len(text.translate(None, SYMBOLS)),
                    len(lines),
                    len(lines) - len(set(lines)),
                    len(text) - len(text.translate(None, _CAPITALS)),
                ))
            chars, symbols, lines, same_lines, capitals = np.array(rows, np.int64).reshape(-1, 5).T
            yield batch_of([id_column, *MEASUREMENTS], ids, np.diff(ends), chars, symbols, lines, same_lines, repeated, capitals)

        return work

    return map_texts(docs, start, [StructField(name, LongType()) for name in MEASUREMENTS], id_column, text_column)


def _repeated_words(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window which the text has twice."""
    keys, first = windows(words, ends, WINDOW)
    text = np.searchsorted(ends, first, side="right").astype(np.uint64)
    keys = keys ^ (text * np.uint64(0xD6E8FEB86659FD93))  # so that texts don't meet
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    change = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        found = first[twice[at] == keys]
        np.add.at(change, found, 1)
        np.add.at(change, found + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:-1] > 0)])
    return np.diff(covered[ends])


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measurements of every text and ``failures``, a bit for each rule
    that it fails.  Repeated rows get a row each."""
    bits = reduce(lambda a, b: a + b, [F.when(F.expr(fails), RULE_BITS[name]).otherwise(0) for name, fails in RULES.items()])
    return measure(docs, id_column, text_column).withColumn("failures", bits.cast("long"))


def passes(policy: str = LATEST, failures: str = "failures") -> Column:
    """Whether the stored bits pass a version of the policy."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger_rows: DataFrame, policy: str = LATEST) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that would be
    kept if it alone were dropped.  Both come from the counts of each
    combination of bits, so no text is read again."""
    combinations = ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("bits")).count()
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(RULE_BITS[name]).cast("long").alias("bit")) for name in POLICIES[policy]]))
    return (
        combinations.select("bits", "count", named.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        )
    )
