"""The language model beside plain versions with exact counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language_model as lm
from shelfwise.llm.word_keys import BLOCK, word_keys


def made_up_texts(n=400):
    """Word salad for the tests, in which some pairs and triples are common."""
    draw = np.random.default_rng(5)
    phrases = [" ".join(f"w{k}" for k in draw.integers(0, 60, size)) for size in draw.integers(1, 6, 50)]
    texts = [" ".join(phrases[k] for k in np.minimum(draw.zipf(1.3, draw.integers(1, 30)), 50) - 1) for _ in range(n)]
    return [None, "", " \n\t", "Unknown", *texts]


def test_word_keys_are_the_same_wherever_a_word_stands():
    long = b"x" * (BLOCK + 7)
    texts = [b"", b"one Two", b" \x0b", b"two  one\n" * 100_000, long + b" one", b"\xc3\x84 " + long, b"owt eno"]
    keys, ends = word_keys(texts)
    assert np.diff(ends).tolist() == [len(text.split()) for text in texts]
    seen = {}
    for word, key in zip((word for text in texts for word in text.lower().split()), keys.tolist()):
        assert seen.setdefault(word, key) == key
    assert len(set(seen.values())) == len(seen) == 6
    assert len(word_keys([])[0]) == 0


def test_filter_tells_powers_of_two():
    draw = np.random.default_rng(1)
    keys = np.unique(draw.integers(1, 2**62, 60_000, np.uint64))  # all in the first of four segments
    counts = draw.integers(1, 5000, len(keys))
    counts[: len(keys) // 2] = 1
    row = {"segment": [0], "words": [keys.tobytes()], "counts": [counts.tobytes()], "filter": [lm.filled(lm._low(keys, 2), counts).tobytes()]}
    model = lm.SharedSegments(pa.table(row), 2)
    powers, expected = model.powers(keys), np.floor(np.log2(counts))
    assert (powers >= expected).all() and (powers > expected).mean() < 0.012
    assert not model.powers(keys | np.uint64(1 << 63)).any()
    assert (model.words_seen(keys) == counts).all() and not model.words_seen(keys + np.uint64(1 << 62)).any()


def plain_scores(texts, learn):
    tokens = [["<", *(text or "").lower().split(), ">"] for text in texts]
    counts = [Counter(tuple(some[i : i + n]) for some, yes in zip(tokens, learn) if yes for i in range(len(some) - n + 1)) for n in (1, 2, 3)]
    words = {w: c for w, c in counts[0].items() if w != ("<",)}
    total = sum(words.values())

    def seen(*gram):
        count = counts[len(gram) - 1][gram]
        return count if len(gram) == 1 else 2 ** int(math.log2(count)) if count > 1 else 0

    def given(both, before, shorter):
        return (lm.MOST_TRUST * min(both, before) + (lm.PRIOR + (1 - lm.MOST_TRUST) * before) * shorter) / (before + lm.PRIOR)

    for some in tokens:
        score = 0
        for i in range(1, len(some)):
            chance = given(seen(*some[i - 1 : i + 1]), seen(some[i - 1]), (seen(some[i]) + 0.1) / (total + 0.1 * (len(words) + 1)))
            if i > 1 and (before := seen(*some[i - 2 : i])):
                chance = given(seen(*some[i - 2 : i + 1]), before, chance)
            score += math.log10(chance)
        yield score


def test_scores_beside_exact_counts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in lm.score(spark, docs, F.col("doc_id") % 5 != 0).collect()}
    expected = list(plain_scores(texts, [n % 5 != 0 for n in range(len(texts))]))
    # A word's count is told within 6%, and the filter's rare wrong answers touch few texts.
    near = [abs(found[n]["score"] - score) < 0.03 * found[n]["n_tokens"] for n, score in enumerate(expected)]
    assert len(found) == len(texts) and np.mean(near) > 0.95
    unseen = [n for n in range(4, len(texts)) if n % 5 == 0]
    assert sum(found[n]["score"] for n in unseen) > sum(found[n]["base_score"] for n in unseen)


def test_several_sets_of_segments_tell_the_same_as_one(spark):
    rows = [(None if n % 7 == 0 else n // 2, text, n) for n, text in enumerate(made_up_texts(60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    one, several = ([tuple(r) for r in lm.score(spark, docs, F.col("row") % 3 != 0, most_shared=most).collect()] for most in (1 << 20, 300))
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[5]))
    for a, b in zip(order(one), order(several), strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-9)


def test_no_text_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in lm.score(spark, docs, F.lit(None).cast("boolean")).collect()}
    assert [found[n]["n_tokens"] for n in (1, 2)] == [3, 1] and found[1]["n_known"] == found[1]["train_tokens"] == 0
    assert lm.score(spark, docs.where("false"), F.lit(True)).count() == 0
