"""Spelling variants against a comparison of all words, on made-up words."""

from collections import Counter

import numpy as np

from shelfwise.llm import spelling_variants
from shelfwise.llm.spelling_variants import WordEndings, count_words, group_variants, one_error_apart


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def _words(seed: int, n: int, letters: str = "abé") -> list[str]:
    random = np.random.default_rng(seed)
    return sorted({"".join(random.choice(list(letters), random.integers(5, 9))) for _ in range(n)})


def test_search_finds_all_endings_with_one_error():
    words = _words(1, 900)
    index = WordEndings(words)
    asked = [*words[::7], "zzzzz", "ababaz"]
    exact = np.array([-(-len(word) // 2) for word in asked])
    found = set(zip(*map(list, one_error_apart(index, asked, exact))))
    assert found == {(i, j) for i, a in enumerate(asked) for j, b in enumerate(words) if a[-exact[i] :] == b[-exact[i] :] and _near(a, b)}


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        own = [other for other in counts if _near(word, other)]
        best = min(own, key=lambda other: (-counts[other], other), default=None)
        near[word], forms[word] = len(own), best if best and counts[best] >= 2 * n else None
    rows = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, n, near[word], counts.get(forms[word]))
    return rows


def test_variants_equal_brute_force(spark, monkeypatch):
    words = [*_words(2, 700), "é" * 3000, "é" * 2999, "a" + "é" * 2999]
    counts = {word: int(n) for word, n in zip(words, np.random.default_rng(3).zipf(1.3, len(words)).clip(3, 10**9))}
    vocabulary = spark.createDataFrame([(word, n, "x") for word, n in counts.items()], "word string, n long, near string")
    for indexed in (20_000, 40):  # the second splits halves that many words share
        monkeypatch.setattr(spelling_variants, "INDEXED", indexed)
        found = {r["word"]: tuple(r)[1:] for r in group_variants(spark, vocabulary).collect()}
        assert found == _expected(counts)
    assert any(root != form for form, root, *_ in found.values() if form)
    assert group_variants(spark, vocabulary.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Häuser HÄUSER häuser, river's river", None, "", "river " * 4000 + "×÷éàè", "x" * 70_000 + " ab×÷éàè ×÷éàè漢×÷éàè"]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n int").repartition(3)
    found = {r["word"]: r["n"] for r in count_words(docs).collect()}
    assert found == {"river": 4002, "×÷éàè": 3} and Counter(found)["häuser"] == 0
