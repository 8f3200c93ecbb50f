"""Fingerprints of versions against plain sets of passages, on made-up texts."""

from collections import Counter

import numpy as np

from shelfwise.llm.neighbours import with_next
from shelfwise.llm.version_sketch import PASSAGE, Passages, compare_versions, differences


def _text(seed: int, lines: int) -> str:
    random = np.random.default_rng(seed)
    return "\n".join(" ".join(random.choice(["mill", "river", "böat", "grain", "漢字"], 9)) for _ in range(lines))


def _tail_swapped(text: str, after: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + after[:half]


TEXTS = [None, "", "a", "one line", "one line", _text(1, 5), _text(1, 5) + "\nmore", _text(2, 3000), "same\n" * 500, "same\n" * 700, "x" * 9000, "\n\n\n",
         *[_text(n, n % 9) for n in range(10, 60)]]


def _near(a: str, b: str) -> float:
    a, b = (Counter(PASSAGE.findall(text.encode())) for text in (a, b))
    return (a & b).total() / (a | b).total() if a or b else 1.0


def test_versions_equal_plain_comparison(spark):
    rows = [(n, text, _tail_swapped(text or "", TEXTS[n - 1] or ""), TEXTS[n - 1]) for n, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, likeness string").repartition(4)
    found = {r["doc_id"]: r for r in compare_versions(table, ["edited", "likeness"]).collect()}
    assert len(found) == len(TEXTS)
    for n, text, *versions in rows:
        text, r = text or "", found[n]
        assert r["n_chars"] == len(text)
        for name, other in zip(("edited", "likeness"), versions):
            other = other or ""
            assert abs(r[name]["likeness"] - _near(text, other)) < 1e-12
            old, new = Counter(PASSAGE.findall(text.encode())), Counter(PASSAGE.findall(other.encode()))
            assert (len(r[name]["added"]), len(r[name]["removed"])) == ((new - old).total(), (old - new).total())
            for k, same in enumerate(TEXTS):
                assert (r[name]["fingerprint"] == found[k]["fingerprint"]) == (other == (same or ""))


def test_the_differing_passages_are_recovered():
    passages = Passages([text.encode() for text in ("a\nb\nc\nc\n", "a\nc\nd\n", "b\n", "d\n", "c\n")])
    pair, keys, added = differences(passages, np.array([1]), np.array([0]))
    single = {name: Passages([name.encode() + b"\n"]).keys[0] for name in "bd"}
    assert not pair.any() and set(keys[added]) == {single["d"]} and len(keys[~added]) == 2 and single["b"] in keys[~added]


def test_each_document_has_the_next_beside_it(spark):
    schema = "doc_id long, text string, run int, place string"

    def pairs(rows):
        found = with_next(spark.createDataFrame([(n, text, 0, "x") for n, text in rows], schema).repartition(3)).collect()
        return Counter((r["doc_id"], r["text"], r["next_text"]) for r in found)

    assert not pairs([]) and pairs([(1, "one")]) == Counter([(1, "one", "one")])
    odd = [(None, "none"), (None, None), (5, "b"), (5, "a"), (9, "nine"), (9, "nine")]
    assert pairs(odd) == Counter([(9, "nine", "nine"), (9, "nine", "a"), (5, "a", "b"), (5, "b", ""), (None, "", "none"), (None, "none", "nine")])
    many = [(n * n, f"text {n}") for n in range(1000)]
    assert pairs(many) == Counter((n * n, f"text {n}", f"text {(n - 1) % 1000}") for n in range(1000))
