"""The corpus operators against plain versions, on made-up texts with odd rows."""

import math
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import byte_pairs, language_id, language_model, packing, quality_model, quality_rules, shingle_join, surrogates, topk_search, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "the river runs past old stone mills while small boats carry grain and salt towards the busy harbour market every single morning".split()
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def near(text: str, changes: int) -> str:
    words = text.split()
    for n in range(changes):
        words[(n * 37 + 11) % len(words)] = f"changed{n}"
    return " ".join(words)


BASE = prose(0, 120)
TEXTS = [
    None, "", " \n\t ", "one", "One", "two words", BASE, BASE, BASE.upper(), near(BASE, 1), near(BASE, 2), near(near(BASE, 2), 3), near(BASE, 30),
    prose(1, 400), prose(2, 30_000), "same five words here now " * 40, "a line\na line\n\nb ## $ %\r\n", "déjà vu – naïve text 漢字かな 👍🏽 é",
    "ends with <|endoftext|> and goes on", "x" * 50_000, " odd\u0085breaks\x00 here", *[prose(n, 60) for n in range(10, 30)],
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that operators might use themselves must not disturb them."""
    rows = [(n, text, "EN", "web", len(text or ""), n, "x") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long, digest string").repartition(3)


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r["doc_id"]: r for r in rows}


def test_top_k_equals_brute_force(spark):
    random = np.random.default_rng(0)
    vectors = [(n, random.integers(-2, 3, 20).astype(float).tolist()) for n in range(300)]  # few values, so many ties
    odd = [(300, None), (301, [None] * 20), (302, [math.nan] * 20), (303, [math.inf] * 20), (304, vectors[0][1])]
    table = topk_search.quantise(spark.createDataFrame(vectors + odd, "vec_id long, v array<float>").repartition(4), "vec_id", "v", scale=4)
    found = topk_search.top_k(spark, table, table.where("id % 50 = 0"), k=5).collect()
    whole = {n: np.floor(4 * np.array(v)) for n, v in [*vectors, odd[-1]]}
    expected = {(q, rank, *pair) for q in range(0, 300, 50)
                for rank, pair in enumerate(sorted((-int(whole[q] @ v), n) for n, v in whole.items() if n != q)[:5], 1)}
    assert {(r["query_id"], r["rank"], -r["score"], r["id"]) for r in found} == expected
    assert topk_search.top_k(spark, table.limit(0), table.limit(0), k=5).count() == 0


def test_tokens_equal_the_library_and_decode(docs):
    library = Tokenizer.from_file(VOCABULARY)
    library.no_truncation()
    library.no_padding()
    rows = by_id(byte_pairs.encode_texts(docs, VOCABULARY))
    for n, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert bytes(rows[n]["ids"]) == np.array(ids, "<u4").tobytes(), n
        assert rows[n]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(spark, docs):
    library = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack_documents(spark, docs, VOCABULARY, capacity=256).collect()
    sequences = {}
    for n, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((p for p in pieces if p["doc_id"] == n), key=lambda p: p["piece"])
        assert [p["start"] for p in own] == np.cumsum([0, *[p["length"] for p in own]])[:-1].tolist()
        assert sum(p["length"] for p in own) == len(ids) and (len(ids) > 256 or len(own) == 1)
        for p in own:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes())
            sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= 256
    assert len(sequences) <= 1 + -(-sum(p["length"] for p in pieces) // 256)
    assert packing.pack_documents(spark, docs.limit(0), VOCABULARY).count() == 0


def test_plan_uses_every_length_as_often_as_there_is():
    counts = {int(n): int(times) for n, times in zip(range(1, 101), np.random.default_rng(1).integers(0, 50, 100))}
    used = Counter()
    for lengths, times in packing.plan_sequences(counts, 100):
        assert sum(lengths) <= 100
        for length in lengths:
            used[length] += times
    assert +used == +Counter(counts)


def test_near_copies_equal_brute_force(spark, docs):
    sets = {}
    for n, text in enumerate(TEXTS):
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[n] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {n: n for n in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    rows = by_id(shingle_join.near_copy_groups(spark, docs))
    assert {n: (r["n_shingles"], r["component_id"]) for n, r in rows.items()} == {n: (len(sets[n]), group[n]) for n in sets}
    assert len({group[n] for n in (6, 7, 8, 9, 10, 11)}) < 6
    assert shingle_join.near_copy_groups(spark, docs.limit(0)).count() == 0


def test_measurements_and_ledger(docs):
    ledger = quality_rules.ledger(docs).withColumn("kept", quality_rules.passes()).withColumn("basic", quality_rules.passes("base"))
    rows = by_id(ledger)
    for n, text in enumerate(TEXTS):
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = rows[n]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected, n
        assert row["basic"] == (len(words) >= 10 and 100 * len(repeated) <= 20 * len(words))
        assert row["basic"] or not row["kept"]
    alone = {r["rule"]: r for r in quality_rules.ablation(ledger).collect()}
    assert alone["too_few_words"]["n_failed"] == sum(r["n_words"] < 10 for r in rows.values())


def test_language_model_beside_plain_frequencies(spark, docs):
    from pyspark.sql import functions as F

    rows = by_id(language_model.score(spark, docs, F.col("doc_id") % 4 != 0))
    tokens = [[*WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)})), ""] for text in TEXTS]
    counts = Counter(t for n, some in enumerate(tokens) if n % 4 for t in some)
    total = sum(counts.values())
    for n, some in enumerate(tokens):
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in some)
        assert (rows[n]["n_tokens"], rows[n]["n_known"], rows[n]["train_tokens"]) == (len(some), sum(counts[t] > 0 for t in some), total)
        assert rows[n]["base_score"] == pytest.approx(base, rel=1e-9) and rows[n]["score"] < 0


def test_language_model_knows_the_order_of_words(spark):
    from pyspark.sql import functions as F

    rows = [(n, "the grey boat carries salt to the old mill") for n in range(20)]
    rows += [(20, "the grey boat carries salt"), (21, "salt boat the carries grey"), (22, "boat carries the salt grey")]
    scores = {r["doc_id"]: r["score"] for r in language_model.score(spark, spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 20).collect()}
    assert len(scores) == 23 and scores[20] > scores[21] + 3 and scores[20] > scores[22] + 1 and scores[21] != scores[22]


def test_languages_from_text_and_surroundings(spark):
    english, german = "the boat and the river are old and grey today", "der alte Fluss und das graue Boot sind heute da"
    rows = [(n, (english, german)[n % 2], ("en", "de")[n % 2], f"host{n % 2}", None, None) for n in range(40)]
    rows += [(40, german, None, None, None, None), (41, german, "xx", "new", "new.de", "de"), (42, None, "de", "host1", None, None), (43, "12 34 !!", "en", "host0", None, None), (40, german, None, None, None, None)]
    items = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, domain string, suffix string")
    found = language_id.identify(spark, items).collect()
    assert len(found) == len(rows)
    found = {r["doc_id"]: r for r in found}
    assert all(found[n]["language"] == ("en", "de")[n % 2] and found[n]["accepted"] for n in range(40))
    assert found[40]["language"] == found[41]["language"] == "de"
    assert [(found[n]["language"], found[n]["accepted"]) for n in (42, 43)] == [(None, False)] * 2


def test_languages_are_those_that_texts_declare(spark):
    texts = {"en": "the boat and the river are old and grey today", "nl": "het oude schip vaart vandaag over de grijze rivier", "de": "der alte Fluss und das graue Boot sind heute da"}
    finnish = "tyttö juoksee metsässä ja kuuntelee lintujen laulua aamulla"
    rows = [(n, texts[lang], lang, f"host{n % 4}") for n, lang in enumerate([*texts] * 20)] + [(90, finnish, "fi", "host1"), (91, finnish, None, None), (92, texts["nl"], None, None)]
    items = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string").selectExpr("*", "string(null) domain", "string(null) suffix")
    found = {r["doc_id"]: (r["language"], r["accepted"]) for r in language_id.identify(spark, items).collect()}
    assert all(found[n] == (lang, True) for n, _, lang, _ in rows[:60]) and found[92] == ("nl", True)
    assert found[90] == found[91] == ("other", False)
    assert {(r["language"], r["accepted"]) for r in language_id.identify(spark, items.where("declared is null")).collect()} == {("other", False)}


def test_numbers_beside_words_do_not_hide_the_language(spark):
    # Made-up card numbers.
    texts = ["the boat and the river are old and grey today"] * 20 + ["the boat and the river are old " + "4111 1111 1111 1111 " * 20, "4111 1111 " * 9]
    items = spark.createDataFrame([(n, text, "en") for n, text in enumerate(texts)], "doc_id long, text string, declared string")
    found = language_id.identify(spark, items.selectExpr("*", "string(null) host", "string(null) domain", "string(null) suffix")).collect()
    assert {r["doc_id"]: r["accepted"] for r in found} == {n: n < 21 for n in range(22)}


def test_surrogates_keep_kind_identity_and_the_rest(spark):
    # Made-up people, addresses and secrets.
    texts = [
        "Write to ann.lee@mail.example.com or ANN.LEE@mail.example.com, not bob.ray@mail.example.com.", "Mrs. Petrova met Herr Braun.", None, "",
        "From 10.1.2.33, card 4111 1111 1111 1111, call +1 (310) 555-0100; password = hunter2hunter2", "Again ann.lee@mail.example.com", "No data, v1.2.3 of 2024-01-02.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    new = {r["id"]: r["text"] for r in surrogates.replace_entities(spark, docs, "key", "id").collect()}
    assert [new[n] for n in (2, 3, 6)] == [None, "", texts[6]]
    for secret in ("ann.lee", "bob.ray", "Petrov", "Braun", "10.1.2.33", "1111 1111", "555-0100", "hunter2"):
        assert not any(secret in (text or "") for text in new.values())
    first, shouted, other = re.findall(r"\S+@\S+\.com", new[0])
    assert new[5] == f"Again {first}" and shouted.lower() == first and first != other
    assert re.fullmatch(r"Mrs\. \p{L}+a met Herr \w+n\.".replace(r"\p{L}", r"\w"), new[1])
    assert re.fullmatch(r"From (\d+\.){3}\d+, card 4\d{3} \d{4} \d{4} \d{4}, call \+1 \(\d{3}\) \d{3}-\d{4}; password = \w{14}", new[4])


def test_surrogates_for_whole_names_and_national_numbers(spark):
    # Made-up people and numbers.
    found = {
        "Then Frau Anna Berg came.": "Anna Berg", "Ask Dr. Smith today": "Smith", "Dear Prof Mary J. Jones, hello": "Mary J. Jones", "For Herr Dr. Otto von Stein only": "Otto von Stein",
        "Call (310) 555-0100 now": "(310) 555-0100", "Call +33 1 23 45 67 89 now": "+33 1 23 45 67 89", "Call 310-555-0100.": "310-555-0100", "Call 01 23 45 67 89.": "01 23 45 67 89", "Call 030 1234567.": "030 1234567",
    }
    plain = ["On 2024-01-02 at 10:30 we sold 1,234 of 56 789 items.", "Version 1.2.3, page 310"]
    docs = spark.createDataFrame(list(enumerate([*found, *plain])), "doc_id long, text string")
    new = [r["text"] for r in sorted(surrogates.replace_entities(spark, docs, "key").collect())]
    assert new[len(found) :] == plain
    for text, (old, entity) in zip(new, found.items()):
        before, after = old.split(entity)
        assert text.startswith(before) and text.endswith(after) and len(text) == len(old)
        assert not {w for w in re.findall(r"\w{3,}", entity) if w != "von"} & set(re.findall(r"\w+", text)), text


def test_surrogates_for_secrets_after_names_in_any_case(spark):
    # Made-up secrets.
    texts = ['TOKEN = "0123456789abcdef0123456789abcdef01234567"', "API_KEY=swordfish99", "Password: opensesame1", "token=lowercase77"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(spark, docs, "key").collect()}
    for n, text in enumerate(texts):
        name, value = re.split(r"(?<=[=:])", text)
        assert new[n].startswith(name) and len(new[n]) == len(text) and value.strip(' "') not in new[n]


def test_surrogates_stay_distinct_when_few_are_free(spark):
    # Made-up two-letter names, of which many draw the same surrogate.
    names = [a + b for a in "BCDFGHJKLM" for b in "aeiou"]
    docs = spark.createDataFrame([(n, f"Dear Mr {name} of old") for n, name in enumerate(names)], "doc_id long, text string")
    new = [r["text"] for r in surrogates.replace_entities(spark, docs, "key").collect()]
    assert len(set(new)) == len(names) and not {text.split()[2] for text in new} & set(names)


def test_classifiers_on_texts_they_have_not_seen(spark, docs):
    def text(n: int) -> str:
        return prose(n, 40) + (" rotten filthy vermin" if n % 2 else " kind helpful friends")

    rows = spark.createDataFrame([(n, text(n)) for n in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2, n % 2) for n in range(200)] + [(5, None, None), (7_777, 1, 1)], "doc_id long, toxic int, quality int")
    for scores in (toxicity.score(spark, rows, toxicity.train(rows, labels)), quality_model.score(spark, rows, labels)):
        found = {r["doc_id"]: r["score"] for r in scores.collect()}
        assert len(found) == 302 and all(0 <= s <= 1 for s in found.values())
        assert sum((found[n] >= 0.5) == n % 2 for n in range(200, 300)) >= 95
    nothing = labels.limit(0)
    assert {r["score"] for r in toxicity.score(spark, docs, toxicity.train(docs, nothing)).collect()} == {0.5}
    assert {r["score"] for r in quality_model.score(spark, docs, nothing).collect()} == {0.5}


def test_pipeline_stages_keep_clean_documents(spark, docs, tmp_path):
    table = docs.select("doc_id", "text", "lang", "source", "n_chars")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {6, 13, *range(21, 41)} <= packed and not packed & {0, 1, 2, 3, 4, 5, 7, 8, 9, 15}
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, table.limit(0), str(tmp_path)).collect()


def test_pipeline_stages_judge_rows_with_missing_or_repeated_ids(spark):
    good = [prose(seed, 60) for seed in range(50, 54)]
    rows = [(1, good[0]), (1, good[0]), (2, good[1]), (2, "too short"), (None, good[2]), (None, "short too"), (None, good[0]), (3, good[3])]
    docs = spark.createDataFrame([(n, text, "en", "web", len(text)) for n, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted((r["doc_id"] or 9, r["text"]) for r in docs.collect()) == [(1, good[0]), (2, good[1]), (3, good[3]), (9, good[2])]
