"""Values that are larger or odder than most, made up for the tests."""

import re

import numpy as np
import pyarrow as pa

from shelfwise.llm import shingle_join, surrogates, toxicity


def test_large_sets_link_at_exactly_three_quarters():
    shared, every = 671_097, 894_796  # 100 * shared == 75 * every, beyond what 32-bit floats can tell
    for size, linked in ((shared, 1), (shared - 1, 0)):
        digest = np.repeat([1, 2], [every, size])
        shingle = np.append(np.arange(every), np.arange(size))
        zeros = np.zeros(len(digest), np.int64)
        sizes = np.repeat([every, size], [every, size])
        batch = pa.RecordBatch.from_arrays([pa.array(c) for c in (zeros, zeros, zeros, digest, sizes, shingle)], list("abcdef"))
        assert shingle_join._compare([batch]).num_rows == linked


def test_no_part_of_a_secret_stays(spark):
    secrets = ["k" * 100 + "Q7" * 50, "eyJhbGci0iJ.eyJzdWIi0iI.SflKxwRJSM", "hunter2!hunter2$x", "abc123!", "open,sesame;9", "hunter2@home2024", "correcthorsebattery"]
    frames = ["token={}", "password: {} and more", 'SECRET = "{}", next', "api_key='{}'"]
    texts = [frame.format(secret) for frame in frames for secret in secrets]
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(spark, docs, "key").collect()}
    for n, text in enumerate(texts):
        secret, frame = secrets[n % len(secrets)], frames[n // len(secrets)]
        assert new[n].startswith(frame.split("{}")[0]) and new[n].endswith(frame.split("{}")[1])
        for part in re.findall(r"\w{4,}", secret):
            assert part not in new[n], new[n]
    plain = spark.createDataFrame([(1, "The token: a sign. Her secret: the old mill, of course.")], "doc_id long, text string")
    assert surrogates.replace_entities(spark, plain, "key").first()["text"] == plain.first()["text"]


def test_toxicity_beside_a_column_with_the_label_s_name(spark):
    docs = spark.createDataFrame([(n, f"text {n % 2}", "x", 0.5) for n in range(20)], "doc_id long, text string, label string, weight double")
    labels = spark.createDataFrame([(n, n % 2) for n in range(10)], "doc_id long, toxic int")
    assert toxicity.score(spark, docs, toxicity.train(docs, labels)).count() == 20
