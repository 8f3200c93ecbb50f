"""Surrogate keys are dense, ordered and independent of partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.operators.keys import assign_surrogate_keys


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.text(max_size=4)), max_size=40),
       partitions=st.integers(min_value=1, max_value=7))
def test_keys_follow_order_with_nulls_last(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "name string").repartition(partitions)
    got = assign_surrogate_keys(df, "id", ["name"]).collect()
    assert sorted(r["id"] for r in got) == list(range(1, len(values) + 1))
    by_id = [r["name"] for r in sorted(got, key=lambda r: r["id"])]
    expected = sorted([v for v in values if v is not None], key=lambda s: s.encode("utf-8"))
    expected += [None] * sum(v is None for v in values)
    assert by_id == expected


def test_utf8_byte_order(spark):
    # Decomposed and composed accents and a leading space sort by bytes.
    names = ["école", "école", " ecole", "Ecole", "ecole"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r["name"] for r in sorted(assign_surrogate_keys(df, "id", ["name"]).collect(), key=lambda r: r["id"])]
    assert got == sorted(names, key=lambda s: s.encode("utf-8"))
