import numpy as np
import pytest

from shelfwise.llm import texts


@pytest.mark.parametrize("together", [2, 128])
def test_sums_of_many_tasks(spark, monkeypatch, together):
    monkeypatch.setattr(texts, "ADDED_TOGETHER", together)
    rows = [(n % 3 or None, np.array([n, -1.0]).tobytes()) for n in range(60)]
    sums = spark.createDataFrame(rows, "key int, sums binary").repartition(11)
    found = {r["key"]: np.frombuffer(r["sums"]).tolist() for r in texts.added_up(sums, "key").collect()}
    assert found == {key: [sum(n for n in range(60) if n % 3 == (key or 0)), -20.0] for key in (None, 1, 2)}
    assert texts.added_up(sums.limit(0), "key").collect() == []
