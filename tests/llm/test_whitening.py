"""Whitened vectors against numpy's own decomposition, on made-up vectors."""

import numpy as np
import pytest

from shelfwise.llm.whitening import largest_eigenvalues, main_components, tridiagonal, whiten

SCHEMA = "id long, vector array<long>, n int, component string"


def _symmetric(kind: str, n: int = 40) -> np.ndarray:
    random = np.random.default_rng(1)
    q, _ = np.linalg.qr(random.standard_normal((n, n)))
    values = {"apart": np.geomspace(1e4, 1e-3, n), "clusters": np.repeat([9.0, 9.0 - 1e-9, 2.0, 1.0], n // 4), "one": np.append(5.0, np.zeros(n - 1))}
    return {"diagonal": np.diag(np.arange(n, 0, -1.0)), "identity": np.eye(n)}.get(kind) if kind in ("diagonal", "identity") else (q * values[kind]) @ q.T


@pytest.mark.parametrize("kind", ["apart", "clusters", "one", "diagonal", "identity"])
def test_components_are_eigenvectors(kind):
    matrix = _symmetric(kind)
    main, side, q = tridiagonal(matrix)
    assert np.allclose(q @ (np.diag(main) + np.diag(side, 1) + np.diag(side, -1)) @ q.T, matrix, atol=1e-10 * np.abs(matrix).max())
    expected = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert np.allclose(largest_eigenvalues(main, side, 16), expected, atol=1e-12 * expected[0])
    values, vectors = main_components(matrix, 16)
    assert len(values) == (1 if kind == "one" else 16)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)


def test_whitened_vectors_equal_brute_force(spark):
    random = np.random.default_rng(2)
    x = (random.standard_normal((400, 12)) @ random.standard_normal((12, 12)) * 30).astype(int) + 1_000_000
    rows = [(n, v.tolist(), n, "x") for n, v in enumerate(x)]
    odd = [(400, None, 0, "x"), (401, [], 0, "x"), (402, [1, 2], 0, "x"), *[(n, x[0].tolist(), n, "x") for n in range(403, 420)], (None, x[1].tolist(), 0, "x")]
    found = whiten(spark, spark.createDataFrame(rows + odd, SCHEMA).repartition(5), k=5).collect()
    assert len(found) == 5 * (400 + 17 + 1)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - fit.mean(axis=0)) @ vectors[:, :5] / np.sqrt(values[:5])
    actual = np.zeros((420, 5))
    for r in found:
        if r["id"] is not None:
            actual[r["id"], r["component"] - 1] = r["whitened"]
            assert r["n"] == len(fit) and abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-12 and r["identity_error"] < 1e-9
    signs = np.sign((actual[:400] * expected).sum(axis=0))
    assert np.allclose(actual[:400] * signs, expected, atol=1e-9) and np.allclose(actual[403:], actual[0])
    assert {r["id"]: r["deviation"] for r in found}[7] == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[7], fit.sum(axis=0)))


def test_vectors_without_spread_give_no_rows(spark):
    assert whiten(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark, spark.createDataFrame([(n, [5, 6], 0, "") for n in range(3)], SCHEMA)).count() == 0
    assert {r["component"] for r in whiten(spark, spark.createDataFrame([(n, [n, 6], 0, "") for n in range(3)], SCHEMA)).collect()} == {1}
