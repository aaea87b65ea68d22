"""Whitening and vector codes against plain numpy versions."""

import hashlib

import numpy as np
import pytest

from wardflow.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<double>, label string, code string, n int"


@pytest.fixture(scope="module")
def table(spark):
    """300 vectors, with copies and a null id, among rows whose vectors can't be used."""
    random = np.random.default_rng(7)
    vectors = random.normal(size=(300, 16)) * np.linspace(2, 0.5, 16)
    vectors[40:90] = vectors[40]
    big = 9007199254740993  # not a double
    ids = [*range(299), big]
    rows = [(i, v.tolist(), [None, "a", "b"][i % 3], "x", 1) for i, v in zip(ids, vectors)]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, "a", "x", 1) for i, v in enumerate(odd)] + [(None, vectors[5].tolist(), "a", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA), ids, vectors


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5.0, 2.0, 2.0, 2.0]), np.array([[0.0, 1], [1, 0]]), np.ones((6, 6)), np.eye(1),
    np.cov(np.random.default_rng(1).normal(size=(30, 200)))])
def test_leading_components_of_symmetric_matrices(matrix):
    all_values = np.linalg.eigvalsh(matrix)[::-1]
    for shift in (-1.5, 0.3, 1.7, 4.9):
        assert whitening.above(matrix, shift) == (all_values > shift).sum()
    values, vectors = whitening.leading(matrix, 4)
    assert len(values) == min(4, (all_values > 1e-9).sum()) and np.allclose(values, all_values[:len(values)], rtol=1e-10)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-9)


def test_whitened_vectors(table):
    rows, ids, vectors = table
    x = np.floor(256 * vectors)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh((distinct - sums / n).T @ (distinct - sums / n) / n)
    found = whitening.whiten(rows).toPandas()
    assert len(found) == 301 * 4 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    assert {r[0] for r in whitening.whiten(rows).select("vec_id").distinct().collect()} == {*ids, None}
    places = found.sort_values(["vec_id", "component"])["whitened"].to_numpy()[:1200].reshape(-1, 4)
    expected = (x - sums / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert np.allclose(np.abs(places), np.abs(expected), atol=1e-8)
    assert found["deviation"].max() == ((n * x - sums) ** 2).sum(1).max()


def test_whitening_without_variance(spark, table):
    assert whitening.whiten(table[0].where("vec_id >= 1000 and vec_id < 1005")).count() == 0
    assert whitening.whiten(table[0].where("vec_id between 40 and 89")).count() == 0  # all equal


def test_codes_equal_plain_clustering(table):
    rows, ids, vectors = table
    parts = np.floor(4096 * np.vstack([vectors, vectors[5]])).astype(np.int64).reshape(301, 4, 4)
    books = [np.vstack([parts[300:, p], parts[:4, p]]) for p in range(4)]  # the null id comes first

    def assign():
        far = np.stack([((parts[:, p, None] - books[p]) ** 2).sum(2) for p in range(4)], 1)
        return far.argmin(2), far.min(2).sum(1)

    for _ in range(3):
        codes, _ = assign()
        for p in range(4):
            for entry in set(codes[:, p].tolist()):
                books[p][entry] = parts[codes[:, p] == entry, p].sum(0) // (codes[:, p] == entry).sum()
    codes, errors = assign()
    labels = [[None, "a", "b"][i % 3] for i in ids] + ["a"]
    found = {r["vec_id"]: r for r in vector_codes.compress(rows, parts=4, entries=5, rounds=3).collect()}
    assert set(found) == {*ids, None}
    digest = hashlib.sha256(",".join(str(c) for b in books for c in b.ravel()).encode()).hexdigest()
    for i, code, error, label in zip([*ids, None], codes, errors, labels):
        assert (found[i]["code"], found[i]["error"]) == (bytes(code.tolist()).hex(), error)
        assert found[i]["label_error"] == sum(e for e, other in zip(errors, labels) if other == label)
        assert found[i]["codebooks_sha256"] == digest


def test_codes_of_few_vectors(table):
    rows = table[0]
    assert vector_codes.compress(rows.where("vec_id >= 1000 and vec_id < 1005")).count() == 0
    assert [r["error"] for r in vector_codes.compress(rows.where("vec_id < 3")).collect()] == [0, 0, 0]
    with pytest.raises(ValueError, match="16 components"):
        vector_codes.compress(rows, parts=5)
