"""Whitening against NumPy's eigenvalues, exact whole-number sums, and odd vectors."""

import math
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.whitening import eigenvalues_above, fit_whitening, leading_eigenpairs, whiten, whitened_embeddings


def covariance(values, seed):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    matrix = q * np.array(values, float) @ q.T
    return (matrix + matrix.T) / 2


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([0, 1e-6, 0.5, 1, 1.0001, 2, 3, 50, 1e4]), min_size=1, max_size=20), st.integers(0, 1000))
def test_eigenpairs_of_any_spectrum(values, seed):
    matrix = covariance(values, seed)
    found, vectors = leading_eigenpairs(matrix, 16)
    wanted = sorted((v for v in values if v > 1e-12 * sum(values)), reverse=True)[:16]
    assert found == pytest.approx(wanted, rel=1e-6, abs=1e-9 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-9
    for shift in (-1.0, 0.75, 10.0):
        assert eigenvalues_above(matrix, shift) == sum(v > shift for v in values)


def test_counts_with_zero_diagonal():
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_stored_embeddings(spark):
    for folder in ("odd", "sf0.01"):
        source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        stored = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{source}/embeddings.parquet").collect()}
        usable = {k: v for k, v in stored.items() if v is not None and all(c is not None and math.isfinite(c) for c in v)}
        x = {k: [math.floor(64 * c) + 1_000_000 for c in v] for k, v in usable.items()}
        fit = [list(v) for v in {tuple(v) for v in x.values()}]
        n, sums = len(fit), [sum(c) for c in zip(*fit)]
        plain = np.cov(np.array(fit, float).T, bias=True)
        values, vectors = np.linalg.eigh(plain)
        rows = whitened_embeddings(spark, source).collect()
        assert len(rows) == 16 * len(usable)
        for r in rows:
            centred, k = np.array(x[r["vec_id"]]) - np.array(sums) / n, r["component"]
            assert r["n"] == n and r["deviation"] == sum((n * c - s) ** 2 for c, s in zip(x[r["vec_id"]], sums))
            assert abs(r["whitened"]) == pytest.approx(abs(centred @ vectors[:, -k]) / math.sqrt(values[-k]), abs=1e-6)
            assert r["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9) and r["identity_error"] < 1e-9


def test_odd_vectors(spark):
    made = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 1.0]), (2, None), (3, []), (4, [1.0]), (5, [math.nan, 1.0]), (6, [None, 1.0]), (7, [math.inf, 0.0]), (8, [0.5, 9.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in made], "id long, v array<double>, n int")
    model = fit_whitening(table, "v")
    rows = whiten(table, model, "v").collect()
    assert model.n == 3 and len(model.values) == 2
    assert sorted((r["id"] or 0) for r in rows) == [0, 1, 1, 8] and all(len(r["whitening"]["components"]) == 2 for r in rows)
    assert fit_whitening(table.limit(0), "v") is None
    assert len(fit_whitening(table.where("id = 1"), "v").values) == 0
    huge = spark.createDataFrame([([1e300],), ([-1e300],), ([0.0],)], "v array<double>")
    assert [r["whitening"]["deviation"] is None for r in whiten(huge, fit_whitening(huge, "v"), "v").collect()].count(True) == 2
