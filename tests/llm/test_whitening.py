"""Whitening against numpy's own eigenvectors, on made-up vectors."""

import math

import numpy as np
import pytest

from streamenrich.llm import eigen, whitening


@pytest.mark.parametrize("values", [range(1, 13), [5] * 6 + [2] * 6, [1, 1 + 1e-9, 1 + 2e-9, 0, 0, 3, 3, 7, 7, 7, 8, 9]])
def test_eigenpairs_also_of_close_values(values):
    rng = np.random.default_rng(1)
    basis, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    matrix = basis @ np.diag(np.array(values, float)) @ basis.T
    found, vectors = eigen.leading_eigenpairs(matrix, 8)
    assert np.allclose(found, sorted(values, reverse=True)[:8], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)


def made_up_vectors():
    rng = np.random.default_rng(2)
    rows = [(i, list(map(float, v))) for i, v in enumerate(rng.standard_normal((300, 6)) * [3, 2, 1, 1, .5, .1])]
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0] * 5]
    return rows + [(400 + i, v) for i, v in enumerate(odd)] + [rows[0]] * 20 + [(None, rows[1][1])]


def test_whitened_table_against_numpy(spark, tmp_path):
    rows = made_up_vectors()
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, whitened string, label int")
    df.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whiten_embeddings(spark, str(tmp_path), 4).collect()
    good = [(i, tuple(math.floor(64 * c) + 1_000_000 for c in v)) for i, v in rows if i is None or i < 400]
    fit = np.array(sorted({v for _, v in good}), float)
    n, spread = len(fit), np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    assert len(got) == 4 * len(good)
    signs, sums = {}, [sum(v[d] for v in {v for _, v in good}) for d in range(6)]
    by_id = dict(good)
    for r in got:
        x, k = by_id[r.vec_id], r.component - 1
        want = (np.array(x) - fit.mean(axis=0)) @ vectors[:, k] / values[k] ** 0.5
        sign = signs.setdefault(k, np.sign(want * r.whitened))
        assert r.whitened * sign == pytest.approx(want, abs=1e-8)
        assert (r.n, r.deviation) == (n, sum((n * c - s) ** 2 for c, s in zip(x, sums)))
        assert r.explained == pytest.approx(values[k] / np.trace(spread), rel=1e-9)
        assert r.identity_error < 1e-9


def test_other_columns_stay_and_clashing_names_give_way(spark):
    df = spark.createDataFrame([(i, [float(i), float(i * i % 7)], "x") for i in range(9)], "steps long, v array<float>, whitened string")
    found, model, _ = whitening.whiten(df, "v", 16)
    assert found.columns == ["steps", "v", "whitened", "steps_", "whitened_"] and len(model.values) == 2
    assert found.count() == 9


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 5])
def test_vectors_without_variance_have_no_components(spark, vectors):
    df = spark.createDataFrame([(v,) for v in vectors], "embedding array<double>")
    found, model, _ = whitening.whiten(df)
    assert len(model.values) == 0
    assert [len(r.whitened) for r in found.collect()] == [0] * sum(bool(v) for v in vectors)
