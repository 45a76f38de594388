"""Whitening against exact sums and numpy's own eigenvectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from cadenza.llm import jobs, whitening


@pytest.mark.parametrize("spectrum", [
    [1.0, 2, 3], [5.0] * 4 + [3.0] * 8 + [0.0] * 9, list(2.0 ** -np.arange(40)), [1.0] * 7, [0.0, 0.0], [4.0], list(np.linspace(1, 1.001, 64)),
])
def test_eigen_components(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    values, columns = whitening.eigen_components(matrix)
    scale = max(spectrum) or 1
    assert np.allclose(values, sorted(spectrum, reverse=True), atol=1e-13 * scale)
    assert np.allclose(columns.T @ columns, np.eye(len(spectrum)), atol=1e-12)
    assert np.allclose(matrix @ columns, columns * values, atol=1e-12 * scale)


def _write(spark, tmp_path, rows):
    path = str(tmp_path / "corpus")
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int").repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return path


def test_whitened_embeddings(spark, tmp_path):
    made = np.random.default_rng(2).normal(size=(300, 20)) * np.linspace(0.2, 3, 20) + 7
    made[200:290] = made[0]  # copies count once
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0]]
    rows = [(i, [float(c) for c in v], 0) for i, v in enumerate(made)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    got = jobs.whitened_embeddings(spark, _write(spark, tmp_path, rows)).collect()

    x = np.floor(64 * made).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    values, columns = np.linalg.eigh(centred.T @ centred / n)
    values, columns = values[::-1], columns[:, ::-1]
    z = (n * x - sums) / n @ columns / np.sqrt(values)
    assert len(got) == 300 * 16 and {r.n for r in got} == {n}
    signs = {}
    for r in got:
        at = r.component - 1
        sign = signs.setdefault(at, np.sign(r.whitened * z[r.vec_id, at]))
        assert r.whitened == pytest.approx(sign * z[r.vec_id, at], abs=1e-9)
        assert r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - sums)
        assert r.explained == pytest.approx(values[at] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


def test_few_or_equal_vectors_have_no_components(spark, tmp_path):
    assert jobs.whitened_embeddings(spark, _write(spark, tmp_path / "a", [(1, [1.0, 2.0], 0)] * 3)).count() == 0
    assert jobs.whitened_embeddings(spark, _write(spark, tmp_path / "b", [(1, None, 0)])).count() == 0
    line = jobs.whitened_embeddings(spark, _write(spark, tmp_path / "c", [(i, [float(i), 2.0 * i], 0) for i in range(9)])).collect()
    assert len(line) == 9 and {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)


def test_deviations_too_large_for_a_long_are_null(spark):
    model = whitening.Whitening(10**9, np.array([0, 0]), np.eye(2), np.ones(2), 2.0)
    vectors = spark.createDataFrame([([5, 7],), ([1, 0],)], "x array<long>")
    got = [r[0] for r in vectors.select(whitening.whiten("x", model)["deviation"]).collect()]
    assert Fraction(got[1]) == 10**18 and got[0] is None
