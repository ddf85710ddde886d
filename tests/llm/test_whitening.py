"""Whitening against a full eigenvalue decomposition."""

import numpy as np
import pytest

from cadence.llm.whitening import eigenvalues_above, fit_whitening, leading_components, whiten


def random_covariance(rng, eigenvalues):
    q, _ = np.linalg.qr(rng.standard_normal((len(eigenvalues), len(eigenvalues))))
    return (q * eigenvalues) @ q.T


@pytest.mark.parametrize(
    "eigenvalues",
    [
        [9.0, 5, 4, 3, 2, 1, 0.5, 0.1],
        [7.0, 7, 7, 7, 7, 7],
        [5.0, 3, 3, 3, 3, 3, 1],
        [2.0, 1, 0, 0, 0],
        [1e9, 1e3, 1, 1e-3, 1e-4],
        [4.0],
        list(np.linspace(1, 1.01, 40)),
    ],
)
def test_components_are_those_of_a_full_decomposition(eigenvalues):
    matrix = random_covariance(np.random.default_rng(3), np.array(eigenvalues))
    values, vectors = leading_components(matrix, 4)
    want = np.sort(np.linalg.eigvalsh(matrix))[::-1][:4]
    want = want[want > 1e-11 * want[0]]
    assert values == pytest.approx(want, rel=1e-9, abs=1e-12 * want[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * want[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_inertia_counts():
    matrix = random_covariance(np.random.default_rng(4), np.arange(1.0, 21))
    assert [eigenvalues_above(matrix, shift) for shift in (0, 0.5, 7.5, 19.9, 30)] == [20, 20, 13, 1, 0]
    assert eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0.0) == 1


def rows_of(spark, vectors):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string")


def test_whitened_rows(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((60, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 2).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, good[0], good[0]]
    rows = rows_of(spark, good + odd).repartition(5)
    model = fit_whitening(rows)
    x = np.unique(np.floor(np.array(good, dtype=float) * 256).astype(int), axis=0)
    n, sums = len(x), x.sum(axis=0)
    assert (model.n, model.sums.tolist()) == (n, sums.tolist())
    got = {r.vec_id: r for r in whiten(rows, model).collect()}
    assert sorted(got) == [*range(60), 65, 66] and got[65].whitened == got[0].whitened
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for i in range(60):
        v = np.floor(np.array(good[i], dtype=float) * 256)
        assert got[i].deviation == sum(int(d) ** 2 for d in n * v.astype(int) - sums)
        want = ((v - sums / n) @ vectors / np.sqrt(values))[::-1][:4]
        assert np.abs(got[i].whitened) == pytest.approx(np.abs(want), abs=1e-9)
    assert model.identity_error < 1e-9


def test_too_little_to_whiten(spark):
    nothing = rows_of(spark, [None, []])
    assert fit_whitening(nothing) is None and whiten(nothing, None).collect() == []
    single = rows_of(spark, [[1.0, 2.0]] * 3)
    assert [r.whitened for r in whiten(single, fit_whitening(single)).collect()] == [[]] * 3
    with pytest.raises(Exception, match="of 2 and of 1|of 1 and of 2"):
        fit_whitening(rows_of(spark, [[1.0, 2.0], [1.0]]))
    huge = rows_of(spark, [[1e9, 0.0], [0.0, 1e9], [-1e9, 5.0]])
    assert {r.deviation for r in whiten(huge, fit_whitening(huge)).collect()} == {None}
