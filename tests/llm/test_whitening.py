"""Whitening against exact sums in Python, and eigenvectors of matrices whose solution is known."""

import math

import numpy as np
import pytest

from panelcast.llm import whitening


def _known(values, seed=5):
    """A symmetric matrix in extended precision with these eigenvalues, made from exact reflections, and its eigenvectors."""
    size = len(values)
    basis, rng = np.eye(size, dtype=np.longdouble), np.random.default_rng(seed)
    for _ in range(size):
        v = rng.integers(-5, 6, size).astype(np.longdouble)
        if v.any():
            basis = basis - 2 * np.outer(basis @ v, v) / (v @ v)
    return (basis * values) @ basis.T, basis


@pytest.mark.parametrize("values", [
    [9, 5, 2, 1, .5, .25], [4, 1 + 1e-9, 1, 1 - 1e-9, 1e-3, 0], [3, 2 + 1e-12, 2, 1, 1e-7, 1e-7 + 1e-13],
    [1 + 1e-7, 1 + 5e-8, 1, 1 - 3e-8, 1 - 6e-8, 1 - 2e-7]])
def test_close_eigenvalues_are_told_apart(values):
    values = np.array(values, np.longdouble)
    matrix, basis = _known(values)
    got, vectors = whitening.refine_eigenvectors(matrix)
    order = np.argsort(-values)
    assert np.abs(got - values[order]).max() < 1e-17 * 10
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-17
    nearest = min(np.diff(np.sort(values)))
    signs = np.sign((vectors * basis[:, order]).sum(0))
    assert np.abs(vectors * signs - basis[:, order]).max() < 1e-18 * 50 / nearest


def test_equal_eigenvalues_give_an_orthonormal_basis():
    matrix, _ = _known(np.array([3, 1, 1, 1, 0, 0], np.longdouble))
    got, vectors = whitening.refine_eigenvectors(matrix)
    assert np.allclose(got.astype(float), [3, 1, 1, 1, 0, 0], atol=1e-16)
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-17
    assert not whitening.refine_eigenvectors(np.zeros((3, 3)))[0].any()


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, embedding array<float>, deviation double")


def test_rows_match_exact_sums(spark, tmp_path):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 40
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(mixed)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [1.0, math.nan, 1.0, 1.0, 1.0]), (903, [math.inf] * 5),
           (904, []), (905, [1.0, 2.0]), (None, rows[0][1]), (0, rows[0][1])]
    _table(spark, rows + odd).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whiten_embeddings(spark, str(tmp_path)).collect()

    used = [(i, [math.floor(64 * x) for x in v]) for i, v in rows + odd[-2:]]
    n, sums = len(used), [sum(v[k] for _, v in used) for k in range(5)]
    deviation = sorted((i or 0, sum((n * x - s) ** 2 for x, s in zip(v, sums))) for i, v in used)
    assert sorted((r.vec_id or 0, r.deviation) for r in got if r.component == 1) == deviation
    assert len(got) == 5 * n and {r.n for r in got} == {n}
    centred = np.array([v for _, v in used]) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for k in range(5):
        mine = {r.vec_id: r for r in got if r.component == k + 1}
        theirs = centred @ vectors[:, 4 - k] / math.sqrt(values[4 - k])
        both = np.array([mine[i].whitened for i, _ in rows])
        assert min(np.abs(both - theirs[:300]).max(), np.abs(both + theirs[:300]).max()) < 1e-9
        assert math.isclose(mine[5].explained, values[4 - k] / values.sum(), rel_tol=1e-9)
    assert max(r.identity_error for r in got) < 1e-9


def test_little_or_no_data(spark):
    for rows in ([], [(1, None)], [(1, [])]):
        table = _table(spark, rows)
        model = whitening.fit_whitening(table.select("embedding"))
        assert whitening.whiten(table, model, "vec_id", "embedding").collect() == []
        assert whitening.identity_error(table.select("embedding"), model) == 0
    one = _table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    got = whitening.whiten(one, whitening.fit_whitening(one.select("embedding")), "vec_id", "embedding").collect()
    assert [r.deviation for r in got] == [0, 0] and all(map(math.isnan, got[0].whitened))
    far = _table(spark, [(1, [3e38, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])])
    got = whitening.whiten(far, whitening.fit_whitening(far.select("embedding")), "vec_id", "embedding").collect()
    assert len(got) == 3 and got[0].deviation is None
