"""Whitening against numpy's own eigenvectors."""

import numpy as np
import pytest

from furrow.llm import whitening


def spectra():
    rng = np.random.default_rng(3)
    q = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    yield "spread", q * np.linspace(1, 9, 40) @ q.T
    yield "cluster", q * np.r_[np.full(5, 4.0), 3.9999999, np.linspace(1, 2, 34)] @ q.T
    yield "rank", q[:, :3] * [5.0, 2.0, 1.0] @ q[:, :3].T
    yield "diagonal", np.diag(np.arange(40.0))
    yield "zero", np.zeros((4, 4))
    yield "one", np.array([[2.0]])


@pytest.mark.parametrize("name, matrix", list(spectra()), ids=lambda x: x if isinstance(x, str) else "")
def test_principal_components(name, matrix):
    values, axes = whitening.principal_components(matrix, 16)
    exact = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert len(values) == (exact > 1e-12 * max(exact[0], 1)).sum()
    np.testing.assert_allclose(values, exact[:len(values)], rtol=1e-11)
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(values)), atol=1e-10)
    np.testing.assert_allclose(matrix @ axes, axes * values, atol=1e-10)


def test_whiten(spark, out_dir):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)), 3)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist(), 1) for i in range(100)]
    odd = [(None, vectors[1].tolist(), 1), (500, None, 1), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (502, [float("nan")] * 6, 1),
           (503, [float("inf")] * 6, 1), (504, [1.0, 2.0], 1), (505, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x int")
    found = whitening.whiten(table, out_dir).collect()
    fit = np.unique(np.floor(64 * vectors), axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    coordinates = {(r["vec_id"], r["component"]): r for r in found}
    assert len(found) == 6 * 401 and len(coordinates) == len(found)
    signs = {}
    for (vec_id, component), r in coordinates.items():
        x = np.floor(64 * (vectors[1] if vec_id is None else vectors[vec_id if vec_id < 900 else 0]))
        want = (x - total / n) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        if abs(want) > 1e-6:
            assert signs.setdefault(component, np.sign(want * r["whitened"])) == np.sign(want * r["whitened"])
        assert abs(abs(want) - abs(r["whitened"])) < 1e-8
        assert r["n"] == n and r["deviation"] == int(((n * x - total) ** 2).sum())
        assert abs(r["explained"] - values[component - 1] / values.sum()) < 1e-10 and r["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]], ids=["empty", "null", "equal"])
def test_nothing_to_whiten(spark, out_dir, rows):
    assert not whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), out_dir).collect()


def test_huge_entries_leave_other_rows_right(spark, out_dir):
    rows = [(i, [float(i), float(i % 3)]) for i in range(20)] + [(99, [1e300, 0.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), out_dir).collect()
    assert {r["vec_id"] for r in found} == {*range(20), 99}
    assert all(np.isfinite(r["whitened"]) and (r["deviation"] is None or r["deviation"] > 0) for r in found)
