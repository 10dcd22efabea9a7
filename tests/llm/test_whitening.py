import numpy as np

from ledgersync.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def whitened(spark, vectors):
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)]
    return whiten(spark.createDataFrame(rows, SCHEMA)).collect()


def test_components_match_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 12)) * np.linspace(3, 0.5, 12)
    vectors = [[float(c) for c in p] for p in points]
    vectors += vectors[:40] + [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e30] * 12, [1.0]]
    got = whitened(spark, vectors)
    x = np.floor(256 * points.astype(np.float32).astype(float)).astype(int)
    x = np.concatenate([x, x[:40]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    table = np.full((340, 4), np.nan)
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-12
        assert r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert np.isclose(r.explained, values[::-1][r.component - 1] / values.sum(), rtol=1e-12)
    signs = np.sign((table * expected).sum(axis=0))
    assert np.allclose(table, expected * signs, atol=1e-10)


def test_tables_without_variance_give_no_rows(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [None, []]) == []
    assert whitened(spark, [[1.0, 2.0]] * 3) == []


def test_only_components_with_variance_are_returned(spark):
    got = whitened(spark, [[float(i), 2.0 * i, 5.0] for i in range(9)])
    assert {r.component for r in got} == {1} and len(got) == 9
    assert np.isclose(np.var([r.whitened for r in got]), 1)


def test_deviations_beyond_a_long_are_null(spark):
    got = whitened(spark, [[1e12], [-1e12], [0.0]])
    assert {r.vec_id: r.deviation for r in got}[0] is None


def test_close_eigenvalues_converge_to_double_precision():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(80, 80)))[0]
    values = np.concatenate([[5, 4.999, 4.99, 4.9], np.linspace(4.8, 0, 76)])
    matrix = basis * values @ basis.T
    found, vectors = leading_eigenpairs(lambda v: matrix @ v, 80, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
