import numpy as np
import pytest

from lotwise.llm.whitening import integer_vectors, whiten

SHAPE = "vec_id long, embedding array<float>"


def run(spark, rows, components=8, shape=SHAPE):
    return whiten(integer_vectors(spark.createDataFrame(rows, shape).repartition(5)), components).collect()


def test_equals_numpy_and_whitens(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) + rng.normal(size=12)).astype(np.float32)
    found = run(spark, [(i, v.tolist()) for i, v in enumerate(vectors)])
    x = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 700 * 8 and {r.n for r in found} == {700}
    white = np.empty((700, 8))
    for r in found:
        assert int(r.deviation) == int(deviation[r.vec_id])
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        white[r.vec_id, r.component - 1] = r.whitened
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(np.abs(white) - np.abs(expected)).max() < 1e-8
    assert np.abs(np.cov(white.T, bias=True) - np.eye(8)).max() < 1e-9
    assert {r.identity_error for r in found}.pop() < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(i, [1e9 * (i % 3), -1e9 * i, float(i * i)]) for i in range(30)]
    found = run(spark, rows, shape="vec_id long, embedding array<double>")
    x = [[int(1024 * c) + 100_000 for c in v] for _, v in rows]
    sums = [sum(column) for column in zip(*x)]
    assert {(r.vec_id, int(r.deviation)) for r in found} == {
        (i, sum((30 * c - s) ** 2 for c, s in zip(v, sums))) for i, v in enumerate(x)}


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [0.0, 5.0]), (3, [2.0, 1.0]), (4, None), (5, []), (6, [None, 1.0]),
            (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [1.0])]
    found = run(spark, rows)
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (3, 1), (3, 2)]
    assert {r.n for r in found} == {4}
    assert run(spark, []) == []
    assert run(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []


def test_directions_without_variance_are_left_out(spark):
    found = run(spark, [(i, [float(i), 2.0 * i, 7.0]) for i in range(20)])
    assert {r.component for r in found} == {1} and found[0].explained == pytest.approx(1)


def test_clashing_columns(spark):
    rows = [(i, [float(i), float(i * i % 7)], "x", 5) for i in range(9)]
    assert len(run(spark, rows, shape="vec_id long, embedding array<float>, vector string, component int")) == 18
