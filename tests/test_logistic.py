"""The few-pass solver against a dense Newton solution on made-up sparse rows."""

import numpy as np
import pytest

from reviewlens.operators import logistic


def newton(x: np.ndarray, y: np.ndarray, c: float) -> np.ndarray:
    x = np.column_stack([x, np.ones(len(y))])
    penalty = np.append(np.ones(x.shape[1] - 1), 0.0)
    point = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ point))
        hessian = c * (x.T * (p * (1 - p))) @ x + np.diag(penalty)
        point -= np.linalg.solve(hessian, c * x.T @ (p - y) + penalty * point)
    return point


@pytest.mark.parametrize(("curved", "c", "parts"), [(1_000, 1.0, 3), (8, 1.0, 20), (8, 30.0, 3)])
def test_fit_reaches_the_minimum_in_few_passes(spark, monkeypatch, curved, c, parts):
    monkeypatch.setattr(logistic, "CURVED_WEIGHTS", curved)
    rng = np.random.default_rng(curved)
    n, size = 1500, 60
    x = (rng.random((n, size)) < 1 / np.arange(2, size + 2)) * rng.random((n, size))
    x[:, 1] = x[:, 0] * 0.9  # two weights that depend on each other
    x[0] = 0
    y = (rng.random(n) < 1 / (1 + np.exp(-(x @ rng.normal(0, 3, size) + 0.5)))).astype(float)
    rows = [(float(label), np.flatnonzero(row).tolist(), row[row > 0].tolist()) for label, row in zip(y, x)]
    table = spark.createDataFrame(rows, "y double, places array<int>, amounts array<double>").repartition(parts).persist()
    weights, intercept, passes = logistic.fit_binary(table, parts, size, list(range(size)), c)
    table.unpersist()
    expected = newton(x, y, c)
    error = np.abs(np.append(weights, intercept) - expected)
    assert np.all((error <= 1e-5) | (error <= 1e-3 * np.abs(expected)))
    assert passes <= (15 if c == 1 else 30)


def test_passes_are_bounded(spark):
    rows = spark.createDataFrame([(1.0, [0], [1.0]), (0.0, [1], [1.0])], "y double, places array<int>, amounts array<double>")
    assert logistic.fit_binary(rows, 2, 2, [0, 1], max_passes=2)[2] == 2
