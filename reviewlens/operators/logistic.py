"""Binary logistic regression in few passes over the data.

Each pass sums the loss and its gradient over all rows.  Two of them also sum
the curvature: its diagonal for every weight, and the full matrix for the most
frequent terms.  The inverse of that matrix scales the steps, and the gradients
of earlier passes (L-BFGS) correct what it leaves out, so a fit takes about
fifteen passes whatever the number of rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Weights whose curvature is summed in full, against each other: a matrix of 8 MB.
CURVED_WEIGHTS = 1_000
CURVATURE_PASSES = (1, 4)
# Rows whose frequent terms a task spells out at a time: two matrices of 4 MB.
ROWS_AT_ONCE = 1_024
# Partial sums that reach the driver, or one summing task, at a time.
SUMS_AT_ONCE = 16
# Below this size a weight counts as precise by its absolute, no longer its relative, error.
SMALL_WEIGHT = 0.01


def _row_sums(batch: pa.RecordBatch, weights: np.ndarray, curved: np.ndarray | None) -> np.ndarray:
    """Loss, gradient and, if ``curved`` weights are given, curvature of some rows, as one array."""
    y, indices, values = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1), batch.column(2)
    n, size = len(y), len(weights)
    row = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(indices), 0).to_numpy(zero_copy_only=False))
    # The intercept is the last weight; every row has 1 there.
    row = np.concatenate([row, np.arange(n)])
    column = np.concatenate([indices.flatten().to_numpy(), np.full(n, size - 1)])
    value = np.concatenate([values.flatten().to_numpy(), np.ones(n)])
    margin = np.bincount(row, value * weights[column], n)
    p = 1.0 / (1.0 + np.exp(-margin))
    sums = [[np.sum(np.logaddexp(0.0, margin) - y * margin)], np.bincount(column, value * (p - y)[row], size)]
    if curved is not None:
        spread = p * (1.0 - p)
        place = np.full(size, -1)
        place[curved] = np.arange(len(curved))
        known = place[column] >= 0
        dense = np.zeros((n, len(curved)), dtype=np.float32)
        dense[row[known], place[column[known]]] = value[known]
        sums += [np.bincount(column, value * value * spread[row], size), ((dense * spread[:, None].astype(np.float32)).T @ dense).ravel()]
    return np.concatenate(sums)


def _sum_over(rows: DataFrame, parts: int, weights: np.ndarray, curved: np.ndarray | None) -> np.ndarray:
    """One pass: ``_row_sums`` of all rows, added up in a tree of tasks."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                sums = _row_sums(batch.slice(start, ROWS_AT_ONCE), weights, curved)
                total = sums if total is None else np.add(total, sums, out=total)
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()])], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for sums in batch.column(0):
                values = np.frombuffer(sums.as_buffer())
                total = values if total is None else total + values
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()])], ["sums"])

    sums = rows.mapInArrow(partial, "sums binary")
    while parts > SUMS_AT_ONCE:
        parts = math.ceil(parts / SUMS_AT_ONCE)
        sums = sums.repartition(parts).mapInArrow(add, "sums binary")
    return sum(np.frombuffer(r["sums"]) for r in sums.collect())


def _scaling(curvature: np.ndarray, size: int, curved: np.ndarray, penalty: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Multiplies a gradient by the inverse of the curvature, which counts as diagonal outside the curved weights."""
    diagonal = np.maximum(curvature[:size] + penalty, 1e-12)
    matrix = curvature[size:].reshape(len(curved), -1) + np.diag(penalty[curved])
    # A tiny addition keeps the matrix invertible when the intercept has hardly any curvature.
    inverse = np.linalg.inv(matrix + 1e-9 * np.eye(len(curved)) * matrix.diagonal().max())

    def scale(gradient: np.ndarray) -> np.ndarray:
        step = gradient / diagonal
        step[curved] = inverse @ gradient[curved]
        return step

    return scale


def fit_binary(
    rows: DataFrame, parts: int, n_weights: int, frequent: list[int], c: float = 1.0, max_passes: int = 1000, precision: float = 1e-4
) -> tuple[np.ndarray, float, int]:
    """Weights, intercept and number of passes at the minimum of ``c * sum(log-loss) + 0.5 * ||w||^2``.

    ``rows`` has a label (0 or 1, double) and the row's weight positions and
    values (arrays), in ``parts`` partitions; it is read once per pass, so it should be persisted.
    ``frequent`` lists the positions with the most rows, most frequent first.
    The last step is the first that changes no weight by more than ``precision``
    of its size.
    """
    size = n_weights + 1
    penalty = np.append(np.full(n_weights, 1.0 / c), 0.0)
    curved = np.sort(np.array([*frequent[: CURVED_WEIGHTS - 1], n_weights], dtype=np.int64))

    def loss_at(point: np.ndarray, number: int) -> tuple[float, np.ndarray, np.ndarray]:
        sums = _sum_over(rows, parts, point, curved if number in CURVATURE_PASSES else None)
        return sums[0] + 0.5 * penalty @ (point * point), sums[1 : size + 1] + penalty * point, sums[size + 1 :]

    point, passes = np.zeros(size), 1
    loss, gradient, curvature = loss_at(point, passes)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    scale = _scaling(curvature, size, curved, penalty)
    while passes < max_passes:
        step, shares = gradient.copy(), []
        for moved, turned in reversed(history):
            shares.append((moved @ step) / (moved @ turned))
            step -= shares[-1] * turned
        step = scale(step)
        for (moved, turned), share in zip(history, reversed(shares)):
            step += moved * (share - (turned @ step) / (moved @ turned))
        if np.all(np.abs(step) <= precision * np.maximum(SMALL_WEIGHT, np.abs(point))):
            point = point - step  # so small a step needs no pass to check it
            break
        length = 1.0
        while passes < max_passes:
            passes += 1
            tried = point - length * step
            new_loss, new_gradient, curvature = loss_at(tried, passes)
            if new_loss <= loss - 1e-4 * length * (step @ gradient) + 1e-12 * abs(loss):
                break
            length /= 2
        else:
            break
        if (tried - point) @ (new_gradient - gradient) > 0:
            history.append((tried - point, new_gradient - gradient))
        point, loss, gradient = tried, new_loss, new_gradient
        if len(curvature):
            scale, history = _scaling(curvature, size, curved, penalty), []
    return point[:-1], float(point[-1]), passes


# Executors run the Python helpers above without this package installed:
# ship this module's functions by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
