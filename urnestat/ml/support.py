"""Linear support-vector classifiers, one for each label against the others, fitted together.

The summed hinge loss plus half the squared weights has one optimum, but a kink in every row's
loss. It is approached by Newton's method on smooth losses that come ever closer to the hinge.
Each step is one pass over the rows, which adds up slopes and curvatures for all labels, and the
number of steps hardly depends on the number of rows.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

# Widths over which the hinge's kink is rounded off. Every row's loss is off by less than the last.
WIDTHS = [2.0 ** -i for i in range(11)]
# A step that promises less than this share of the loss ends a width.
ENOUGH = 1e-8
MAX_PASSES = 1000
# Rows that a task holds at once.
BLOCK_ROWS = 2048


def _blocks(rows: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Labels and features, with a last one that is always 1, of some rows at a time."""
    for some in batched(rows, BLOCK_ROWS):
        x = np.array([r["features"].toArray() for r in some])
        yield np.array([r["_y"] for r in some]), np.column_stack([x, np.ones(len(x))])


def _sums(weights: np.ndarray, widths: np.ndarray) -> Callable[[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each label, the loss of a block with its slopes and curvatures, in one row."""
    def add_up(block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        (y, x), out = block, []
        for label, (w, width) in enumerate(zip(weights, widths)):
            sign = np.where(y == label, 1.0, -1.0)
            missing = (1 - sign * (x @ w)) / width
            slope = np.exp(-np.logaddexp(0, -missing))
            curve = (x * (slope * (1 - slope) / width)[:, None]).T @ x
            out.append(np.concatenate([[width * np.logaddexp(0, missing).sum()], -(sign * slope) @ x, curve.ravel()]))
        return np.array(out)
    return add_up


def fit_hinge(rows: DataFrame, n_labels: int, c: float) -> np.ndarray:
    """Weights of each label, the intercept last, for ``rows(_y, features)`` with labels from 0:
    they minimise ``c`` times the summed hinge loss plus half the squared weights."""
    blocks = rows.rdd.mapPartitions(_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    size = len(rows.first()["features"]) + 1
    penalty = np.append(np.ones(size - 1), 0.0)
    base, step = np.zeros((n_labels, size)), np.zeros((n_labels, size))
    stage, least, promised = np.zeros(n_labels, dtype=int), np.full(n_labels, np.inf), np.zeros(n_labels)
    for _ in range(MAX_PASSES):
        tried = base + step
        sums = c * blocks.map(_sums(tried, np.take(WIDTHS, stage, mode="clip"))).treeReduce(operator.add)
        for i in np.flatnonzero(stage < len(WIDTHS)):
            w, loss = tried[i], sums[i, 0] + (penalty * tried[i] ** 2).sum() / 2
            if loss > least[i] - 1e-4 * promised[i] and np.abs(step[i]).max() > 1e-12:
                step[i], promised[i] = step[i] / 2, promised[i] / 2
                continue
            slopes = sums[i, 1:size + 1] + penalty * w
            curves = sums[i, size + 1:].reshape(size, size) + np.diag(penalty)
            curves[-1, -1] += 1e-9
            base[i], least[i], step[i] = w, loss, -np.linalg.solve(curves, slopes)
            promised[i] = -slopes @ step[i]
            if promised[i] < ENOUGH * max(loss, c):
                stage[i], least[i] = stage[i] + 1, np.inf
                if stage[i] == len(WIDTHS):
                    step[i] = 0
        if (stage == len(WIDTHS)).all():
            break
    blocks.unpersist()
    return base
