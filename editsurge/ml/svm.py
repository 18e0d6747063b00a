"""Linear SVM with the hinge or the squared hinge loss, trained by distributed Newton steps.

Objective (intercept regularised as a feature of value 1, labels in {-1, +1}):

    f(w) = 0.5 w'w + C sum_i loss(1 - y_i w'x_i)

Each Newton step needs the loss, its gradient and its (generalised) Hessian over all rows.
Every task adds them up for its own rows, batch by batch, and Spark sums the tasks' totals. The
driver sees only (d + 1)^2 numbers and solves the small system. Rows that one task can hold
(``TASK_ROWS``) take all their steps in that task, without a Spark job for each. If the full step does not lower
the objective enough, one more pass over the rows evaluates a series of shorter ones.

The plain hinge has a kink and no curvature. It is replaced by a parabola within a narrow
band above the kink; the band is narrowed in stages, each starting from the weights of the
one before, until it no longer matters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editsurge.ml.trees import TASK_ROWS


def _design(df: DataFrame, cols, label: str) -> DataFrame:
    x = F.array(*[F.col(c).cast("double") for c in cols], F.lit(1.0))
    y = F.when(F.col(label) == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    return df.select(x.alias("x"), y.alias("y"))


#: Gives the sum over all rows of what a function gives for vectors and labels.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def _total(design: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``of`` gives for the vectors and labels of a batch."""
    def run(batches):
        total = 0.0
        for batch in batches:
            y = batch.column(1).to_numpy()
            total += of(batch.column(0).flatten().to_numpy().reshape(len(y), -1), y)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["v"])

    return design.mapInArrow(run, "v array<double>").agg(Summarizer.sum(array_to_vector("v")).alias("s")).first()["s"].toArray()


def _loss(margin: np.ndarray, band: float | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value, slope and curvature of the squared hinge, or of the hinge rounded off within ``band``."""
    m = np.maximum(margin, 0)
    if band is None:
        return m * m, 2 * m, 2.0 * (m > 0)
    return np.where(m < band, m * m / (2 * band), m - band / 2), np.minimum(m / band, 1), ((m > 0) & (m < band)) / band


def _objective(total: Total, w: np.ndarray, c: float, band: float | None) -> tuple[float, np.ndarray, np.ndarray]:
    """The objective at ``w``, its gradient and its Hessian."""
    def of(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        value, slope, curvature = _loss(1 - y * (x @ w), band)
        return np.concatenate([[value.sum()], (slope * y) @ x, ((x.T * curvature) @ x).ravel()])

    d, s = len(w), total(of)
    return 0.5 * float(w @ w) + c * s[0], w - c * s[1:1 + d], np.eye(d) + c * s[1 + d:].reshape(d, d)


def _descend(total: Total, w: np.ndarray, c: float, band: float | None, max_iter: int, tol: float) -> np.ndarray:
    """Newton steps from ``w`` to the minimum of the objective."""
    loss, grad, hess = _objective(total, w, c, band)
    first = max(float(np.linalg.norm(grad)), 1e-12)
    for _ in range(max_iter):
        step = -np.linalg.solve(hess, grad)
        enough = lambda t, value: value <= loss + 1e-4 * t * float(grad @ step)
        after = _objective(total, w + step, c, band)
        if not enough(1.0, after[0]):
            shorter = [w + 0.5**k * step for k in range(1, 16)]
            sums = total(lambda x, y: np.array([_loss(1 - y * (x @ v), band)[0].sum() for v in shorter]))
            t = next((0.5**k for k, (v, s) in enumerate(zip(shorter, sums), 1) if enough(0.5**k, 0.5 * v @ v + c * s)), 0.5**15)
            step = t * step
            after = _objective(total, w + step, c, band)
        w, (loss, grad, hess) = w + step, after
        if np.linalg.norm(grad) <= tol * first or np.linalg.norm(step) <= tol * (1 + np.linalg.norm(w)):
            break
    return w


def fit_svm(df: DataFrame, cols, label: str = "target", c: float = 1.0, loss: str = "squared_hinge", max_iter: int = 50,
            tol: float = 1e-6, last_band: float = 1e-3) -> np.ndarray:
    """Weights (features then intercept) minimising the regularised ``squared_hinge`` or ``hinge`` loss.

    With the plain hinge the objective ends within ``c * rows * last_band / 2`` of the least one.
    """
    if loss not in ("hinge", "squared_hinge"):
        raise ValueError(f"unknown loss {loss!r}")
    bands = [None] if loss == "squared_hinge" else [b for b in (1.0, 0.1, 0.01) if b > last_band] + [last_band]

    def fit(total: Total) -> np.ndarray:
        w = np.zeros(len(cols) + 1)
        for band in bands:
            w = _descend(total, w, c, band, max_iter, tol)
        return w

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        y = rows["y"].to_numpy()
        x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
        yield pa.RecordBatch.from_arrays([pa.array([fit(lambda of: of(x, y)).tolist()])], ["w"])

    design = _design(df, cols, label).persist()
    try:
        if 0 < design.count() <= TASK_ROWS:
            return np.array(design.coalesce(1).mapInArrow(run, "w array<double>").first()["w"])
        return fit(partial(_total, design))
    finally:
        design.unpersist()
