"""Shared training utilities for small models: bounded sampling and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from wordprior.llm.documents import attach
from wordprior.llm.ragged import RaggedArray

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_MIN_STEP_SIZE = 1e-12


def sample_labelled_docs(
    texts: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and integer ``label`` of at most ``max_rows`` documents.

    Documents are sampled by a hash of their id. Null labels and labels of unknown documents are
    ignored. If a document has several labels, the maximum is used.
    """
    sampled_labels = (
        labels.select(
            col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return attach(texts, sampled_labels, "inner")


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: per-row column indices in ``columns``, entries in ``values``."""

    columns: RaggedArray
    values: np.ndarray

    @classmethod
    def of_lists(cls, columns: pa.ChunkedArray, values: pa.ChunkedArray) -> SparseRows:
        """Build a matrix from Arrow list arrays of column indices and values."""
        flat_values = RaggedArray.of_lists(values.combine_chunks()).values
        return cls(RaggedArray.of_lists(columns.combine_chunks()), flat_values)

    def to_lists(self) -> tuple[pa.Array, pa.Array]:
        """Return the column indices and values as Arrow list arrays."""
        return (
            self.columns.to_lists(),
            RaggedArray(self.values, self.columns.offsets).to_lists(),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        terms = np.append(weights.take(self.columns.values) * self.values, 0)
        return np.add.reduceat(terms, self.columns.offsets[:-1]) * (
            self.columns.lengths > 0
        )

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        terms = np.repeat(row_weights, self.columns.lengths) * self.values
        return np.bincount(self.columns.values, terms, n_columns)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Objective, initial_params: np.ndarray, tolerance: float = 1e-5
) -> np.ndarray:
    """Run L-BFGS until the relative loss decrease over recent steps falls below ``tolerance``."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    while losses[0] - loss > tolerance * abs(loss):
        direction = -_lbfgs_direction(gradient, history)
        step_size = 1.0
        slope = gradient @ direction
        while (
            not (trial := objective(params + step_size * direction))[0]
            < loss + 1e-4 * step_size * slope
        ):
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return params
        param_delta = step_size * direction
        grad_delta = trial[1] - gradient
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta))
        losses.append(loss)
        params, (loss, gradient) = params + param_delta, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
        ) * param_delta
    return direction
