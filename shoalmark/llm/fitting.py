"""Fit linear model weights on a bounded sample of training examples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shoalmark.llm.words import RaggedArray

SPARSE_ROW = "columns array<int>, amounts array<float>"

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


class SparseRows(NamedTuple):
    """A CSR matrix with one row per text: nonzero indices in ``columns``, values in ``amounts``."""

    columns: RaggedArray
    amounts: np.ndarray

    @classmethod
    def count(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int, num_columns: int
    ) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        flat_indices, counts = np.unique(
            rows * num_columns + columns, return_counts=True
        )
        offsets = np.searchsorted(flat_indices, np.arange(num_rows + 1) * num_columns)
        return cls(
            RaggedArray((flat_indices % max(num_columns, 1)).astype(np.int32), offsets),
            counts,
        )

    @classmethod
    def add_up(
        cls,
        rows: np.ndarray | int,
        columns: np.ndarray,
        values: np.ndarray,
        num_rows: int,
    ) -> SparseRows:
        """Build a matrix by summing the values for each (row, column) pair, dropping zero sums."""
        flat_indices, inverse = np.unique(
            rows << 32 | columns.astype(np.int64), return_inverse=True
        )
        sums = np.bincount(inverse, values).astype(float)
        flat_indices = flat_indices[sums != 0]
        offsets = np.searchsorted(flat_indices, np.arange(num_rows + 1) << 32)
        return cls(RaggedArray(flat_indices.astype(np.int32), offsets), sums[sums != 0])

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> SparseRows:
        columns, amounts = map(RaggedArray.from_arrow, rows.flatten())
        return cls(columns, amounts.values)

    def to_arrow(self) -> pa.StructArray:
        amounts = RaggedArray(
            self.amounts.astype(np.float32), self.columns.offsets
        ).to_arrow()
        return pa.StructArray.from_arrays(
            [self.columns.to_arrow(), amounts], self._fields
        )

    def minus(self, other: SparseRows) -> SparseRows:
        rows = np.append(self.columns.owners, other.columns.owners)
        columns = np.append(self.columns.values, other.columns.values)
        values = np.append(self.amounts, -other.amounts)
        return SparseRows.add_up(rows, columns, values, len(self.columns.sizes))

    def restricted(self, columns: np.ndarray) -> SparseRows:
        """Select ``columns``, which must be in ascending order, and reindex them from 0."""
        indices = np.searchsorted(columns, self.columns.values)
        mask = np.append(columns, -1)[indices] == self.columns.values
        return SparseRows(
            RaggedArray(indices, self.columns.offsets).where(mask), self.amounts[mask]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return RaggedArray(
            weights.take(self.columns.values) * self.amounts, self.columns.offsets
        ).sums()

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        products = np.repeat(row_weights, self.columns.sizes) * self.amounts
        return np.bincount(self.columns.values, products, num_columns).astype(float)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _lbfgs_direction(
    gradient: np.ndarray, history: deque, free: np.ndarray
) -> np.ndarray:
    """Compute the L-BFGS search direction over the free variables using the two-loop recursion."""
    pairs = [(step * free, grad_delta * free) for step, grad_delta in history]
    pairs = [
        (step, grad_delta) for step, grad_delta in pairs if step @ grad_delta > 1e-12
    ]
    direction, alphas = -gradient * free, []
    if not pairs:
        return direction / max(1.0, np.linalg.norm(direction))
    for step, grad_delta in reversed(pairs):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = pairs[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(pairs, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    lower_bounds: np.ndarray,
    max_steps: int = 300,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Return the minimiser of a convex function subject to ``lower_bounds``, using projected L-BFGS.

    ``objective`` returns the value and gradient at a given point.
    """
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        direction = _lbfgs_direction(
            gradient, history, free=(point > lower_bounds) | (gradient < 0)
        )
        for step_size in 0.5 ** np.arange(30):
            trial = np.maximum(point + step_size * direction, lower_bounds)
            trial_value, trial_gradient = objective(trial)
            if trial_value < value + _SUFFICIENT_DECREASE * min(
                0, gradient @ (trial - point)
            ):
                break
        else:
            return point
        if value - trial_value < tolerance * max(1.0, value):
            return trial
        history.append((trial - point, trial_gradient - gradient))
        point = trial
        value = trial_value
        gradient = trial_gradient
    return point
