"""Newton's method for many ridge-penalised Poisson regressions on the same predictors.

For a taxon with total count Y and count-weighted predictor sum s, the penalised log-likelihood
with the intercept profiled out is

    b.s - Y log Z(b) - |b|^2 / 2,    where Z(b) is the sum over all samples of exp(b.x).

The counts enter only through Y and s. The samples enter only through *moments*: log Z, and the
means of x and of its outer product under the weights exp(b.x). Moments of disjoint sets of samples
can be merged, which lets Spark distribute the computation.

A table of models has the columns ``fish`` (Y), ``target`` (s) and ``slopes`` (b), plus the
optimiser state: ``step``, ``objective``, ``intercept`` and ``converged``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoalmark.models.arrays import from_matrix, replace_columns, to_matrix

_POINTS_PER_CHUNK = 512
# Convergence is quadratic: after a step this short, the error is about its square.
_STEP_TOLERANCE = 1e-5


def moments(points: np.ndarray, weights: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    """Compute one row of moments of the weighted ``points`` for each row of ``slopes``."""
    products = (points[:, :, None] * points[:, None, :]).reshape(len(points), -1)
    terms = np.column_stack([np.ones(len(points)), points, products]) * weights[:, None]
    acc = None
    for start in range(0, len(points), _POINTS_PER_CHUNK):
        chunk = slice(start, start + _POINTS_PER_CHUNK)
        exponents = slopes @ points[chunk].T
        max_exponent = exponents.max(axis=1, keepdims=True)
        sums = np.exp(exponents - max_exponent) @ terms[chunk]
        partial = np.column_stack(
            [max_exponent + np.log(sums[:, :1]), sums[:, 1:] / sums[:, :1]]
        )
        acc = (
            partial if acc is None else merge_moments(np.stack([acc, partial], axis=1))
        )
    return acc


def merge_moments(partials: np.ndarray) -> np.ndarray:
    """Merge the moments of disjoint sets of points, given with shape (models, sets, moments)."""
    log_total = np.logaddexp.reduce(partials[:, :, :1], axis=1)
    weights = np.exp(partials[:, :, :1] - log_total[:, None])
    return np.column_stack([log_total, (weights * partials[:, :, 1:]).sum(axis=1)])


def newton_step(models: pa.Table, current_moments: np.ndarray) -> pa.Table:
    """Apply one Newton update to each model, given the moments at its current ``slopes``.

    The step norm is capped at twice the previous norm or 1, whichever is larger. A model whose
    previous step lowered its objective backtracks by half of that step instead.
    """
    total_count = models["fish"].to_numpy()
    best_objective = models["objective"].to_numpy()
    target, slopes, last_step = (
        to_matrix(models[name]) for name in ("target", "slopes", "step")
    )
    n_features = slopes.shape[1]
    log_total = current_moments[:, 0]
    mean = current_moments[:, 1 : 1 + n_features]
    mean_products = current_moments[:, 1 + n_features :].reshape(
        -1, n_features, n_features
    )
    covariance = mean_products - mean[:, :, None] * mean[:, None, :]

    objective = (slopes * (target - slopes / 2)).sum(axis=1) - total_count * log_total
    rounding_tolerance = 1e-12 * total_count * (1 + np.abs(log_total))
    improved = objective >= best_objective - rounding_tolerance

    gradient = target - total_count[:, None] * mean - slopes
    neg_hessian = total_count[:, None, None] * covariance + np.eye(n_features)
    step = np.linalg.solve(neg_hessian, gradient[:, :, None])[:, :, 0]
    step_norm = np.linalg.norm(step, axis=1)
    max_step_norm = np.maximum(1.0, 2 * np.linalg.norm(last_step, axis=1))
    step /= np.maximum(1.0, step_norm / max_step_norm)[:, None]

    update = np.where(improved[:, None], step, -last_step / 2)
    return replace_columns(
        models,
        slopes=from_matrix(slopes + update),
        step=from_matrix(np.where(improved[:, None], step, last_step / 2)),
        objective=np.where(improved, objective, best_objective),
        intercept=np.log(total_count) - log_total - (mean * update).sum(axis=1),
        converged=improved & (step_norm < _STEP_TOLERANCE),
    )
