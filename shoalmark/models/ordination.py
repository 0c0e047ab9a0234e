"""Ordination of species composition by principal component analysis (PCA) of sample profiles.

The taxon covariance matrix is never materialised. A block Krylov method multiplies it by a block
of vectors in each pass over the profiles, then extracts the leading components from the span of
all vectors so far. The vectors are stored in a DataFrame with one row per taxon; only their small
Gram matrix is collected to the driver. New vectors are represented as linear combinations of the
stored ones.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    expr,
    lit,
    posexplode,
)

from shoalmark.cluster.scratch import checkpoint, stage
from shoalmark.models.profiles import ProfileMatrix, array_of, cached_profiles

_OVERSAMPLING_VECTORS = 6
_MIN_ITERATIONS = 3
_MAX_ITERATIONS = 30
# Squared norms and variances this small, relative to 1, are treated as rounding error.
_EPSILON = 1e-12


def _linear_combinations(coefficients: np.ndarray) -> Column:
    """Build one linear combination of the stored vectors per column of ``coefficients``."""
    matrix_json = json.dumps(coefficients.T.tolist())
    dot_sql = (
        "aggregate(zip_with(vectors, recipe, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    )
    return expr(
        f"transform(from_json('{matrix_json}', 'array<array<double>>'), recipe -> {dot_sql})"
    )


def _gram_matrix(taxa: DataFrame, n_vectors: int) -> np.ndarray:
    """Collect the ``n_vectors`` by ``n_vectors`` Gram matrix of the stored vectors."""
    rows = (
        taxa.select("vectors", posexplode("vectors").alias("position", "element"))
        .groupBy("position")
        .agg(array_of("sum(element * vectors[{at}])", n_vectors))
        .collect()
    )
    return np.array([products for _, products in sorted(rows)])


def _orthonormalise(coefficients: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Return the transform that maps the given vectors to an orthonormal basis of their span.

    Each column of ``coefficients`` defines one vector, whose scale should be close to 1.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(coefficients.T @ gram @ coefficients)
    is_nonzero = eigenvalues > _EPSILON
    return eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])


def _initialise_vectors(
    profiles: ProfileMatrix, block_size: int, seed: int
) -> DataFrame:
    """Initialise ``vectors`` with the mean profile and draw random ``weights`` scaled per taxon."""
    random_sql = f"xxhash64(column, {{at}}, {seed}) / pow(2, 63)"
    return profiles.entries.groupBy("column").agg(
        array(F.sum("value") / profiles.size).alias("vectors"),
        array_of(
            f"{random_sql} * sqrt(sum(value * value) / {profiles.size})", block_size
        ).alias("weights"),
    )


def _apply_covariance(
    profiles: ProfileMatrix, taxa: DataFrame, block_size: int
) -> DataFrame:
    """Append ``weights`` and their products with the uncentred covariance to ``vectors``."""
    products = profiles.accumulate(profiles.project(taxa, block_size), block_size).toDF(
        "column", "images"
    )
    extended = concat("vectors", "weights", "images").alias("vectors")
    return stage(taxa.join(products, "column").select("column", extended))


def _principal_scores(
    profiles: ProfileMatrix, axes: int, tolerance: float, seed: int
) -> DataFrame:
    """Compute each row's centred PCA ``scores``, which are 0 on axes with no variance."""
    block_size = axes + _OVERSAMPLING_VECTORS
    taxa = stage(_initialise_vectors(profiles, block_size, seed))
    trial_indices = []
    product_indices = []
    n_stored = 1
    for iteration in range(1, _MAX_ITERATIONS + 1):
        taxa = _apply_covariance(profiles, taxa, block_size)
        trial_indices += range(n_stored, n_stored + block_size)
        product_indices += range(n_stored + block_size, n_stored + 2 * block_size)
        n_stored += 2 * block_size
        gram = _gram_matrix(taxa, n_stored)

        identity = np.eye(n_stored)
        trial_vectors = identity[:, trial_indices]
        products = identity[:, product_indices] / profiles.size - np.outer(
            identity[0], gram[0, trial_indices]
        )
        basis = _orthonormalise(trial_vectors, gram)
        variances, rotation = np.linalg.eigh(
            (trial_vectors @ basis).T @ gram @ (products @ basis)
        )
        leading = np.flatnonzero(variances > _EPSILON)[::-1][
            : axes + _OVERSAMPLING_VECTORS
        ]
        ritz_coeffs = basis @ rotation[:, leading]
        # Residual of each approximate eigenvector, relative to its variance.
        residuals = (
            products @ ritz_coeffs / variances[leading] - trial_vectors @ ritz_coeffs
        )
        squared_residuals = np.diag(residuals.T @ gram @ residuals)[:axes]
        next_block = residuals @ _orthonormalise(residuals, gram)
        block_size = next_block.shape[1]
        if block_size == 0 or (
            iteration >= _MIN_ITERATIONS and squared_residuals.max() < tolerance**2
        ):
            break
        taxa = taxa.withColumn("weights", _linear_combinations(next_block))
    else:
        raise RuntimeError(
            f"The ordination did not converge in {_MAX_ITERATIONS} passes."
        )

    components = np.zeros((n_stored, axes))
    components[:, : len(leading)] = trial_vectors @ ritz_coeffs[:, :axes]
    mean_scores = (gram[0] @ components).tolist()
    centred = array(*(col("scores")[i] - mean for i, mean in enumerate(mean_scores)))
    scores = profiles.project(
        taxa.withColumn("weights", _linear_combinations(components)), axes
    )
    return checkpoint(scores.withColumn("scores", centred))


def ordinate_assemblages(
    metadata: DataFrame,
    counts: DataFrame,
    axes: int = 2,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Return the status and PCA scores (``axis_1``, ...) of each counted sample with fish."""
    if axes < 1:
        raise ValueError("There must be at least one axis.")
    with cached_profiles(metadata, counts) as profiles:
        if profiles.size > 0:
            scores = _principal_scores(profiles, axes, tolerance, seed)
        else:
            scores = profiles.entries.withColumn("scores", array_repeat(lit(0.0), axes))
        axis_columns = [col("scores")[i].alias(f"axis_{i + 1}") for i in range(axes)]
        return profiles.samples.join(scores, "row").select(
            "sample_url", "status", *axis_columns
        )
