"""Fit two size classes per taxon (e.g. juveniles and adults) as a log-normal mixture of lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoalmark.functions.missing import is_finite_positive
from shoalmark.operators.value_bins import log_bins
from shoalmark.survey import TAXON_KEY

MIN_STDDEV = 0.05

# The bin width is a fifth of the minimum standard deviation, so binning barely affects the fit.
_BINS_PER_LOG_UNIT = 100
_INITIAL_SPLIT_FRACTIONS = (0.05, 0.3, 0.7, 0.95)
_EM_ITERATIONS = 60
_PARAMETERS = ("small_share", "small_mean", "small_sd", "large_mean", "large_sd")


def _log_densities(moments: np.ndarray, proportion, mean, stddev) -> np.ndarray:
    """Compute each bin's mean log density under each class of each candidate mixture."""
    precision = stddev**-2.0
    constant = np.log(proportion / stddev) - precision * mean**2 / 2
    return np.stack([constant, precision * mean, -precision / 2], axis=-1) @ moments.T


def _estimate_class_parameters(
    memberships: np.ndarray, weighted_moments: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Estimate class proportions, means and standard deviations from bin memberships (M-step)."""
    mass, first_moment, second_moment = np.moveaxis(
        memberships @ weighted_moments, -1, 0
    )
    proportion = np.maximum(mass, np.finfo(float).tiny)
    mean = first_moment / proportion
    return (
        proportion,
        mean,
        np.sqrt(np.maximum(second_moment / proportion - mean**2, MIN_STDDEV**2)),
    )


def _fit_mixture(
    bin_counts: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> list[float]:
    """Run multi-start expectation-maximisation on ascending bins and return the best fit."""
    weights = bin_counts / bin_counts.sum()
    overall_mean = weights @ means
    offsets = means - overall_mean
    moments = np.column_stack([np.ones_like(offsets), offsets, offsets**2 + variances])
    weighted_moments = moments * weights[:, None]

    overall_sd = max(np.sqrt(weights @ moments[:, 2]), MIN_STDDEV)
    symmetric_init = (
        [[0.5, 0.5]],
        [[-overall_sd, overall_sd]],
        [[overall_sd, overall_sd]],
    )
    is_small = (
        np.cumsum(weights) - weights / 2 <= np.array(_INITIAL_SPLIT_FRACTIONS)[:, None]
    )
    split_inits = _estimate_class_parameters(
        np.stack([is_small, ~is_small], axis=1), weighted_moments
    )
    mixtures = tuple(
        np.concatenate(inits) for inits in zip(symmetric_init, split_inits)
    )

    for _ in range(_EM_ITERATIONS):
        log_densities = _log_densities(moments, *mixtures)
        posterior = 0.5 + np.tanh((log_densities[:, 0] - log_densities[:, 1]) / 2) / 2
        mixtures = _estimate_class_parameters(
            np.stack([posterior, 1 - posterior], axis=1), weighted_moments
        )

    log_likelihoods = (
        np.logaddexp.reduce(_log_densities(moments, *mixtures), axis=1) @ weights
    )
    proportion, mean, stddev = (values[log_likelihoods.argmax()] for values in mixtures)
    small, large = np.argsort(mean)
    proportion = proportion / proportion.sum()
    mean = mean + overall_mean
    return [proportion[small], mean[small], stddev[small], mean[large], stddev[large]]


def fit_size_classes(lengths: DataFrame, min_rows: int = 100) -> DataFrame:
    """Fit two size classes, on a log scale, to each taxon with at least ``min_rows`` measurements.

    One pass aggregates each taxon into a few hundred bins with exact moments, which the fit uses.
    """

    def fit_taxon(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("bin")
        moments = [
            bins[name].to_numpy() for name in ("n_rows", "log_mean", "log_variance")
        ]
        n_rows = moments[0].sum()
        fitted = (
            _fit_mixture(*moments)
            if n_rows >= min_rows
            else [np.nan] * len(_PARAMETERS)
        )
        taxon = {name: bins[name].slice(0, 1) for name in TAXON_KEY}
        parameters = {name: [value] for name, value in zip(_PARAMETERS, fitted)}
        return pa.table({**taxon, "n_rows": [n_rows], **parameters})

    schema_fields = [f"{name} string" for name in TAXON_KEY] + ["n_rows long"]
    schema_fields += [f"{name} double" for name in _PARAMETERS]
    valid_lengths = lengths.filter(is_finite_positive("length_mm"))
    return (
        log_bins(valid_lengths, TAXON_KEY, "length_mm", _BINS_PER_LOG_UNIT)
        .groupBy(*TAXON_KEY)
        .applyInArrow(fit_taxon, ", ".join(schema_fields))
        .filter(col("n_rows") >= min_rows)
    )
