"""Estimate a plausible length range per taxon by iterative sigma clipping of outliers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shoalmark.functions.missing import is_finite_positive, sum_or_zero
from shoalmark.operators.value_bins import refine_until_decided
from shoalmark.survey import TAXON_KEY


def _clip_bins(bins: pa.Table, deviations: float) -> pa.Table:
    """Sigma-clip one taxon's bins, adding the ``kept`` and ``undecided`` flags.

    A bin that straddles a clipping threshold is undecided. It is provisionally kept or removed as
    a whole, so that bins straddling later thresholds are found in the same pass.
    """
    bins = bins.sort_by("low")
    row_counts, means, variances, low, high = (
        bins[name].to_numpy()
        for name in ("n_rows", "log_mean", "log_variance", "low", "high")
    )
    log_low, log_high = np.log(low), np.log(high)
    is_kept = np.ones(len(row_counts), dtype=bool)
    is_undecided = np.zeros(len(row_counts), dtype=bool)
    while is_kept.any() and log_low[is_kept][0] < log_high[is_kept][-1]:
        weights = row_counts * is_kept
        mean = np.average(means, weights=weights)
        variance = weights @ (variances + (means - mean) ** 2) / (weights.sum() - 1)
        threshold = deviations * np.sqrt(variance)
        fully_inside = (mean - log_low <= threshold) & (log_high - mean <= threshold)
        fully_outside = (mean - log_high > threshold) | (log_low - mean > threshold)
        straddles_threshold = is_kept & ~fully_inside & ~fully_outside
        is_undecided |= straddles_threshold
        is_outlier = is_kept & np.where(
            straddles_threshold, np.abs(means - mean) > threshold, fully_outside
        )
        if not is_outlier.any():
            break
        is_kept &= ~is_outlier
    return bins.append_column("kept", [is_kept]).append_column(
        "undecided", [is_undecided]
    )


def trim_length_outliers(lengths: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Return the kept and removed row counts and the range of kept lengths for each taxon.

    Rows whose log length is more than ``deviations`` standard deviations from the mean are removed
    iteratively until no outliers remain. The result is exact, but the iterations run on bins, so
    the length table is typically scanned once rather than once per iteration.
    """
    if deviations <= 0:
        raise ValueError("deviations must be positive.")

    def classify_bins(bins: DataFrame) -> DataFrame:
        schema_template = bins.withColumns({"kept": lit(True), "undecided": lit(True)})
        return bins.groupBy(*TAXON_KEY).applyInArrow(
            lambda taxon_bins: _clip_bins(taxon_bins, deviations),
            schema_template.schema.toNullable(),
        )

    valid_lengths = lengths.filter(is_finite_positive("length_mm"))
    is_kept = col("kept")
    return (
        refine_until_decided(valid_lengths, TAXON_KEY, "length_mm", classify_bins)
        .groupBy(*TAXON_KEY)
        .agg(
            sum_or_zero(when(is_kept, col("n_rows"))).alias("kept_rows"),
            sum_or_zero(when(~is_kept, col("n_rows"))).alias("removed_rows"),
            F.min(when(is_kept, col("low"))).alias("min_kept_mm"),
            F.max(when(is_kept, col("high"))).alias("max_kept_mm"),
        )
    )
