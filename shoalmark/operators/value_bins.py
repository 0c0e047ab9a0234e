"""Log-scale histograms for groups that are too large to sort or collect in one task.

Each group's values are aggregated into narrow bins on a logarithmic scale. The number of bins
depends on the value range rather than the row count: about 28,000 for lengths from 1 cm to 10 m.
Rank queries can usually be answered exactly from the bins. When the result falls inside a bin,
only that bin is split further.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    log,
    try_divide,
    var_pop,
)

from shoalmark.cluster.scratch import checkpoint, stage
from shoalmark.operators.joins import join_on

BINS_PER_LOG_UNIT = 4096
_PARTS_PER_SPLIT = 1024
_NEGATIVE_BIN_OFFSET = 2**40


def _bin_of(value_col: str, bins_per_log_unit: int) -> Column:
    """Return the log-scale bin index. Negative values get separate bins and zero maps to null."""
    positive_bin, negative_bin = (
        floor(log(sign * col(value_col)) * bins_per_log_unit) for sign in (1, -1)
    )
    return coalesce(positive_bin, negative_bin + _NEGATIVE_BIN_OFFSET).alias("bin")


def _bin_aggregates(value_col: str) -> list[Column]:
    return [
        count("*").alias("n_rows"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        avg(log(value_col)).alias("log_mean"),
        var_pop(log(value_col)).alias("log_variance"),
    ]


def log_bins(
    df: DataFrame, keys: Sequence[str], value_col: str, bins_per_log_unit: int
) -> DataFrame:
    """Compute the row count, min, max, and log-scale mean and variance per group and ``bin``."""
    return df.groupBy(*keys, _bin_of(value_col, bins_per_log_unit)).agg(
        *_bin_aggregates(value_col)
    )


def refine_until_decided(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    evaluate_bins: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split bins until ``evaluate_bins`` marks none as undecided, then return its final result.

    ``evaluate_bins`` must return every input bin with a boolean ``undecided`` column, and may add
    other columns. It must not mark a bin whose values are all equal as undecided. Each iteration
    narrows a bin by a factor of about 1,000, so a few iterations reach floating-point precision.
    """
    bins = log_bins(df, keys, value_col, BINS_PER_LOG_UNIT)
    binned_rows = df.select(*keys, value_col, _bin_of(value_col, BINS_PER_LOG_UNIT))
    start, end = col("start"), col("end")
    sub_bin_index = floor(
        try_divide(col(value_col) - start, end - start) * _PARTS_PER_SPLIT
    )
    while True:
        evaluated_bins = checkpoint(evaluate_bins(bins))
        undecided_bins = evaluated_bins.filter("undecided").select(
            *keys, "bin", col("low").alias("start"), col("high").alias("end")
        )
        if undecided_bins.isEmpty():
            return evaluated_bins
        sub_bins = (
            join_on(binned_rows, stage(undecided_bins), [*keys, "bin"], "inner")
            .filter(col(value_col).between(start, end))
            .groupBy(*keys, "bin", "start", sub_bin_index)
            .agg(*_bin_aggregates(value_col))
        )
        decided_bins = evaluated_bins.filter(~col("undecided"))
        bins = decided_bins.select(*bins.columns).union(sub_bins.select(*bins.columns))
