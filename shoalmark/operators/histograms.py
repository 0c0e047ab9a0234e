"""Length histograms with equal-width bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, sequence, when

from shoalmark.cluster.scratch import stage
from shoalmark.functions.missing import is_finite, sum_or_zero
from shoalmark.operators.joins import join_on, union_tables
from shoalmark.survey import TAXON_KEY

DEFAULT_BINS = 20

_BIN_SCALE_COLUMNS = ("shortest_mm", "width_mm")


def length_histogram(
    lengths: DataFrame, keys: Sequence[str], bins: int, **weights: Column
) -> DataFrame:
    """Bin finite lengths and sum each of ``weights`` per group and ``bin``, including empty bins.

    A group's first bin is centred on its ``shortest_mm`` and its last on its maximum length.
    Bins are ``width_mm`` wide and right-closed. A group whose lengths are all equal has one bin.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    length = col("length_mm")
    width = col("width_mm")
    finite_lengths = lengths.filter(is_finite(length))
    width_expr = (F.max(length) - F.min(length)) / (bins - 1) if bins > 1 else lit(0.0)
    scales = stage(
        finite_lengths.groupBy(*keys)
        .agg(F.min(length).alias("shortest_mm"), width_expr.alias("width_mm"))
        .filter(col("shortest_mm").isNotNull())
    )
    if keys:
        with_scales = join_on(finite_lengths, scales, keys, "inner")
    else:
        with_scales = finite_lengths.withColumns(
            {name: scales.select(name).scalar() for name in _BIN_SCALE_COLUMNS}
        )

    bin_index = when(
        width > 0, ceil((length - col("shortest_mm")) / width - 0.5)
    ).otherwise(0)
    last_bin = when(width > 0, bins - 1).otherwise(0)
    binned = with_scales.withColumns({"bin": bin_index.cast("int"), **weights})
    empty_bins = scales.withColumn("bin", explode(sequence(lit(0), last_bin)))
    return (
        union_tables(binned, empty_bins)
        .groupBy(*keys, *_BIN_SCALE_COLUMNS, "bin")
        .agg(*(sum_or_zero(name).alias(name) for name in weights))
    )


def histograms_by_taxon(lengths: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Return a length histogram per taxon, with row and individual counts for each bin."""
    binned = length_histogram(
        lengths, TAXON_KEY, bins, n_rows=lit(1), individuals=col("number")
    )
    centre = col("shortest_mm") + col("bin") * col("width_mm")
    return binned.select(
        *TAXON_KEY, "bin", centre.alias("centre_mm"), "n_rows", "individuals"
    )
