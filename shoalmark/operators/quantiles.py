"""Exact and approximate quantiles per group, without collecting a group's values in one task."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    floor,
    getbit,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
)

from shoalmark.functions.missing import is_finite
from shoalmark.operators.value_bins import refine_until_decided
from shoalmark.survey import TAXON_KEY

# Together these bound the relative rank error of an approximate quantile at 1/200 + 1/1000.
_SKETCH_POINTS = 100
_SKETCH_ACCURACY = 1000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles of finite values, one column per probability.

    Spark's built-in ``percentile`` holds all of a group's distinct values in one task. This
    instead uses cumulative bin counts to find the two values on either side of each quantile.
    """
    group_window = Window.partitionBy(*keys)
    positions = {name: (col("group_rows") - 1) * p for name, p in probabilities.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]
    first_rank = col("last_rank") - col("n_rows") + 1
    last_rank = col("last_rank")

    def flag_bins_to_refine(bins: DataFrame) -> DataFrame:
        has_interior_rank = reduce(
            operator.or_, ((first_rank < rank) & (rank < last_rank) for rank in ranks)
        )
        ordered_window = group_window.orderBy("low")
        return bins.withColumns(
            {
                "group_rows": F.sum("n_rows").over(
                    ordered_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
                "last_rank": F.sum("n_rows").over(ordered_window) - 1,
            }
        ).withColumn("undecided", (col("low") < col("high")) & has_interior_rank)

    def value_at_rank(rank: Column) -> Column:
        value = when(rank == last_rank, col("high")).when(
            rank.between(first_rank, last_rank), col("low")
        )
        return F.max(value)

    def interpolate(position: Column) -> Column:
        lower = value_at_rank(floor(position))
        upper = value_at_rank(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        refine_until_decided(df, keys, value_col, flag_bins_to_refine)
        .groupBy(*keys, "group_rows")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
        .drop("group_rows")
    )


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute approximate weighted quantiles and the sum of ``weight_col`` per group.

    Weights must be positive integers. Spark's quantile sketch does not support weights, so each
    weight is decomposed into powers of two, with one sketch per power whose points are weighted
    by that power. Probabilities 0 and 1 are exact; any other has a relative rank error of at
    most 0.006. The input is scanned once.
    """
    weight = col(weight_col).cast("long")
    midpoints = [(i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)]
    sketches = (
        df.withColumn("bit", explode(sequence(lit(0), length(F.bin(weight)) - 1)))
        .filter(getbit(weight, col("bit")) == 1)
        .groupBy(*keys, "bit")
        .agg(
            call_function("shiftleft", count("*"), col("bit")).alias("units"),
            F.min(value_col).alias("least"),
            F.max(value_col).alias("greatest"),
            percentile_approx(value_col, midpoints, _SKETCH_ACCURACY).alias("points"),
        )
    )
    # Window partitions stay small: a group has at most 63 sketches, one per weight bit.
    cumulative_window = Window.partitionBy(*keys).orderBy("point")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    point_weight = col("units").cast("double")
    points = sketches.select(
        *keys, "units", "least", "greatest", posexplode("points").alias("at", "point")
    ).withColumn(
        "share_so_far",
        F.sum(point_weight).over(cumulative_window)
        / F.sum(point_weight).over(full_window),
    )

    def quantile(probability: float) -> Column:
        if probability <= 0:
            return F.min("least")
        if probability >= 1:
            return F.max("greatest")
        return F.min(when(col("share_so_far") >= probability, col("point")))

    return points.groupBy(*keys).agg(
        F.sum(when(col("at") == 0, col("units"))).alias(weight_col),
        *(quantile(p).alias(name) for name, p in probabilities.items()),
    )


def length_quantiles(lengths: DataFrame) -> DataFrame:
    """Return each taxon's measured fish count, min and max length, and approximate percentiles."""
    valid_lengths = lengths.filter(is_finite("length_mm") & (col("number") > 0))
    percentiles = {
        f"p{percent:02d}_mm": percent / 100 for percent in (5, 25, 50, 75, 95)
    }
    probabilities = {"min_mm": 0.0, **percentiles, "max_mm": 1.0}
    quantiles = weighted_quantiles(
        valid_lengths, TAXON_KEY, "length_mm", "number", probabilities
    )
    return quantiles.withColumnRenamed("number", "individuals")
