"""Row numbering for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from shoalmark.cluster.scratch import stage
from shoalmark.operators.joins import join_on


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    name: str,
) -> DataFrame:
    """Add the column ``name`` with the 1-based row number within each group, in the given order.

    A window function would shuffle each group into a single task. Instead, a range sort spreads a
    group over as many partitions as it needs, and each partition's numbers are offset by the
    group's row count in earlier partitions. Ties are broken arbitrarily.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *group_cols, *order_by, "_origin"
    )
    # Range boundaries come from sampling, so materialise the sorted rows before reading them twice.
    sorted_df = stage(
        sorted_df.withColumns(
            {"_stretch": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy(*group_cols, "_stretch").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_stretch")
    )
    offsets = partition_stats.select(
        *group_cols, "_stretch", (running_count - col("_last")).alias("_shift")
    )
    return (
        join_on(sorted_df, offsets, [*group_cols, "_stretch"], "inner")
        .withColumn(name, col("_place") + col("_shift"))
        .drop("_origin", "_stretch", "_place", "_shift")
    )
