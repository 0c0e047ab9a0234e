"""Detect files in a Parquet table that are missing columns present in other files.

Spark infers a table's schema from one file and fills columns missing from other files with their
default values. A column is therefore missing from a file if and only if its first value changes
with the default. The defaults used here are out-of-range sentinels, so complete files are skipped
using their footer statistics. The check runs on the executors, on any file system Spark can read.

Footers have null counts but no min/max statistics for long strings. Those columns are checked with
sentinel defaults only in files where their first value is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    explode,
    expr,
    when,
)
from pyspark.sql.types import AtomicType, StructField, StructType

# Two sentinel values per type, as strings. Other types, such as boolean, use 0 and 1.
_SENTINEL_DEFAULTS = {
    "string": ("\U0010ffff0", "\U0010ffff1"),
    **dict.fromkeys(
        ("int", "bigint", "float", "double"), ("-2000000000", "-2100000000")
    ),
    **dict.fromkeys(
        ("date", "timestamp", "timestamp_ntz"), ("9999-01-01", "9999-01-02")
    ),
}


def _find_matching_first_values(
    df: DataFrame, predicates: Mapping[str, str], only: list[str] | None
) -> DataFrame:
    """Return each ``file`` and ``column`` whose first value satisfies that column's predicate."""
    matched_columns = array(
        *(when(expr(predicate), name) for name, predicate in predicates.items())
    )
    if only is not None:
        df = df.filter(col("_metadata.file_path").isin(only))
    return (
        df.filter(" OR ".join(predicates.values()))
        .filter(col("_metadata.row_index") == 0)
        .select("_metadata.file_path", explode(array_compact(matched_columns)))
        .toDF("file", "column")
    )


def _find_null_first_values(
    spark: SparkSession, path: str, fields: Sequence[StructField]
) -> DataFrame:
    """Return each ``file`` and ``column`` whose first value is null, as it would be if missing."""
    null_predicates = {field.name: f"`{field.name}` IS NULL" for field in fields}
    return _find_matching_first_values(
        spark.read.schema(StructType(fields)).parquet(path), null_predicates, None
    )


def _find_default_first_values(
    spark: SparkSession,
    path: str,
    fields: Sequence[StructField],
    which: int = 0,
    only: list[str] | None = None,
) -> DataFrame:
    """Return each ``file`` and ``column`` whose first value equals the chosen sentinel default."""
    fields_with_defaults, default_predicates = [], {}
    for field in fields:
        type_name = field.dataType.simpleString()
        default_expr = (
            f"CAST('{_SENTINEL_DEFAULTS.get(type_name, '01')[which]}' AS {type_name})"
        )
        metadata = {"EXISTS_DEFAULT": default_expr, "CURRENT_DEFAULT": default_expr}
        fields_with_defaults.append(
            StructField(field.name, field.dataType, metadata=metadata)
        )
        default_predicates[field.name] = f"`{field.name}` = {default_expr}"
    return _find_matching_first_values(
        spark.read.schema(StructType(fields_with_defaults)).parquet(path),
        default_predicates,
        only,
    )


def find_file_with_missing_columns(
    spark: SparkSession,
    path: str,
    fields: Sequence[StructField],
    long_texts: Sequence[str] = (),
) -> tuple[str, set[str]] | None:
    """Return a non-empty file at ``path`` that is missing fields, with their names, or None."""
    fields = [field for field in fields if isinstance(field.dataType, AtomicType)]
    fields_by_check = {
        _find_default_first_values: [
            field for field in fields if field.name not in long_texts
        ],
        _find_null_first_values: [
            field for field in fields if field.name in long_texts
        ],
    }
    match_dfs = (
        check(spark, path, check_fields)
        for check, check_fields in fields_by_check.items()
        if check_fields
    )
    # Safe to collect: candidates are bounded by the file list, which the driver already holds.
    candidate_files = sorted(
        {row.file for row in reduce(DataFrame.union, match_dfs).collect()}
    )
    if not candidate_files:
        return None
    first_df, second_df = (
        _find_default_first_values(spark, path, fields, index, candidate_files)
        for index in (0, 1)
    )
    missing_columns_df = (
        first_df.intersect(second_df).groupBy("file").agg(collect_set("column"))
    )
    first_row = missing_columns_df.orderBy("file").first()
    return first_row and (first_row[0], set(first_row[1]))
