"""Clean survey metadata and validate it against the survey standard."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from shoalmark.functions.dates import classify_date_time, parse_timestamp
from shoalmark.functions.geo import is_latitude, is_longitude
from shoalmark.functions.missing import is_one_of, nan_to_null
from shoalmark.functions.numbers import parse_decimal
from shoalmark.standard import (
    FLAGS,
    STANDARD,
    STATUSES,
    SUCCESS,
    UNKNOWN_DEPTH,
    UNKNOWN_OBSERVER,
    SurveyStandard,
)

_ALLOWED_VALUES = {
    "status": STATUSES,
    "successful_count": FLAGS,
    "successful_length": FLAGS,
}


def was_counted() -> Column:
    """Return whether the sample's video is flagged as successfully counted."""
    return col("successful_count").eqNullSafe(SUCCESS)


def was_measured() -> Column:
    """Return whether the sample's video is flagged as successfully measured."""
    return col("successful_length").eqNullSafe(SUCCESS)


def lengths_not_uploaded(standard: SurveyStandard = STANDARD) -> Column:
    """Return whether the sample's lengths are flagged as never uploaded."""
    return col("successful_length").eqNullSafe(standard.not_uploaded_flag)


def cleaned_values() -> dict[str, Column]:
    """Map column names to expressions that parse coordinates or replace placeholders with null."""
    return {
        "latitude_dd": parse_decimal("latitude_dd"),
        "longitude_dd": parse_decimal("longitude_dd"),
        "depth_m": nullif(nan_to_null("depth_m"), lit(UNKNOWN_DEPTH)),
        "observer_count": nullif("observer_count", lit(UNKNOWN_OBSERVER)),
        "observer_length": nullif("observer_length", lit(UNKNOWN_OBSERVER)),
    }


def rule_violations(standard: SurveyStandard = STANDARD) -> dict[str, Column]:
    """Map each rule name to a non-null predicate that is true if a raw row violates the rule."""
    cleaned = cleaned_values()
    return {
        "longitude": ~is_longitude(cleaned["longitude_dd"]),
        "latitude": ~is_latitude(cleaned["latitude_dd"]),
        "date_time": col("date_time").isNull(),
        "depth": cleaned["depth_m"].isNull(),
        "status": ~is_one_of("status", standard.statuses),
        "count_flag": ~is_one_of("successful_count", FLAGS),
        "length_flag": ~is_one_of("successful_length", FLAGS),
        "count_observer": was_counted() & cleaned["observer_count"].isNull(),
        "length_observer": was_measured() & cleaned["observer_length"].isNull(),
        "sample": col("sample").isNull(),
    }


def meets_standard(standard: SurveyStandard = STANDARD) -> Column:
    """Return whether a raw metadata row passes every rule. The result is never null."""
    return ~reduce(operator.or_, rule_violations(standard).values())


def clean_metadata(metadata: DataFrame) -> DataFrame:
    """Parse coordinates as numbers and replace placeholder values with null."""
    return metadata.withColumns(cleaned_values())


def validate_metadata(
    metadata: DataFrame, standard: SurveyStandard = STANDARD
) -> DataFrame:
    """Add ``failed_rules`` and ``metadata_score`` (passed or failed) to each raw metadata row."""
    failed_rules = [
        when(is_violated, name)
        for name, is_violated in rule_violations(standard).items()
    ]
    return metadata.withColumn(
        "failed_rules", concat_ws(",", *failed_rules)
    ).withColumn(
        "metadata_score", when(col("failed_rules") == "", "passed").otherwise("failed")
    )


def rule_failures(
    metadata: DataFrame, standard: SurveyStandard = STANDARD
) -> DataFrame:
    """Count passed rows, failed rows and violations of each rule per campaign."""
    violations = {
        f"bad_{name}": is_violated
        for name, is_violated in rule_violations(standard).items()
    }
    has_violation = reduce(operator.or_, map(col, violations))
    return (
        metadata.withColumns(violations)
        .groupBy("campaignid")
        .agg(
            count_if(~has_violation).alias("passed"),
            count_if(has_violation).alias("failed"),
            *(count_if(name).alias(name) for name in violations),
        )
    )


def summarise_vocabulary(metadata: DataFrame) -> DataFrame:
    """Count rows and campaigns per status or flag value, and mark whether the value is allowed."""
    entries = [
        struct(
            lit(field).alias("field"),
            col(field).alias("value"),
            is_one_of(field, allowed_values).alias("allowed"),
        )
        for field, allowed_values in _ALLOWED_VALUES.items()
    ]
    return (
        metadata.select("campaignid", inline(array(*entries)))
        .groupBy("field", "value", "allowed", "campaignid")
        .count()
        .groupBy("field", "value", "allowed")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("campaigns"))
        .select("field", "value", "n_rows", "campaigns", "allowed")
    )


def check_date_times(metadata: DataFrame) -> DataFrame:
    """Validate each sample's ``date_time`` and parse valid values into timestamps."""
    samples = metadata.select("sample_url", "campaignid", "date_time").distinct()
    return samples.withColumns(
        {
            "verdict": classify_date_time("date_time"),
            "instant": parse_timestamp("date_time"),
        }
    )
