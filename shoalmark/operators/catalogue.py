"""Species catalogue lookups for selecting cohorts and validating fish sizes and taxon codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lead,
    lit,
    when,
)

from shoalmark.functions.missing import (
    is_finite,
    is_finite_positive,
    is_one_of,
    is_present,
    nan_to_null,
    sum_or_zero,
)
from shoalmark.functions.numbers import parse_code, percentage
from shoalmark.operators.joins import join_on, with_match, without_match
from shoalmark.operators.samples import distinct_samples
from shoalmark.operators.validation import was_measured
from shoalmark.standard import RAY_FINNED_CLASS, STANDARD, SurveyStandard
from shoalmark.survey import TAXON_KEY

MM_PER_CM = 10
CODED_TAXON = (*TAXON_KEY, "caab_code")


def large_bodied_carnivores(
    catalogue: DataFrame, standard: SurveyStandard = STANDARD
) -> DataFrame:
    """Filter the catalogue to large-bodied carnivores with a known length at maturity.

    Rows with a missing taxonomic order are kept; rows with a missing trait or class are dropped.
    """
    return catalogue.filter(
        (col("class") == RAY_FINNED_CLASS)
        & ~is_one_of("order", standard.excluded_orders)
        & (nan_to_null("fb_trophic_level") > standard.carnivore_trophic_level)
        & (nan_to_null("length_max_cm") > standard.large_body_cm)
        & is_present("fb_length_at_maturity_cm")
    ).drop("caab_code")


def filter_carnivores(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Filter count or length rows to large-bodied carnivores, ignoring their CAAB code."""
    return with_match(facts, large_bodied_carnivores(catalogue), TAXON_KEY)


def _with_numeric_codes(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        *TAXON_KEY,
        parse_code("caab_code").alias("caab_code"),
        (nan_to_null("length_max_cm") * MM_PER_CM).alias("length_max_mm"),
    )


def oversize_lengths(lengths: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per measurement and matching catalogue row whose ``length_max_mm`` it exceeds.

    The join key includes both taxon name and code. ``lengths`` may be a streaming DataFrame.
    """
    joined = join_on(lengths, _with_numeric_codes(catalogue), CODED_TAXON, "inner")
    return joined.filter(
        is_present("length_mm") & (col("length_mm") > col("length_max_mm"))
    )


def count_exceeded_limits(lengths: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``limits_exceeded``, the number of rows ``oversize_lengths`` would return for each row.

    Each taxon's limits are converted to non-overlapping intervals for a range join. A length
    matches at most one interval, so duplicate catalogue rows do not cause join fan-out.
    """
    limit_window = Window.partitionBy(*CODED_TAXON).orderBy("length_max_mm")
    ranges = (
        _with_numeric_codes(catalogue)
        .filter(col("length_max_mm").isNotNull())
        .groupBy(*CODED_TAXON, "length_max_mm")
        .count()
        .withColumn(
            "next_mm", lead("length_max_mm", default=float("inf")).over(limit_window)
        )
        .withColumn("limits", F.sum("count").over(limit_window))
    )
    length = col("fish.length_mm")
    join_conditions = [
        *(col(f"fish.{key}").eqNullSafe(col(f"range.{key}")) for key in CODED_TAXON),
        length > col("range.length_max_mm"),
        length <= col("range.next_mm"),
    ]
    return (
        lengths.alias("fish")
        .join(ranges.alias("range"), join_conditions, "left")
        .select("fish.*", coalesce("range.limits", lit(0)).alias("limits_exceeded"))
    )


def oversize_by_taxon(
    metadata: DataFrame, lengths: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count fish above their taxon's maximum catalogued length, and the campaigns affected.

    Oversize fish in many campaigns suggest an incorrect limit; in just one, measurement errors.
    """
    limits = (
        catalogue.filter(is_finite("length_max_cm"))
        .groupBy(*TAXON_KEY)
        .agg((F.max("length_max_cm") * MM_PER_CM).alias("limit_mm"))
    )
    valid_lengths = lengths.filter(is_finite("length_mm") & (col("number") > 0))
    is_oversize = col("length_mm") > col("limit_mm")
    # Keep sample_url only for oversize fish, so all other rows aggregate to one row per taxon.
    per_sample = (
        join_on(valid_lengths, limits, TAXON_KEY, "inner")
        .groupBy(
            *TAXON_KEY,
            "limit_mm",
            when(is_oversize, col("sample_url")).alias("sample_url"),
        )
        .agg(
            F.sum("number").alias("measured"),
            F.sum(when(is_oversize, col("number"))).alias("oversize"),
            F.max("length_mm").alias("longest_mm"),
        )
    )
    return (
        per_sample.join(distinct_samples(metadata, "campaignid"), "sample_url", "left")
        .groupBy(*TAXON_KEY, "limit_mm")
        .agg(
            F.sum("measured").alias("measured"),
            F.sum("oversize").alias("oversize"),
            percentage(F.sum("oversize"), F.sum("measured")).alias("oversize_pct"),
            F.max("longest_mm").alias("longest_mm"),
            count_distinct("campaignid").alias("campaigns"),
        )
        .filter(col("oversize") > 0)
    )


def code_mismatches(lengths: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count length rows with a known taxon but mismatched code, and the oversize rows this masks."""
    coded_catalogue = _with_numeric_codes(catalogue)
    expected = coded_catalogue.groupBy(*TAXON_KEY).agg(
        F.min("caab_code").alias("expected_code"),
        F.max("length_max_mm").alias("limit_mm"),
    )
    is_oversize = nan_to_null("length_mm") > col("limit_mm")
    return (
        join_on(
            without_match(lengths, coded_catalogue, CODED_TAXON),
            expected,
            TAXON_KEY,
            "inner",
        )
        .groupBy(*CODED_TAXON, "expected_code")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_oversize).alias("hidden_oversize_rows"),
        )
    )


def carnivore_maturity(
    metadata: DataFrame, lengths: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Summarise measured carnivores by campaign and status: count, percent mature and mean length."""
    maturity_lengths = (
        large_bodied_carnivores(catalogue)
        .groupBy(*TAXON_KEY)
        .agg((F.min("fb_length_at_maturity_cm") * MM_PER_CM).alias("maturity_mm"))
    )
    length = col("length_mm")
    number = col("number")
    valid_lengths = lengths.filter(is_finite_positive(length) & (number > 0))
    per_sample = (
        join_on(valid_lengths, maturity_lengths, TAXON_KEY, "inner")
        .groupBy("sample_url")
        .agg(
            F.sum(number).alias("fish"),
            sum_or_zero(when(length >= col("maturity_mm"), number)).alias("mature"),
            F.sum(length * number).alias("summed_mm"),
        )
    )
    samples = distinct_samples(metadata.filter(was_measured()), "campaignid", "status")
    return (
        per_sample.join(samples, "sample_url")
        .groupBy("campaignid", "status")
        .agg(
            F.sum("fish").alias("individuals"),
            percentage(F.sum("mature"), F.sum("fish")).alias("mature_pct"),
            (F.sum("summed_mm") / F.sum("fish")).alias("mean_length_mm"),
        )
    )
