"""Ten data quality scores per campaign, each an unrounded percentage.

The first five are best at 100 and the last five at 0. A score is null if the campaign has no
relevant rows, or if its denominator is zero or includes a missing value. The scores that compare
counts with lengths are also null for a campaign that never uploaded its lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shoalmark.cluster.scratch import stage_all
from shoalmark.functions.missing import strict_sum, sum_or_zero
from shoalmark.functions.numbers import percentage
from shoalmark.operators import evidence
from shoalmark.operators.joins import mark_match, union_tables
from shoalmark.standard import STANDARD, SurveyStandard


def _percentage_of_sums(part: str, total: str) -> Column:
    return percentage(F.sum(part), F.sum(total))


def _known_names_pct(source: str) -> Column:
    return _percentage_of_sums(f"known_{source}_names", f"{source}_names")


def _if_lengths_uploaded(score: Column) -> Column:
    never_uploaded = F.sum("not_uploaded_rows") == F.sum("metadata_rows")
    return when(never_uploaded, None).otherwise(score)


def _count_failed_checks(is_valid: Column) -> Column:
    return sum_or_zero(when(~is_valid, col("checks")))


def _passed_pct(is_valid: Column) -> Column:
    total_rows = F.sum("count_rows")
    return _if_lengths_uploaded(
        percentage(total_rows - _count_failed_checks(is_valid), total_rows)
    )


def _gap_pct(difference_col: str, among: Column | None = None) -> Column:
    among = col("count_rows") > 0 if among is None else among
    total_count = strict_sum(
        col("count").cast("double") * col("count_rows"), where=among
    )
    return _if_lengths_uploaded(percentage(F.sum(difference_col), total_count))


def _carnivore_gap_pct(difference_col: str) -> Column:
    is_carnivore = col("is_carnivore")
    return _gap_pct(when(is_carnivore, col(difference_col)), among=is_carnivore)


def _oversize_pct() -> Column:
    return when(
        F.sum("unnumbered_rows") == 0, _percentage_of_sums("oversize_fish", "fish")
    )


def _flag_counts_matching_totals(
    evidence_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_a_total``: whether the count equals a checked row's length total in any campaign.

    A measured sample without counts contributes a null total, as does a count without lengths.
    """
    totals_df = evidence_df.filter(
        (col("checks") > 0) | (col("measured_without_count") > 0)
    )
    totals_df = totals_df.select(*within, col("stereo_maxn").alias("count"))
    return mark_match(evidence_df, totals_df, [*within, "count"], "is_a_total")


def _aggregate_campaign_scores(
    evidence_df: DataFrame,
    having_col: str,
    within: Sequence[str] = (),
    **scores: Column,
) -> DataFrame:
    """Compute the given scores for each campaign where the sum of ``having_col`` is positive."""
    score_cols = [score.alias(name) for name, score in scores.items()]
    return (
        evidence_df.groupBy(*within, "campaignid")
        .agg((F.sum(having_col) > 0).alias("is_scored"), *score_cols)
        .filter("is_scored")
        .drop("is_scored")
    )


def scorecard_from_evidence(
    evidence_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the scorecard from the output of ``evidence.of_survey``."""
    return _aggregate_campaign_scores(
        _flag_counts_matching_totals(evidence_df, within),
        "metadata_rows",
        within,
        metadata_format=_percentage_of_sums("passing_rows", "metadata_rows"),
        metadata_matches_count=_known_names_pct("count"),
        metadata_matches_length=_known_names_pct("length"),
        count_matches_schema=_percentage_of_sums("known_taxa", "taxa"),
        count_vs_length=_passed_pct(col("is_a_total")),
        count_less_length=_gap_pct("surplus"),
        count_greater_length=_gap_pct("shortfall"),
        count_less_length_large_bodied_carnivores=_carnivore_gap_pct("surplus"),
        count_greater_length_large_bodied_carnivores=_carnivore_gap_pct("shortfall"),
        length_greater_maximum_size=_oversize_pct(),
    )


def scorecard(
    metadata: DataFrame,
    counts: DataFrame,
    lengths: DataFrame,
    catalogue: DataFrame,
    within: Sequence[str] = (),
    standard: SurveyStandard = STANDARD,
) -> DataFrame:
    """Compute all ten scores for each campaign in the metadata.

    Each group defined by the ``within`` columns is scored independently.
    """
    evidence_df = evidence.of_survey(
        metadata, counts, lengths, catalogue, within, standard
    )
    return scorecard_from_evidence(evidence_df, within)


def metadata_format(
    metadata: DataFrame, standard: SurveyStandard = STANDARD
) -> DataFrame:
    """Return the percentage of metadata rows that meet the standard."""
    score = _percentage_of_sums("passing_rows", "metadata_rows")
    evidence_df = evidence.of_metadata(metadata, standard=standard)
    return _aggregate_campaign_scores(
        evidence_df, "metadata_rows", metadata_format=score
    )


def metadata_matches_count(metadata: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the percentage of sample names in the counts that exist in the metadata."""
    evidence_df = evidence.of_sample_names(metadata, {"count": counts})
    return _aggregate_campaign_scores(
        evidence_df, "count_names", metadata_matches_count=_known_names_pct("count")
    )


def metadata_matches_length(metadata: DataFrame, lengths: DataFrame) -> DataFrame:
    """Return the percentage of sample names in the lengths that exist in the metadata."""
    evidence_df = evidence.of_sample_names(metadata, {"length": lengths})
    return _aggregate_campaign_scores(
        evidence_df, "length_names", metadata_matches_length=_known_names_pct("length")
    )


def count_matches_schema(
    metadata: DataFrame, counts: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the percentage of counted taxa that are in the catalogue."""
    evidence_df = evidence.of_taxa(metadata, counts, catalogue)
    return _aggregate_campaign_scores(
        evidence_df,
        "taxa",
        count_matches_schema=_percentage_of_sums("known_taxa", "taxa"),
    )


def count_vs_length(
    metadata: DataFrame, counts: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Return the percentage of counts that match any length total in the whole survey.

    This is lenient: a count passes if any sighting has that total, not only its own. It is the
    established score; ``count_vs_length_by_row`` is the strict variant.
    """
    staged_evidence = stage_all(
        evidence.compact_evidence(evidence.of_counts(metadata, counts, lengths)),
        evidence.compact_evidence(
            evidence.of_sample_names(metadata, {"count": counts})
        ),
    )
    flagged_df = _flag_counts_matching_totals(
        union_tables(*staged_evidence, evidence.of_metadata(metadata))
    )
    return _aggregate_campaign_scores(
        flagged_df, "count_rows", count_vs_length=_passed_pct(col("is_a_total"))
    )


def count_vs_length_by_row(
    metadata: DataFrame, counts: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Return the percentage of counts that equal their own total of measurements and 3D points."""
    matches_total = col("count").eqNullSafe(col("stereo_maxn"))
    return _aggregate_campaign_scores(
        union_tables(
            evidence.of_metadata(metadata),
            evidence.of_counts(metadata, counts, lengths),
        ),
        "count_rows",
        count_rows=F.sum("count_rows"),
        errors=_count_failed_checks(matches_total),
        score=_passed_pct(matches_total),
    )


def length_gaps(
    metadata: DataFrame,
    counts: DataFrame,
    lengths: DataFrame,
    include_unmatched: bool = False,
) -> DataFrame:
    """Return the surplus and shortfall of measured fish as percentages of the campaign's count.

    Only taxa present in both tables for a sample are compared, so measuring no fish scores better
    than measuring only some. ``include_unmatched`` treats the missing side as zero instead.
    """
    build_evidence = (
        evidence.of_all_sightings if include_unmatched else evidence.of_counts
    )
    return _aggregate_campaign_scores(
        union_tables(
            evidence.of_metadata(metadata), build_evidence(metadata, counts, lengths)
        ),
        "count_rows",
        surplus_pct=_gap_pct("surplus"),
        shortfall_pct=_gap_pct("shortfall"),
    )


def length_greater_maximum_size(
    metadata: DataFrame, lengths: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the percentage of fish that are longer than their taxon's catalogued maximum."""
    evidence_df = evidence.of_sizes(metadata, lengths, catalogue)
    return _aggregate_campaign_scores(
        evidence_df, "length_rows", length_greater_maximum_size=_oversize_pct()
    )
