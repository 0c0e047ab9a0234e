"""Validate survey rows for release and record the reason for each rejection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from shoalmark.cluster.parallel import run_concurrently
from shoalmark.cluster.scratch import stage, stage_all
from shoalmark.functions.missing import sum_or_zero
from shoalmark.operators import scores
from shoalmark.operators.catalogue import count_exceeded_limits
from shoalmark.operators.joins import (
    join_on,
    mark_match,
    union_tables,
    union_with_label,
)
from shoalmark.operators.numbering import TaxonEncoder
from shoalmark.operators.samples import distinct_samples
from shoalmark.operators.validation import meets_standard, was_counted, was_measured
from shoalmark.standard import STANDARD, SurveyStandard
from shoalmark.survey import TAXON_KEY, Survey

RELEASED = "released"

_SAMPLE = ("sample_url",)
_SIGHTING = (*_SAMPLE, *TAXON_KEY)


def _assign_sample_verdicts(
    survey: Survey, catalogue: DataFrame, min_score: float, standard: SurveyStandard
) -> DataFrame:
    """Return the initial verdicts for each sample's metadata, counts and lengths."""
    metadata = survey.metadata
    format_scores = scores.metadata_format(metadata, standard)
    taxon_scores = scores.count_matches_schema(metadata, survey.counts, catalogue)
    campaign_scores = union_tables(
        *(df.toDF("campaignid", "score") for df in (format_scores, taxon_scores))
    )
    rejected_campaigns = campaign_scores.filter(col("score") < min_score)

    def build_verdict(succeeded: Column) -> Column:
        return (
            when(col("is_rejected"), "campaign_rejected")
            .when(~meets_standard(standard), "metadata_failed")
            .when(~succeeded, "unsuccessful")
            .otherwise(RELEASED)
        )

    success_flags = zip(Survey._fields, (lit(True), was_counted(), was_measured()))
    return (
        mark_match(metadata, rejected_campaigns, ["campaignid"], "is_rejected")
        .select(
            "sample_url",
            *(
                build_verdict(succeeded).alias(name)
                for name, succeeded in success_flags
            ),
        )
        .distinct()
    )


def _reject_rows(rows: DataFrame, is_invalid: Column, verdict: str) -> DataFrame:
    """Set ``verdict`` on invalid rows that have not already been rejected."""
    should_reject = (col("verdict") == RELEASED) & is_invalid
    return rows.withColumn(
        "verdict", when(should_reject, verdict).otherwise(col("verdict"))
    )


def _assign_fact_verdicts(
    facts: DataFrame, catalogue: DataFrame, value_col: str
) -> DataFrame:
    flagged_df = mark_match(facts, catalogue, TAXON_KEY, "_is_known")
    taxon_checked_df = _reject_rows(
        flagged_df, ~col("_is_known"), "unknown_taxon"
    ).drop("_is_known")
    return _reject_rows(
        taxon_checked_df, col(value_col).isNull() | (col(value_col) < 0), "bad_value"
    )


def _recurring(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key hashes (``_key``) that occur in more than one row."""
    key_counts = rows.groupBy(xxhash64(*keys).alias("_key")).agg(
        count("*").alias("n_rows")
    )
    return key_counts.filter(col("n_rows") > 1).select("_key")


def _reject_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    recurring: DataFrame,
    merit: Column,
    taxa: TaxonEncoder | None = None,
) -> DataFrame:
    """Keep one released row with the highest ``merit`` per key and reject all its duplicates.

    Only rows whose key hash is in ``recurring`` are grouped and staged again. They are grouped by
    the actual keys, so hash collisions cannot change a verdict. For fact tables, pass the ``taxa``
    encoder so that the join to the hashes carries taxon IDs instead of names.
    """
    flag_duplicates = partial(
        mark_match, lookup=recurring, keys=["_key"], name="_recurs"
    )
    hashed_df = rows.withColumn("_key", xxhash64(*keys))
    hashed_df = (
        flag_duplicates(hashed_df)
        if taxa is None
        else taxa.through(hashed_df, flag_duplicates)
    )
    is_candidate = col("_recurs") & (col("verdict") == RELEASED)
    row_id = when(is_candidate, monotonically_increasing_id())
    indexed_df = stage(hashed_df.withColumn("_row", row_id).drop("_key", "_recurs"))
    candidates = indexed_df.filter(col("_row").isNotNull())
    retained_ids = candidates.groupBy(*keys).agg(max_by("_row", merit).alias("_row"))
    flagged_df = mark_match(candidates, retained_ids, ["_row"], "_is_chosen")
    resolved_df = stage(
        _reject_rows(flagged_df, ~col("_is_chosen"), "repeat").drop("_is_chosen")
    )
    return union_tables(indexed_df.filter(col("_row").isNull()), resolved_df).drop(
        "_row"
    )


def assign_verdicts(
    survey: Survey,
    catalogue: DataFrame,
    min_score: float = 75.0,
    standard: SurveyStandard = STANDARD,
) -> Survey:
    """Add a ``verdict`` column with the first verdict that applies to each row.

    In order of precedence: 'orphan' (no matching metadata); 'campaign_rejected' (the campaign's
    metadata or taxon name score is below ``min_score``); 'metadata_failed'; for facts,
    'unsuccessful', 'unknown_taxon', 'bad_value' (null or negative) and 'oversize'; 'repeat' (all
    but one metadata record per sample and all but one highest count per sighting); otherwise
    'released'. Raises ``ValueError`` if an input table already has a ``verdict`` column, since its
    values could not be preserved.
    """
    if any(name.lower() == "verdict" for df in survey for name in df.columns):
        raise ValueError(
            "An input table has a column called verdict; rename it before a release."
        )
    sample_verdicts, duplicate_samples, duplicate_sightings = stage_all(
        _assign_sample_verdicts(survey, catalogue, min_score, standard),
        _recurring(survey.metadata, _SAMPLE),
        _recurring(survey.counts, _SIGHTING),
    )

    def join_sample_verdicts(table_name: str, rows: DataFrame) -> DataFrame:
        verdicts = sample_verdicts.select(
            "sample_url", col(table_name).alias("verdict")
        )
        joined_df = join_on(rows, verdicts, ["sample_url"], "left")
        return joined_df.fillna({"verdict": "orphan"})

    encoder_jobs = [partial(TaxonEncoder.of_labels, facts) for facts in survey[1:]]
    count_encoder, length_encoder = run_concurrently(
        catalogue.sparkSession, encoder_jobs
    )
    metadata = join_sample_verdicts("metadata", survey.metadata)
    counts = count_encoder.through(
        survey.counts, partial(join_sample_verdicts, "counts")
    )
    lengths = length_encoder.through(
        survey.lengths, partial(join_sample_verdicts, "lengths")
    )
    counts = _assign_fact_verdicts(counts, catalogue, "count")
    lengths = count_exceeded_limits(
        _assign_fact_verdicts(lengths, catalogue, "number"), catalogue
    )
    lengths = _reject_rows(lengths, col("limits_exceeded") > 0, "oversize").drop(
        "limits_exceeded"
    )
    output_jobs = [
        partial(_reject_duplicates, metadata, _SAMPLE, duplicate_samples, lit(0)),
        partial(
            _reject_duplicates,
            counts,
            _SIGHTING,
            duplicate_sightings,
            col("count"),
            count_encoder,
        ),
        partial(stage, lengths),
    ]
    return Survey(*run_concurrently(catalogue.sparkSession, output_jobs))


def summarise_verdicts(validated_survey: Survey) -> DataFrame:
    """Return the row and fish totals of a validated survey by source, campaign and verdict."""
    fish_counts = {"metadata": lit(0), "count": col("count"), "length": col("number")}
    sources = {
        source: df.select("sample_url", "verdict", fish_count.alias("fish"))
        for (source, fish_count), df in zip(fish_counts.items(), validated_survey)
    }
    return (
        union_with_label("source", sources)
        .groupBy("source", "sample_url", "verdict")
        .agg(count("*").alias("n_rows"), F.sum("fish").alias("fish"))
        .join(
            distinct_samples(validated_survey.metadata, "campaignid"),
            "sample_url",
            "left",
        )
        .groupBy("source", "campaignid", "verdict")
        .agg(F.sum("n_rows").alias("n_rows"), sum_or_zero("fish").alias("individuals"))
    )
