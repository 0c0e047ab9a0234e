"""Jobs that compute campaign data quality scores, individually or as a full scorecard."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoalmark.cluster import files
from shoalmark.cluster.parallel import run_concurrently
from shoalmark.operators import scores
from shoalmark.operators.catalogue import filter_carnivores
from shoalmark.operators.joins import union_with_label
from shoalmark.operators.revisions import latest_uploads
from shoalmark.session import tune_session_for_input
from shoalmark.sources.archive import (
    SynthesisArchive,
    save_by_synthesis,
    get_synthesis_ids,
)
from shoalmark.sources.tables import (
    SurveyFolder,
    save_table,
    save_tables,
    get_table_path,
)
from shoalmark.standard import STANDARD, SurveyStandard

SCORECARD = "scorecard"
_DELIVERED = "delivered_syntheses"


def campaign_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    catalogue_path: str | None = None,
    standard: SurveyStandard = STANDARD,
) -> DataFrame:
    """Score every campaign on ten data quality metrics and save the scorecard.

    Overwrites any existing ``scorecard`` table. The species catalogue is read from
    ``catalogue_path`` if provided, otherwise from ``data_dir``.
    """
    folder = SurveyFolder(
        tune_session_for_input(spark, data_dir), data_dir, catalogue_path
    )
    output_dir = folder.output_folder(output_dir)
    scorecard = scores.scorecard(*folder.survey, folder.catalogue, standard=standard)
    return save_table(scorecard, output_dir, SCORECARD)


def upload_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    catalogue_path: str | None = None,
    standard: SurveyStandard = STANDARD,
) -> DataFrame:
    """Score every campaign on the latest upload of each of its samples, and save the scorecard.

    Uploads contain sample names as entered, so typos lower the scores. The scored rows are
    saved alongside ``upload_scorecard`` as ``latest_counts`` and ``latest_lengths``.
    """
    folder = SurveyFolder(
        tune_session_for_input(spark, data_dir), data_dir, catalogue_path
    )
    output_dir = folder.output_folder(output_dir)
    metadata = folder.metadata
    catalogue = folder.catalogue
    latest_tables = {
        "latest_counts": latest_uploads(folder.count_uploads),
        "latest_lengths": latest_uploads(folder.length_uploads),
    }
    counts, lengths = save_tables(latest_tables, output_dir)
    scorecard = scores.scorecard(
        metadata, counts, lengths, catalogue, standard=standard
    )
    return save_table(scorecard, output_dir, "upload_scorecard")


def synthesis_to_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    catalogue_path: str | None = None,
    standard: SurveyStandard = STANDARD,
) -> DataFrame:
    """Archive every synthesis, then score each independently from the archived data.

    All syntheses are scored in a single query plan rather than a loop. If a run on the same
    ``data_dir`` stopped after archiving, the next run resumes at scoring. Syntheses ingested only
    by earlier runs keep their stored rows and scorecards, but are not returned.
    """
    spark = tune_session_for_input(spark, data_dir)
    folder = SurveyFolder(spark, data_dir, catalogue_path)
    output_dir = folder.output_folder(output_dir)
    archive = SynthesisArchive(spark, output_dir)
    marker_path = files.child(output_dir, "progress.txt")
    archived_status = f"archived {files.qualify_path(spark, data_dir)}"

    if files.read_marker(spark, marker_path) != archived_status:
        files.write_marker(spark, marker_path, "archiving")
        survey = folder.survey
        save_synthesis_ids = partial(
            save_table, get_synthesis_ids(survey), output_dir, _DELIVERED
        )
        run_concurrently(spark, [partial(archive.store, survey), save_synthesis_ids])
        files.write_marker(spark, marker_path, archived_status)
    synthesis_ids = spark.read.parquet(get_table_path(output_dir, _DELIVERED))
    archived_survey = archive.load_listed(synthesis_ids)
    scorecards = scores.scorecard(
        *archived_survey, folder.catalogue, ["synthesis_id"], standard
    )
    saved_scorecards = save_by_synthesis(
        scorecards, output_dir, "synthesis_scorecards", synthesis_ids
    )
    files.write_marker(spark, marker_path, "scored")
    return saved_scorecards


def metadata_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign by the percentage of its metadata rows that meet the standard."""
    return scores.metadata_format(SurveyFolder(spark, data_dir).metadata)


def _score_archive_and_uploads(
    score: Callable[[DataFrame, DataFrame], DataFrame],
    metadata: DataFrame,
    archived: DataFrame,
    uploaded: DataFrame,
) -> DataFrame:
    scores_by_source = {
        "archive": score(metadata, archived),
        "upload": score(metadata, uploaded),
    }
    return union_with_label("source", scores_by_source)


def metadata_matches_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score archived and uploaded counts by the percentage of their samples that have metadata."""
    folder = SurveyFolder(spark, data_dir)
    return _score_archive_and_uploads(
        scores.metadata_matches_count,
        folder.metadata,
        folder.counts,
        folder.count_uploads,
    )


def metadata_matches_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score archived and uploaded lengths by the percentage of their samples that have metadata."""
    folder = SurveyFolder(spark, data_dir)
    return _score_archive_and_uploads(
        scores.metadata_matches_length,
        folder.metadata,
        folder.lengths,
        folder.length_uploads,
    )


def count_matches_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign by the percentage of its counted taxa that are in the catalogue."""
    folder = SurveyFolder(tune_session_for_input(spark, data_dir), data_dir)
    return scores.count_matches_schema(folder.metadata, folder.counts, folder.catalogue)


def count_vs_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign by the percentage of its counts that match any length total."""
    return scores.count_vs_length(
        *SurveyFolder(tune_session_for_input(spark, data_dir), data_dir).survey
    )


def count_vs_length_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign by the percentage of its counts equal to the corresponding length total."""
    return scores.count_vs_length_by_row(
        *SurveyFolder(tune_session_for_input(spark, data_dir), data_dir).survey
    )


def _compute_carnivore_length_gaps(folder: SurveyFolder) -> DataFrame:
    counts = filter_carnivores(folder.counts, folder.catalogue)
    lengths = filter_carnivores(folder.lengths, folder.catalogue)
    return scores.length_gaps(folder.metadata, counts, lengths)


def count_less_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign by its surplus of measured fish as a percentage of fish counted."""
    gaps = scores.length_gaps(
        *SurveyFolder(tune_session_for_input(spark, data_dir), data_dir).survey
    )
    return gaps.select("campaignid", gaps.surplus_pct.alias("count_less_length"))


def count_greater_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign by its shortfall of measured fish as a percentage of fish counted."""
    gaps = scores.length_gaps(
        *SurveyFolder(tune_session_for_input(spark, data_dir), data_dir).survey
    )
    return gaps.select("campaignid", gaps.shortfall_pct.alias("count_greater_length"))


def count_less_length_large_bodied_carnivores(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute ``count_less_length`` per campaign for large-bodied carnivores only."""
    gaps = _compute_carnivore_length_gaps(
        SurveyFolder(tune_session_for_input(spark, data_dir), data_dir)
    )
    score = gaps.surplus_pct.alias("count_less_length_large_bodied_carnivores")
    return gaps.select("campaignid", score)


def count_greater_length_large_bodied_carnivores(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute ``count_greater_length`` per campaign for large-bodied carnivores only."""
    gaps = _compute_carnivore_length_gaps(
        SurveyFolder(tune_session_for_input(spark, data_dir), data_dir)
    )
    score = gaps.shortfall_pct.alias("count_greater_length_large_bodied_carnivores")
    return gaps.select("campaignid", score)


def length_gaps_with_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score measurement surplus and shortfall, including count-only and length-only taxa."""
    folder = SurveyFolder(tune_session_for_input(spark, data_dir), data_dir)
    return scores.length_gaps(*folder.survey, include_unmatched=True)


def length_greater_maximum_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign by the percentage of its fish above their taxon's maximum size."""
    folder = SurveyFolder(spark, data_dir)
    return scores.length_greater_maximum_size(
        folder.metadata, folder.lengths, folder.catalogue
    )
