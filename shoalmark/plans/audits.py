"""Data quality jobs that find invalid metadata and referential integrity violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoalmark.operators import integrity, validation
from shoalmark.operators.joins import union_tables, union_with_label
from shoalmark.operators.samples import rows_per_sample
from shoalmark.sources.tables import SurveyFolder, save_tables
from shoalmark.survey import SAMPLE_NAME_KEY


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata with numeric coordinates and placeholders replaced with null."""
    return validation.clean_metadata(SurveyFolder(spark, data_dir).metadata)


def metadata_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean each metadata row, label it passed or failed, and list the rules it violates.

    Writes ``passed_metadata`` (cleaned) and ``failed_metadata`` (left raw so it can be corrected).
    """
    folder = SurveyFolder(spark, data_dir)
    validated = validation.validate_metadata(folder.metadata)
    is_valid = col("metadata_score") == "passed"
    tables = {
        "passed_metadata": validation.clean_metadata(validated.filter(is_valid)),
        "failed_metadata": validated.filter(~is_valid),
    }
    passed, failed = save_tables(tables, folder.output_folder(output_dir))
    return union_tables(passed, validation.clean_metadata(failed)).select(
        "sample_url",
        *SAMPLE_NAME_KEY,
        *validation.cleaned_values(),
        "metadata_score",
        "failed_rules",
    )


def metadata_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each metadata validation rule per campaign."""
    return validation.rule_failures(SurveyFolder(spark, data_dir).metadata)


def metadata_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statuses and success flags in use, and mark those the standard does not allow."""
    return validation.summarise_vocabulary(SurveyFolder(spark, data_dir).metadata)


def date_time_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sample's ``date_time`` as YYYY-MM-DDThh:mm:ssTZD and parse valid values."""
    return validation.check_date_times(SurveyFolder(spark, data_dir).metadata)


def shared_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sample coordinates within a campaign, which may indicate copied values."""
    return integrity.shared_coordinates(SurveyFolder(spark, data_dir).metadata)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in metadata, counts and the catalogue, as these distort the scores."""
    folder = SurveyFolder(spark, data_dir)
    return integrity.audit_duplicate_keys(
        folder.metadata, folder.counts, folder.catalogue
    )


def unmatched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sample names in uploaded counts or lengths that have no match in the metadata."""
    folder = SurveyFolder(spark, data_dir)
    unmatched = {
        "count": integrity.unmatched_samples(folder.metadata, folder.count_uploads),
        "length": integrity.unmatched_samples(folder.metadata, folder.length_uploads),
    }
    return union_with_label("source", unmatched)


def orphan_facts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export count and length rows whose sample has no metadata, and summarise them per sample.

    Writes ``orphan_counts`` and ``orphan_lengths``, with the rows unchanged.
    """
    folder = SurveyFolder(spark, data_dir)
    orphans = {
        "orphan_counts": integrity.find_orphans(folder.metadata, folder.counts),
        "orphan_lengths": integrity.find_orphans(folder.metadata, folder.lengths),
    }
    return rows_per_sample(*save_tables(orphans, folder.output_folder(output_dir)))


def success_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples whose success flags are inconsistent with their count or length records."""
    return integrity.flag_conflicts(*SurveyFolder(spark, data_dir).survey)
