"""Jobs that extract, archive and add keys to the raw tables of a synthesis (a set of campaigns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_distinct

from shoalmark.functions.missing import nan_to_null
from shoalmark.operators.joins import union_with_label
from shoalmark.operators.samples import attach_sample_keys, rows_per_sample
from shoalmark.operators.zero_fill import filled_taxon_summary, zero_fill_survey
from shoalmark.plans.defaults import SYNTHESIS_ID
from shoalmark.session import tune_session_for_input
from shoalmark.sources.archive import SynthesisArchive
from shoalmark.sources.tables import SurveyFolder, save_survey, save_tables
from shoalmark.survey import SIGHTING_KEY, Survey


def _extract_synthesis(
    folder: SurveyFolder, synthesis_id: str, output_dir: str | None, include_zeros: bool
) -> Survey:
    output_dir = folder.output_folder(output_dir)
    survey = folder.survey.of_synthesis(synthesis_id)
    return save_survey(
        zero_fill_survey(survey) if include_zeros else survey, output_dir
    )


def synthesis_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    synthesis_id: str = SYNTHESIS_ID,
    output_dir: str | None = None,
    include_zeros: bool = False,
) -> DataFrame:
    """Save one synthesis' metadata, counts and lengths, and return a per-sample summary."""
    folder = SurveyFolder(tune_session_for_input(spark, data_dir), data_dir)
    saved_survey = _extract_synthesis(folder, synthesis_id, output_dir, include_zeros)
    return rows_per_sample(
        saved_survey.counts, saved_survey.lengths, saved_survey.metadata
    )


def synthesis_extract_with_zeros(
    spark: SparkSession,
    data_dir: str,
    *,
    synthesis_id: str = SYNTHESIS_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Save one synthesis with absences zero-filled, and return a per-taxon summary."""
    folder = SurveyFolder(tune_session_for_input(spark, data_dir), data_dir)
    saved_survey = _extract_synthesis(
        folder, synthesis_id, output_dir, include_zeros=True
    )
    summaries = {
        "count": filled_taxon_summary(saved_survey.counts, "count"),
        "length": filled_taxon_summary(saved_survey.lengths, "number"),
    }
    return union_with_label("source", summaries)


def synthesis_archive_write(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    download_again: str | None = SYNTHESIS_ID,
) -> DataFrame:
    """Archive each synthesis separately, and return the archived row and sample counts.

    If set, the synthesis ``download_again`` is then overwritten on its own, as on a new download.
    """
    folder = SurveyFolder(spark, data_dir)
    archive = SynthesisArchive(spark, folder.output_folder(output_dir))
    archive.store(folder.survey)
    if download_again is not None:
        archive.replace(download_again, folder.survey)
    archived_df = union_with_label(
        "source", dict(zip(("metadata", "count", "length"), archive.load()))
    )
    return archived_df.groupBy("source", "synthesis_id").agg(
        count("*").alias("stored_rows"), count_distinct("sample_url").alias("samples")
    )


def keyed_fact_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save counts and lengths with their campaign and sample keys, and return their union.

    Writes ``keyed_counts`` and ``keyed_lengths``. Rows without metadata are kept, with null keys.
    """
    folder = SurveyFolder(tune_session_for_input(spark, data_dir), data_dir)
    metadata, counts, lengths = folder.survey
    keyed_tables = {
        "keyed_counts": attach_sample_keys(counts, metadata),
        "keyed_lengths": attach_sample_keys(lengths.drop("scientific_name"), metadata),
    }
    counts, lengths = save_tables(keyed_tables, folder.output_folder(output_dir))
    return union_with_label("source", {"count": counts, "length": lengths}).select(
        "source",
        "sample_url",
        *SIGHTING_KEY,
        "caab_code",
        nan_to_null("length_mm").alias("length_mm"),
        coalesce("count", "number").alias("individuals"),
    )
