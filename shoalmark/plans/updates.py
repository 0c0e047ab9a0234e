"""Jobs that incrementally apply metadata revisions and new uploads to stored tables.

The first run initialises ``output_dir`` from the survey tables in ``data_dir``. Later runs with
the same ``output_dir`` keep the existing data and apply only the changes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoalmark.cluster import files
from shoalmark.cluster.parallel import run_concurrently
from shoalmark.cluster.scratch import stage
from shoalmark.functions.missing import nan_to_null
from shoalmark.operators import evidence
from shoalmark.operators.change_log import diff_uploads
from shoalmark.operators.joins import union_tables, union_with_label
from shoalmark.operators.numbering import TAXON_ID, TaxonEncoder
from shoalmark.operators.refresh import catalogue_digest, affected_campaigns
from shoalmark.operators.revisions import merged_sample_summary
from shoalmark.operators.scores import scorecard_from_evidence
from shoalmark.plans.scoring import SCORECARD
from shoalmark.session import tune_session_for_input
from shoalmark.sources import schemas
from shoalmark.sources.layered import LayeredTable
from shoalmark.sources.stores import FactStore, MetadataStore, SurveyStore
from shoalmark.sources.tables import SurveyFolder, save_table
from shoalmark.survey import Survey


def metadata_revision_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections, new samples and withdrawals to the stored metadata, and return it."""
    folder = SurveyFolder(spark, data_dir)
    store = MetadataStore(
        spark, files.child(folder.output_folder(output_dir), "current_metadata")
    )
    store.start_from(folder.metadata.distinct())
    store.merge(folder.revisions)
    return store.rows().withColumn("depth_m", nan_to_null("depth_m"))


def upload_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replace each sample's stored counts and lengths with its latest upload, and summarise it."""
    spark = tune_session_for_input(spark, data_dir)
    folder = SurveyFolder(spark, data_dir)
    output_dir = folder.output_folder(output_dir)

    def merge_uploads(
        name: str, table: schemas.Table, facts: DataFrame, uploads: DataFrame
    ) -> DataFrame:
        store = FactStore(spark, files.child(output_dir, name), table)
        store.start_from(facts)
        store.merge(uploads)
        return store.numbered_rows(TaxonEncoder(store.table.history()))

    merge_tasks = [
        partial(
            merge_uploads,
            "current_counts",
            schemas.COUNTS,
            folder.counts,
            folder.count_uploads,
        ),
        partial(
            merge_uploads,
            "current_lengths",
            schemas.LENGTHS,
            folder.lengths,
            folder.length_uploads,
        ),
    ]
    counts, lengths = run_concurrently(spark, merge_tasks)
    summaries = {
        "count": merged_sample_summary(counts, "count", [TAXON_ID]),
        "length": merged_sample_summary(lengths, "number", [TAXON_ID]),
    }
    return union_with_label("source", summaries)


def upload_change_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save an audit trail of what each upload changed in a sample's counts and lengths.

    A late-arriving upload also changes the next upload's entries, so ``upload_change_log`` is
    rebuilt from all uploads in ``data_dir`` and overwritten on every run.
    """
    folder = SurveyFolder(spark, data_dir)
    output_dir = folder.output_folder(output_dir)
    change_log = diff_uploads(
        folder.counts, folder.lengths, folder.count_uploads, folder.length_uploads
    )
    return save_table(change_log, output_dir, "upload_change_log")


def scorecard_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the saved scorecard with all available revisions and uploads.

    The merged tables and per-campaign evidence are persisted alongside the scorecard. Facts are
    read and evidence is recomputed only for campaigns that changed since the last refresh. All
    scores are then recomputed from the small evidence table, because one campaign's length totals
    affect every campaign's ``count_vs_length``. A change to the species catalogue invalidates the
    evidence for every campaign.
    """
    spark = tune_session_for_input(spark, data_dir)
    folder = SurveyFolder(spark, data_dir)
    output_dir = folder.output_folder(output_dir)
    input_store = SurveyStore(spark, files.child(output_dir, "scorecard_inputs"))
    evidence_table = LayeredTable(
        spark, files.child(output_dir, "scorecard_evidence"), ["campaignid"]
    )
    survey = folder.survey
    catalogue = folder.catalogue
    # Evidence is tagged with its input version, so the next run can recover from an interruption.
    processed_version = max(0, evidence_table.version())
    is_first_run = not evidence_table.exists()
    catalogue_hash = lit(catalogue_digest(catalogue))

    def save_initial_scorecard() -> None:
        if is_first_run:
            evidence_df = evidence_table.put(
                evidence.of_survey(*survey, catalogue).withColumn(
                    "edition", catalogue_hash
                )
            )
            save_table(scorecard_from_evidence(evidence_df), output_dir, SCORECARD)

    def recompute_evidence() -> tuple[DataFrame, int]:
        changes = Survey(folder.revisions, folder.count_uploads, folder.length_uploads)
        version = input_store.update(survey, changes)
        current_metadata = input_store.metadata.rows()
        previous_metadata = input_store.metadata.rows(as_of=processed_version)
        changed_samples = input_store.changed_samples(after=processed_version)
        stale_campaigns = affected_campaigns(
            changed_samples, previous_metadata, current_metadata
        )
        if not is_first_run:
            stale_evidence = evidence_table.read().filter(
                col("edition") != catalogue_hash
            )
            stale_campaigns = stale_campaigns.union(
                stale_evidence.select("campaignid")
            ).distinct()
        campaigns = stage(stale_campaigns)
        evidence_df = evidence.of_survey(*input_store.part(campaigns), catalogue)
        # Key-only rows act as tombstones for the old evidence of campaigns with no remaining data.
        return (
            union_tables(evidence_df, campaigns).withColumn("edition", catalogue_hash),
            version,
        )

    _, evidence_update = run_concurrently(
        spark, [save_initial_scorecard, recompute_evidence]
    )
    evidence_table.put(*evidence_update)
    return save_table(
        scorecard_from_evidence(evidence_table.read()), output_dir, SCORECARD
    )
