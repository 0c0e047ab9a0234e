"""Resolve the latest version of revised records and re-uploaded facts.

Versions are ordered by timestamp and then ID, never by arrival order. The latest is found with an
aggregation rather than a window, so a sample with very many versions is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from shoalmark.functions.missing import sum_or_zero
from shoalmark.operators.joins import join_on
from shoalmark.survey import TAXON_KEY

REVISION_ORDER = ("revised_at", "revision_id")
UPLOAD_ORDER = ("uploaded_at", "upload_id")


def _latest_versions(df: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    return (
        df.select("sample_url", *version_cols)
        .distinct()
        .groupBy("sample_url")
        .agg(F.max(struct(*version_cols)).alias("newest"))
    )


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return all rows of each sample's latest upload, including duplicates."""
    latest_versions = _latest_versions(uploads, UPLOAD_ORDER).select(
        "sample_url", "newest.*"
    )
    return join_on(uploads, latest_versions, latest_versions.columns, "semi")


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return one latest revision per sample, including withdrawals. Supports streaming input."""
    record = struct(*(name for name in revisions.columns if name != "sample_url"))
    return (
        revisions.groupBy("sample_url")
        .agg(max_by(record, struct(*REVISION_ORDER)).alias("latest"))
        .select("sample_url", "latest.*")
    )


def newer_than_stored(
    incoming_df: DataFrame, stored_df: DataFrame, version_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that are newer than every stored version of their sample."""
    stored_versions = _latest_versions(
        stored_df.filter(col(version_cols[0]).isNotNull()), version_cols
    )
    return (
        join_on(incoming_df, stored_versions, ["sample_url"], "left")
        .filter(col("newest").isNull() | (struct(*version_cols) > col("newest")))
        .drop("newest")
    )


def merged_sample_summary(
    facts: DataFrame, value_col: str, taxon_cols: Sequence[str] = TAXON_KEY
) -> DataFrame:
    """Return the source upload and the row, taxon and fish counts per sample of a merged table."""
    return (
        facts.groupBy("sample_url", "upload_id", *taxon_cols)
        .agg(count("*").alias("n_rows"), F.sum(value_col).alias("individuals"))
        .groupBy("sample_url", "upload_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("taxa"),
            sum_or_zero("individuals").alias("individuals"),
        )
    )
