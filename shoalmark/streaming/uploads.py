"""Streaming validation of uploaded counts and lengths."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from shoalmark.cluster import files
from shoalmark.cluster.parallel import run_concurrently
from shoalmark.cluster.scratch import staged
from shoalmark.functions.dates import utc_date
from shoalmark.functions.missing import is_present, sum_or_zero
from shoalmark.operators.catalogue import oversize_lengths
from shoalmark.operators.joins import mark_match, union_tables, without_match
from shoalmark.sources.schemas import COUNT_UPLOADS, LENGTH_UPLOADS
from shoalmark.sources.tables import SurveyFolder, read_output_or_empty, get_table_path
from shoalmark.streaming.runner import (
    process_available_data,
    maintain_summary,
    maintain_totals,
    read_stream,
)
from shoalmark.streaming.transitions import batch_id_column, aggregate_with_retractions
from shoalmark.survey import SAMPLE_NAME_KEY, SIGHTING_KEY, TAXON_KEY

_ACCEPTED = "accepted"
_BELOW_ANY_COUNT = -(2**63)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation combines
    them before the shuffle, and a row is new if all its occurrences are in the same batch.
    """
    return (
        df.withColumn("batch", batch_id_column())
        .groupBy(*df.columns)
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _add_verdict(
    counts: DataFrame, metadata: DataFrame, catalogue: DataFrame
) -> DataFrame:
    flagged_df = mark_match(counts, metadata, SAMPLE_NAME_KEY, "sample_known")
    flagged_df = mark_match(flagged_df, catalogue, TAXON_KEY, "taxon_known")
    verdict = (
        when(~col("sample_known"), "unknown_sample")
        .when(~col("taxon_known"), "unknown_taxon")
        .otherwise(_ACCEPTED)
    )
    return flagged_df.select(*counts.columns, verdict.alias("verdict"))


def stream_count_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate and ingest uploaded counts, quarantining rows with unknown samples or taxa.

    Appends to the ``accepted_counts`` and ``quarantined_counts`` tables and returns their row
    and fish totals per upload and verdict.
    """
    folder = SurveyFolder(spark, data_dir)
    output_dir = folder.output_folder(output_dir)
    uploads_df = _deduplicate_stream(
        read_stream(folder, COUNT_UPLOADS, files_per_batch)
    )
    with_verdict = partial(
        _add_verdict, metadata=folder.metadata, catalogue=folder.catalogue
    )
    is_accepted = col("verdict") == _ACCEPTED
    filters_by_path = {
        get_table_path(output_dir, "accepted_counts"): is_accepted,
        get_table_path(output_dir, "quarantined_counts"): ~is_accepted,
    }

    def write_partition(df: DataFrame, path: str, batch_id: int) -> None:
        # Each batch overwrites its own partition, so replays do not create duplicates.
        batch_path = files.child(path, f"batch={batch_id}")
        df.filter(filters_by_path[path]).write.mode("overwrite").parquet(batch_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Run the lookups once, outside the stream, where AQE can split skewed sample keys.
        with staged(batch_df, spark) as staged_df, staged(
            with_verdict(staged_df)
        ) as classified_df:
            run_concurrently(
                spark,
                [
                    partial(write_partition, classified_df, path, batch_id)
                    for path in filters_by_path
                ],
            )

    writer = uploads_df.writeStream.outputMode("update").foreachBatch(process_batch)
    process_available_data(writer, output_dir, "count_ingest")
    output_dfs = (
        read_output_or_empty(spark, path, with_verdict(uploads_df).schema)
        for path in filters_by_path
    )
    return (
        union_tables(*output_dfs)
        .groupBy("upload_id", "verdict")
        .agg(count("*").alias("n_rows"), sum_or_zero("count").alias("individuals"))
    )


def stream_oversize_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert for each uploaded length that exceeds the maximum for its taxon.

    Appends to the ``oversize_alerts`` table and returns it.
    """
    folder = SurveyFolder(spark, data_dir)
    output_dir = folder.output_folder(output_dir)
    uploads_df = read_stream(folder, LENGTH_UPLOADS, files_per_batch)
    alerts_df = oversize_lengths(uploads_df, folder.catalogue).select(
        "upload_id",
        "uploaded_at",
        "sample_url",
        *SIGHTING_KEY,
        "number",
        "length_mm",
        "length_max_mm",
    )
    path = get_table_path(output_dir, "oversize_alerts")
    writer = alerts_df.writeStream.format("parquet").option("path", path)
    process_available_data(writer, output_dir, "oversize_alerts")
    return read_output_or_empty(spark, path, alerts_df.schema)


def _aggregate_daily_quality(per_sample: DataFrame, metadata: DataFrame) -> DataFrame:
    unmatched_count = when(~col("sample_known"), col("n_rows"))
    return (
        mark_match(per_sample, metadata, SAMPLE_NAME_KEY, "sample_known")
        .groupBy("upload_day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "individuals", "unmeasured_rows")
            ),
            sum_or_zero(unmatched_count).alias("unmatched_rows"),
        )
    )


def stream_daily_upload_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track length upload volume and counts of unmeasured and unmatched rows per UTC day."""
    folder = SurveyFolder(spark, data_dir)
    keys = ["upload_day", *SAMPLE_NAME_KEY]
    per_sample = (
        read_stream(folder, LENGTH_UPLOADS, files_per_batch)
        .withColumn("upload_day", utc_date("uploaded_at"))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            sum_or_zero("number").alias("individuals"),
            count_if(~is_present("length_mm")).alias("unmeasured_rows"),
        )
    )
    aggregate_by_day = partial(_aggregate_daily_quality, metadata=folder.metadata)
    output_dir = folder.output_folder(output_dir)
    name = "daily_upload_quality"
    return maintain_summary(
        per_sample, keys, aggregate_by_day, ["upload_day"], output_dir, name
    )


def _summarise_taxa(per_campaign: DataFrame) -> DataFrame:
    return per_campaign.groupBy(*TAXON_KEY).agg(
        F.min("first")["uploaded_at"].alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("first")["upload_id"].alias("first_upload_id"),
        count("*").alias("campaigns"),
        F.sum("n_rows").alias("n_rows"),
    )


def stream_unknown_taxa(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track when, and in how many campaigns, taxa missing from the catalogue are uploaded."""
    folder = SurveyFolder(spark, data_dir)
    uploads_df = read_stream(folder, COUNT_UPLOADS, files_per_batch)
    keys = [*TAXON_KEY, "campaignid"]
    per_campaign = uploads_df.groupBy(*keys).agg(
        F.min(struct("uploaded_at", "upload_id")).alias("first"),
        F.max("uploaded_at").alias("last_seen"),
        count("*").alias("n_rows"),
    )
    # Aggregate before the catalogue anti-join so that very common taxa do not cause skew.
    filter_unknown_taxa = partial(
        without_match, lookup=folder.catalogue, keys=TAXON_KEY
    )
    output_dir = folder.output_folder(output_dir)
    name = "unknown_taxa"
    return maintain_summary(
        per_campaign,
        keys,
        _summarise_taxa,
        TAXON_KEY,
        output_dir,
        name,
        filter_unknown_taxa,
    )


def _aggregate_agreement_deltas(moves: DataFrame) -> DataFrame:
    has_counts = col("count_rows") > 0
    has_lengths = col("length_rows") > 0
    totals_match = col("maxn") == col("total_number")
    conditions = {
        "agreeing": has_counts & has_lengths & totals_match,
        "differing": has_counts & has_lengths & ~totals_match,
        "count_only": ~has_lengths,
        "length_only": ~has_counts,
    }
    return moves.groupBy("upload_id").agg(
        *(
            sum_or_zero(when(condition, col("sign"))).alias(name)
            for name, condition in conditions.items()
        )
    )


def stream_upload_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track how many sightings in each upload agree between counts and lengths.

    The two streams are unioned and aggregated rather than joined, so either can arrive first and
    no raw rows are buffered waiting for a match. When a sighting changes, its old contribution to
    the upload's totals is retracted and the new one is added, so the cost of a batch depends only
    on its own size.
    """
    folder = SurveyFolder(spark, data_dir)
    keys = ["upload_id", "sample_url"]
    aggregates = {
        "count_rows": "sum",
        "maxn": "max",
        "length_rows": "sum",
        "total_number": "sum",
    }
    counts, lengths = (
        read_stream(folder, table, files_per_batch).selectExpr(
            *keys, *TAXON_KEY, *value_exprs
        )
        for table, value_exprs in (
            (COUNT_UPLOADS, ("1L", "coalesce(count, 0)", "0L", "0L")),
            (
                LENGTH_UPLOADS,
                ("0L", f"{_BELOW_ANY_COUNT}L", "1L", "coalesce(number, 0)"),
            ),
        )
    )
    uploads_df = counts.union(lengths).toDF(*keys, *TAXON_KEY, *aggregates)
    changelog_df = aggregate_with_retractions(
        uploads_df, keys, aggregates, items=TAXON_KEY
    )
    output_dir = folder.output_folder(output_dir)
    name = "upload_reconciliation"
    return maintain_totals(
        changelog_df, _aggregate_agreement_deltas, ["upload_id"], output_dir, name
    )
