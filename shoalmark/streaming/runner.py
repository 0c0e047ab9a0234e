"""Helpers for reading tables as file streams and running queries over all available data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shoalmark.cluster import files
from shoalmark.cluster.scratch import staged
from shoalmark.sources.layered import LayeredTable, AdditiveLayeredTable
from shoalmark.sources.schemas import Table
from shoalmark.sources.tables import (
    SurveyFolder,
    resolve_schema_and_casts,
    read_validated_schema,
    get_table_path,
)

# By default, Spark skips new files whose modification time is a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def read_stream(
    folder: SurveyFolder, table: Table, files_per_batch: int | None
) -> DataFrame:
    """Stream a table with its declared schema from a single file or a growing directory."""
    try:
        file_schema = read_validated_schema(
            folder.spark, get_table_path(folder.path, table.name), table
        )
    except AnalysisException as error:
        is_source_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_source_empty:
            raise
        file_schema = table.schema
    schema, casts = resolve_schema_and_casts(file_schema, table)
    reader = folder.spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob can also match a single file.
    df = reader.parquet(
        files.child(files.escape_glob(folder.path), f"{{{table.name}.parquet}}")
    )
    return (df.withColumns(casts) if casts else df).select(*table.schema.names)


def process_available_data(
    writer: DataStreamWriter, output_dir: str, name: str
) -> None:
    """Process all available data, resuming from the checkpoint for ``name``."""
    checkpoint_dir = files.child(output_dir, "progress", name)
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_totals(
    changelog_df: DataFrame,
    compute_deltas: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    output_dir: str,
    name: str,
) -> DataFrame:
    """Incrementally update a totals table with deltas from a changelog stream and return it.

    The table is versioned by batch ID, so replaying a batch is idempotent.
    """
    path = files.child(output_dir, name)
    totals_table = AdditiveLayeredTable(
        changelog_df.sparkSession, path, keys, compute_deltas(changelog_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.put(compute_deltas(batch_df), batch_id)

    process_available_data(
        changelog_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        name,
    )
    return totals_table.read()


def maintain_summary(
    detail_df: DataFrame,
    detail_keys: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
    summary_keys: Sequence[str],
    output_dir: str,
    name: str,
    filter_details: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Maintain a summary table over a streaming aggregation and return it.

    Spark cannot chain two aggregations without a watermark. Instead, updated rows from the first
    aggregation that pass ``filter_details`` are upserted into a detail table bucketed by
    ``summary_keys``, and the summary is recomputed from only the buckets of the affected keys.
    Both tables are versioned by batch ID, so replaying a batch is idempotent.
    """
    spark = detail_df.sparkSession
    path = files.child(output_dir, name)
    detail_table = LayeredTable(
        spark, f"{path}_details", detail_keys, detail_df.schema, bucket_by=summary_keys
    )
    summary_table = LayeredTable(
        spark, path, summary_keys, summarise(detail_table.history()).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch so the rest runs outside the stream, where AQE can split skewed keys.
        with staged(batch_df, spark) as updates_df:
            affected_keys_df = detail_table.put(
                filter_details(updates_df), batch_id
            ).select(*summary_keys)
        summary_table.put(summarise(detail_table.read(only=affected_keys_df)), batch_id)

    process_available_data(
        detail_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        name,
    )
    return summary_table.read()
