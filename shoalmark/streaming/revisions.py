"""Incrementally update the metadata score as records are corrected and withdrawn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    lpad,
    struct,
    to_json,
    unix_micros,
)

from shoalmark.functions.numbers import percentage
from shoalmark.operators.joins import union_tables
from shoalmark.operators.validation import meets_standard
from shoalmark.sources.schemas import METADATA, REVISIONS
from shoalmark.sources.tables import SurveyFolder, save_table
from shoalmark.streaming.runner import maintain_totals, read_stream
from shoalmark.streaming.transitions import max_with_retractions

_NAME = "metadata_format"
_VERDICT = "version string, campaignid string, withdrawn boolean, passes boolean"


def _verdict_json_column() -> Column:
    """Encode a record's validation result as JSON that sorts by version, unrevised first."""
    version_parts = (unix_micros("revised_at"), col("revision_id"))
    hex_parts = (
        lpad(F.hex(part.bitwiseXOR(-(2**63))), 16, "0") for part in version_parts
    )
    version = concat_ws("", *hex_parts).alias("version")
    return to_json(
        struct(version, "campaignid", "withdrawn", meets_standard().alias("passes"))
    )


def _aggregate_campaign_deltas(moves: DataFrame) -> DataFrame:
    passing_delta = col("sign") * col("passes").cast("int")
    return (
        moves.select("sign", from_json("verdict", _VERDICT).alias("verdict"))
        .select("sign", "verdict.*")
        .filter(~col("withdrawn"))
        .groupBy("campaignid")
        .agg(F.sum("sign").alias("samples"), F.sum(passing_delta).alias("passing"))
    )


def stream_metadata_format(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each campaign's metadata score as revisions arrive, even out of order.

    Streaming state holds each sample's validation results, starting with its unrevised record.
    When the latest result changes, the old one is retracted from its campaign's totals and the new
    one is added to its own campaign's. Once the stream has caught up, the ``metadata_format`` table
    is overwritten from the totals, keeping only campaigns that still have samples.
    """
    folder = SurveyFolder(spark, data_dir)
    output_dir = folder.output_folder(output_dir)
    records_df = union_tables(
        read_stream(folder, METADATA, files_per_batch).withColumn(
            "withdrawn", lit(False)
        ),
        read_stream(folder, REVISIONS, files_per_batch),
    )
    verdicts_df = records_df.withColumn("verdict", _verdict_json_column())
    changelog_df = max_with_retractions(verdicts_df, ["sample_url"], "verdict")
    totals_df = maintain_totals(
        changelog_df,
        _aggregate_campaign_deltas,
        ["campaignid"],
        output_dir,
        "campaign_tallies",
    )
    score = percentage("passing", "samples").alias(_NAME)
    scores_df = totals_df.filter(col("samples") > 0).select(
        "campaignid", "samples", score
    )
    return save_table(scores_df, output_dir, _NAME)
