"""Integrity checks that explain low scores: duplicate keys, orphan rows and conflicting flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from shoalmark.operators.joins import mark_match, union_with_label, without_match
from shoalmark.operators.samples import (
    POSITION,
    enrich_facts,
    distinct_samples,
    metadata_join_keys,
    filter_valid_coordinates,
    rows_per_sample,
)
from shoalmark.standard import SUCCESS
from shoalmark.survey import SAMPLE_NAME_KEY, SIGHTING_KEY, TAXON_KEY


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with counts of rows and distinct ``versions`` (1: exact duplicates)."""
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("n_rows"))
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("versions"))
        .filter(col("n_rows") > 1)
    )


def audit_duplicate_keys(
    metadata: DataFrame, counts: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Run ``find_duplicate_keys`` for every key that the scores expect to be unique."""
    checks = {
        "metadata_url": find_duplicate_keys(metadata, ["sample_url"]),
        "metadata_name": find_duplicate_keys(metadata, SAMPLE_NAME_KEY),
        "count_taxon": find_duplicate_keys(counts, ["sample_url", *TAXON_KEY]),
        "catalogue_taxon": find_duplicate_keys(catalogue, TAXON_KEY),
    }
    return union_with_label("check_name", checks).select(
        "check_name", "sample_url", *SIGHTING_KEY, "n_rows", "versions"
    )


def shared_coordinates(metadata: DataFrame) -> DataFrame:
    """Return coordinates shared by multiple samples in the same campaign."""
    return (
        distinct_samples(filter_valid_coordinates(metadata), "campaignid", *POSITION)
        .groupBy("campaignid", *POSITION)
        .agg(count("*").alias("samples"), F.min("sample_url").alias("first_sample_url"))
        .filter(col("samples") > 1)
    )


def find_orphans(metadata: DataFrame, facts: DataFrame) -> DataFrame:
    """Return count or length rows whose sample URL is missing from the metadata."""
    return without_match(facts, metadata, ["sample_url"])


def unmatched_samples(metadata: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return uploaded sample names missing from the metadata. A known URL suggests a typo."""
    uploaded_names = uploads.groupBy("sample_url", *SAMPLE_NAME_KEY).agg(
        count("*").alias("n_rows")
    )
    unmatched = without_match(uploaded_names, metadata, SAMPLE_NAME_KEY)
    return (
        mark_match(unmatched, metadata, ["sample_url"], "url_known")
        .groupBy(*SAMPLE_NAME_KEY)
        .agg(F.sum("n_rows").alias("n_rows"), bool_or("url_known").alias("url_known"))
    )


def unmatched_taxa(
    metadata: DataFrame, counts: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return counted taxa missing from the catalogue, with their sample counts per campaign."""
    unmatched = without_match(counts, catalogue, TAXON_KEY).select(
        *metadata_join_keys(counts), *TAXON_KEY
    )
    return (
        enrich_facts(unmatched.distinct(), metadata, ["campaignid"])
        .groupBy("campaignid", *TAXON_KEY)
        .agg(count_distinct("sample_url").alias("samples"))
    )


def flag_conflicts(
    metadata: DataFrame, counts: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Return samples that are flagged successful but have no data, or have data but are not."""

    def source_status(source: str) -> Column:
        return struct(
            lit(source).alias("source"),
            col(f"successful_{source}").alias("flag"),
            coalesce(f"{source}_rows", lit(0)).alias("n_rows"),
        )

    samples = distinct_samples(
        metadata, "campaignid", "successful_count", "successful_length"
    )
    has_data = col("n_rows") > 0
    return (
        samples.join(rows_per_sample(counts, lengths), "sample_url", "left")
        .select(
            "sample_url",
            "campaignid",
            inline(array(source_status("count"), source_status("length"))),
        )
        .filter(has_data != col("flag").eqNullSafe(SUCCESS))
        .withColumn("conflict", when(has_data, "unexpected_data").otherwise("no_data"))
        .select("sample_url", "source", "campaignid", "flag", "n_rows", "conflict")
    )
