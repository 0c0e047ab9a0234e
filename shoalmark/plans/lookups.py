"""Simple lookup queries on survey data.

Each also demonstrates the null-handling conventions of the larger jobs: NaN is treated as null,
joins are null-safe, set membership is false for null, and a sum is null if any input is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shoalmark.functions.missing import is_one_of, is_present, nan_to_null, strict_sum
from shoalmark.functions.names import scientific_name
from shoalmark.functions.numbers import parse_code, parse_decimal, percentage
from shoalmark.operators import evidence, joins, validation
from shoalmark.operators.catalogue import MM_PER_CM, filter_carnivores
from shoalmark.operators.reconcile import length_totals
from shoalmark.operators.samples import POSITION, attach_sample_keys
from shoalmark.sources.tables import SurveyFolder
from shoalmark.standard import STATUSES
from shoalmark.survey import SAMPLE_NAME_KEY, TAXON_KEY


def sample_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample URL, campaign ID and sample name of each metadata row."""
    return SurveyFolder(spark, data_dir).metadata.select("sample_url", *SAMPLE_NAME_KEY)


def sample_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each metadata row's coordinates as numbers, returning null for unparseable values."""
    metadata = SurveyFolder(spark, data_dir).metadata
    return metadata.select(
        "sample_url", *(parse_decimal(name).alias(name) for name in POSITION)
    )


def depths_and_observers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metadata row's depth and observers, replacing placeholders with null."""
    cleaned = validation.clean_metadata(SurveyFolder(spark, data_dir).metadata)
    return cleaned.select("sample_url", "depth_m", "observer_count", "observer_length")


def statuses_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct protection statuses."""
    return SurveyFolder(spark, data_dir).metadata.select("status").distinct()


def standard_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata rows with a status allowed by the survey standard."""
    rows = SurveyFolder(spark, data_dir).metadata.select(
        "sample_url", "campaignid", "status"
    )
    return rows.filter(is_one_of("status", STATUSES))


def nonstandard_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata rows with an invalid or null status."""
    rows = SurveyFolder(spark, data_dir).metadata.select(
        "sample_url", "campaignid", "status"
    )
    return rows.filter(~is_one_of("status", STATUSES))


def unattributed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata rows that report a successful count or measurement without an observer."""
    violations = validation.rule_violations()
    metadata = SurveyFolder(spark, data_dir).metadata
    unattributed = metadata.filter(
        violations["count_observer"] | violations["length_observer"]
    )
    return unattributed.select(
        "sample_url", "campaignid", "observer_count", "observer_length"
    )


def pass_fail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metadata rows per campaign, pivoted by validation outcome."""
    outcomes = ["failed", "passed"]
    validated = validation.validate_metadata(SurveyFolder(spark, data_dir).metadata)
    pivoted = validated.groupBy("campaignid").pivot("metadata_score", outcomes).count()
    return pivoted.fillna(0, outcomes)


def counted_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct taxa in the counts table."""
    return SurveyFolder(spark, data_dir).counts.select(*TAXON_KEY).distinct()


def named_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count with its scientific name."""
    counts = SurveyFolder(spark, data_dir).counts
    return counts.select("sample_url", scientific_name().alias("scientific"), "count")


def count_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each count's catalogue code and value to strings for use as map labels."""
    labels = (
        col(name).cast("string").alias(f"{name}_label")
        for name in ("caab_code", "count")
    )
    return SurveyFolder(spark, data_dir).counts.select("sample_url", *labels)


def counts_without_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count rows with null counts filled with 0."""
    return SurveyFolder(spark, data_dir).counts.fillna({"count": 0})


def schools(spark: SparkSession, data_dir: str, *, more_than: int = 20) -> DataFrame:
    """Return count rows whose fish count exceeds ``more_than``."""
    return SurveyFolder(spark, data_dir).counts.filter(col("count") > more_than)


def counts_with_sample_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all count rows, adding the campaign ID and sample name where metadata exists."""
    folder = SurveyFolder(spark, data_dir)
    return attach_sample_keys(folder.counts, folder.metadata)


def carnivore_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count rows for large-bodied carnivores."""
    folder = SurveyFolder(spark, data_dir)
    return filter_carnivores(folder.counts, folder.catalogue)


def uncatalogued_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count rows whose taxon is not in the catalogue."""
    folder = SurveyFolder(spark, data_dir)
    return joins.without_match(folder.counts, folder.catalogue, TAXON_KEY)


def counts_matching_no_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count rows whose value matches no length total for any sample and taxon."""
    folder = SurveyFolder(spark, data_dir)
    totals = length_totals(folder.metadata, folder.lengths)
    total_values = totals.select(col("stereo_maxn").alias("count"))
    return joins.without_match(folder.counts, total_values, ["count"])


def taxon_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxon's row count, maximum count and total count (null if any count is null)."""
    per_taxon = SurveyFolder(spark, data_dir).counts.groupBy(*TAXON_KEY)
    return per_taxon.agg(
        count("*").alias("n_rows"),
        F.max("count").alias("greatest_count"),
        strict_sum("count").alias("total_count"),
    )


def count_rows_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of count rows per sample."""
    counts = SurveyFolder(spark, data_dir).counts
    return counts.groupBy("sample_url").agg(count("*").alias("n_rows"))


def fish_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's total count, or null if any of its counts is null."""
    counts = SurveyFolder(spark, data_dir).counts
    return counts.groupBy("sample_url").agg(strict_sum("count").alias("total_count"))


def taxa_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct taxa per campaign, including partially identified taxa."""
    folder = SurveyFolder(spark, data_dir)
    taxa = evidence.counted_taxa(folder.metadata, folder.counts)
    return taxa.groupBy("campaignid").agg(count("*").alias("taxa"))


def rows_per_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxon's number of count and length rows, or null where a table lacks the taxon."""
    folder = SurveyFolder(spark, data_dir)
    count_stats = folder.counts.groupBy(*TAXON_KEY).agg(count("*").alias("count_rows"))
    length_stats = folder.lengths.groupBy(*TAXON_KEY).agg(
        count("*").alias("length_rows")
    )
    return joins.join_on(count_stats, length_stats, TAXON_KEY, "full")


def _read_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    lengths = SurveyFolder(spark, data_dir).lengths
    return lengths.withColumn("length_mm", nan_to_null("length_mm"))


def lengths_without_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length rows without ``scientific_name``, which may contradict genus and species."""
    return _read_lengths(spark, data_dir).drop("scientific_name")


def lengths_in_centimetres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the length in centimetres (the catalogue's unit) and recompute ``scientific_name``."""
    derived_cols = {
        "scientific_name": scientific_name(),
        "length_cm": col("length_mm") / MM_PER_CM,
    }
    return _read_lengths(spark, data_dir).withColumns(derived_cols)


def unmeasured_fish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3D points: fish that were located but not measured."""
    lengths = SurveyFolder(spark, data_dir).lengths
    return lengths.filter(~is_present("length_mm")).select(
        "sample_url", *TAXON_KEY, "number"
    )


def length_row_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each length row as 'measurement', 'impossible' (non-positive) or '3d_point'."""
    length = col("length_mm")
    kind = (
        when(length > 0, "measurement")
        .when(length <= 0, "impossible")
        .otherwise("3d_point")
    )
    return _read_lengths(spark, data_dir).select(
        "sample_url", *TAXON_KEY, length, kind.alias("kind")
    )


def measured_share_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each sample's length rows that have a measurement."""
    measured_pct = percentage(count("length_mm"), count("*"))
    return (
        _read_lengths(spark, data_dir)
        .groupBy("sample_url")
        .agg(measured_pct.alias("measured_pct"))
    )


def lengths_with_maximum_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join length rows to catalogue maximum sizes on taxon and code, keeping every match."""
    max_sizes = SurveyFolder(spark, data_dir).catalogue.select(
        *TAXON_KEY,
        parse_code("caab_code").alias("caab_code"),
        nan_to_null("length_max_cm").alias("length_max_cm"),
    )
    return joins.natural_join(
        lengths_without_display_names(spark, data_dir), max_sizes, "left"
    )


def growth_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxon's maximum size minus the measured length for each fish, in millimetres."""
    remaining_mm = col("length_max_cm") * MM_PER_CM - col("length_mm")
    lengths = lengths_with_maximum_sizes(spark, data_dir)
    return lengths.select(
        "sample_url", *TAXON_KEY, "length_mm", remaining_mm.alias("growth_left_mm")
    )


def counts_with_catalogue_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count row's recorded code and the minimum catalogue code for its taxon."""
    folder = SurveyFolder(spark, data_dir)
    min_code = F.min(parse_code("caab_code")).alias("catalogue_code")
    counts = folder.counts.select("sample_url", *TAXON_KEY, "caab_code")
    return joins.join_on(
        counts, folder.catalogue.groupBy(*TAXON_KEY).agg(min_code), TAXON_KEY, "left"
    )
