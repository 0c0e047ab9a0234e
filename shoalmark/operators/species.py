"""Species-level queries: checklists, records, abundance map markers and length histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shoalmark.functions.missing import is_finite
from shoalmark.functions.names import has_scientific_name, scientific_name
from shoalmark.functions.numbers import parse_decimal
from shoalmark.operators.histograms import length_histogram
from shoalmark.operators.reconcile import compare_counts_and_lengths
from shoalmark.operators.samples import POSITION, attach_metadata, enrich_facts

# Abundance is divided by this value to get a map marker's radius.
FISH_PER_RADIUS_UNIT = 10


def checklist(counts: DataFrame, lengths: DataFrame) -> DataFrame:
    """List every scientific name in either table with its totals of rows, counted fish and samples."""
    counts, lengths = (
        facts.withColumn("scientific", scientific_name()) for facts in (counts, lengths)
    )
    return (
        compare_counts_and_lengths(counts, lengths, ["scientific", "sample_url"])
        .groupBy("scientific")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("count_rows", "length_rows", "total_count")
            ),
            count("*").alias("samples"),
        )
    )


def species_records(
    metadata: DataFrame, facts: DataFrame, species_names: Sequence[str]
) -> DataFrame:
    """Return the count or length rows for the given scientific names, with all their metadata."""
    species_facts = facts.filter(has_scientific_name(species_names)).withColumn(
        "scientific", scientific_name()
    )
    return attach_metadata(species_facts, metadata)


def abundance_points(
    metadata: DataFrame, counts: DataFrame, species_names: Sequence[str]
) -> DataFrame:
    """Return a map marker per count row of the given species, sized by count, labelled by sample."""
    species_counts = counts.filter(has_scientific_name(species_names))
    return attach_metadata(species_counts, metadata, [*POSITION, "sample"]).select(
        "sample_url",
        *(parse_decimal(name).alias(name) for name in POSITION),
        (col("count") / FISH_PER_RADIUS_UNIT).alias("radius"),
        col("sample").alias("label"),
    )


def species_histogram(
    metadata: DataFrame, lengths: DataFrame, species_names: Sequence[str], num_bins: int
) -> DataFrame:
    """Count the measured rows of ``species_records`` in equal-width bins, with each bin's edges."""
    species_lengths = lengths.filter(
        has_scientific_name(species_names) & is_finite("length_mm")
    )
    weighted_df = enrich_facts(species_lengths, metadata, [])
    min_length = col("shortest_mm")
    bin_width = col("width_mm")
    bin_index = col("bin")
    return length_histogram(weighted_df, [], num_bins, n_rows=col("copies")).select(
        "bin",
        (min_length + (bin_index - 0.5) * bin_width).alias("lower_mm"),
        (min_length + (bin_index + 0.5) * bin_width).alias("upper_mm"),
        "n_rows",
    )
