"""Jobs for exploring selected species: records, maps, length distributions and absences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoalmark.functions.missing import nan_to_null
from shoalmark.operators import species
from shoalmark.operators.histograms import DEFAULT_BINS
from shoalmark.operators.zero_fill import zero_fill
from shoalmark.plans.defaults import GENUS, NAMES
from shoalmark.sources.schemas import DEPLOYMENT_COLUMNS
from shoalmark.sources.tables import SurveyFolder
from shoalmark.survey import TAXON_KEY


def species_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every scientific name with its record counts, to help choose species of interest."""
    folder = SurveyFolder(spark, data_dir)
    return species.checklist(folder.counts, folder.lengths)


def species_count_records(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = NAMES
) -> DataFrame:
    """Return the count records for the given species, joined to their sample metadata."""
    folder = SurveyFolder(spark, data_dir)
    return (
        species.species_records(folder.metadata, folder.counts, names)
        .withColumn("depth_m", nan_to_null("depth_m"))
        .select("sample_url", "scientific", "family", "count", *DEPLOYMENT_COLUMNS)
    )


def species_length_records(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = NAMES
) -> DataFrame:
    """Return the length records for the given species, joined to their sample metadata."""
    folder = SurveyFolder(spark, data_dir)
    return (
        species.species_records(folder.metadata, folder.lengths, names)
        .withColumns({name: nan_to_null(name) for name in ("length_mm", "depth_m")})
        .select(
            "sample_url",
            "scientific",
            "family",
            "length_mm",
            "number",
            *DEPLOYMENT_COLUMNS,
        )
    )


def species_abundance_map(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = NAMES
) -> DataFrame:
    """Return a map marker for each count record of the given species, sized by abundance.

    Use ``species_count_records`` to get the same rows with full metadata.
    """
    folder = SurveyFolder(spark, data_dir)
    return species.abundance_points(folder.metadata, folder.counts, names)


def species_length_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = NAMES,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute a length histogram with equal-width bins for the given species."""
    folder = SurveyFolder(spark, data_dir)
    return species.species_histogram(folder.metadata, folder.lengths, names, bins)


def zero_filled_counts(
    spark: SparkSession, data_dir: str, *, genera: Sequence[str] = (GENUS,)
) -> DataFrame:
    """Return counts for all taxa in the given genera, adding a zero row for each absence."""
    folder = SurveyFolder(spark, data_dir)
    filtered_counts = folder.counts.filter(col("genus").isin(*genera))
    return zero_fill(
        folder.metadata,
        filtered_counts.select("sample_url", *TAXON_KEY, "count"),
        "count",
    )


def zero_filled_lengths(
    spark: SparkSession, data_dir: str, *, genera: Sequence[str] = (GENUS,)
) -> DataFrame:
    """Return lengths for all taxa in the given genera, adding a zero row for each absence."""
    folder = SurveyFolder(spark, data_dir)
    filtered_lengths = folder.lengths.filter(col("genus").isin(*genera)).select(
        "sample_url", *TAXON_KEY, nan_to_null("length_mm").alias("length_mm"), "number"
    )
    return zero_fill(folder.metadata, filtered_lengths, "number")
