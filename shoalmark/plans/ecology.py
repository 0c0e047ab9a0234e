"""Jobs that compute abundance and community metrics, treating absences as zeros."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoalmark.operators import abundance, community
from shoalmark.operators.cooccurrence import name_cooccurrence
from shoalmark.operators.thermal import temperature_index
from shoalmark.plans.defaults import GENUS, SPECIES
from shoalmark.sources.tables import SurveyFolder


def species_model_table(
    spark: SparkSession, data_dir: str, *, genus: str = GENUS, species: str = SPECIES
) -> DataFrame:
    """Build one species' analysis table: every counted sample with its MaxN and covariates."""
    folder = SurveyFolder(spark, data_dir)
    return abundance.build_model_table(
        folder.metadata, folder.counts, folder.covariates, genus, species
    )


def abundance_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxon's mean abundance by protection status."""
    folder = SurveyFolder(spark, data_dir)
    return abundance.by_status(folder.metadata, folder.counts)


def abundance_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    genus: str = GENUS,
    species: str = SPECIES,
    cells_per_degree: int = 4,
) -> DataFrame:
    """Aggregate one species' abundance by grid cell, for maps with too many points to plot."""
    folder = SurveyFolder(spark, data_dir)
    return abundance.aggregate_by_grid_cell(
        folder.metadata, folder.counts, genus, species, cells_per_degree
    )


def yearly_abundance(
    spark: SparkSession, data_dir: str, *, genus: str = GENUS, species: str = SPECIES
) -> DataFrame:
    """Compare one species' mean abundance at each location across consecutive survey years."""
    folder = SurveyFolder(spark, data_dir)
    return abundance.by_year(folder.metadata, folder.counts, genus, species)


def top_taxa_per_campaign(
    spark: SparkSession, data_dir: str, *, taxa: int = 10
) -> DataFrame:
    """Rank the most abundant taxa in each campaign."""
    folder = SurveyFolder(spark, data_dir)
    return abundance.top_taxa(folder.metadata, folder.counts, taxa)


def taxon_depth_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each taxon's observed depth distribution, with exact percentiles."""
    folder = SurveyFolder(spark, data_dir)
    return abundance.depth_ranges(folder.metadata, folder.counts)


def sample_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total abundance, taxon richness and Shannon diversity for each counted sample."""
    folder = SurveyFolder(spark, data_dir)
    return community.sample_diversity(folder.metadata, folder.counts)


def taxon_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of species occurs in the same sample."""
    folder = SurveyFolder(spark, data_dir)
    return name_cooccurrence(folder.metadata, folder.counts)


def protection_dissimilarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Bray-Curtis dissimilarity between no-take and fished samples per location."""
    folder = SurveyFolder(spark, data_dir)
    return community.protection_dissimilarity(folder.metadata, folder.counts)


def species_accumulation(
    spark: SparkSession,
    data_dir: str,
    *,
    efforts: Sequence[int] = community.STANDARD_EFFORTS,
) -> DataFrame:
    """Compute each campaign's expected number of taxa at the sample sizes in ``efforts``."""
    folder = SurveyFolder(spark, data_dir)
    return community.species_accumulation(folder.metadata, folder.counts, efforts)


def approx_taxon_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct samples containing each species, genus and family."""
    return community.approximate_occupancy(SurveyFolder(spark, data_dir).counts)


def community_temperature_index(
    spark: SparkSession, data_dir: str, *, min_samples: int = 10
) -> DataFrame:
    """Track whether each location's community shifts towards warm-water taxa over the years."""
    folder = SurveyFolder(spark, data_dir)
    return temperature_index(
        folder.metadata, folder.counts, folder.covariates, min_samples
    )
