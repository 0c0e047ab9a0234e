"""Jobs that validate taxon names, codes and sizes against the species catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalmark.operators import catalogue, integrity
from shoalmark.operators.harmonisation import harmonise, repair_summary, taxon_repairs
from shoalmark.operators.joins import union_with_label
from shoalmark.operators.name_matching import suggest_names
from shoalmark.operators.samples import attach_sample_keys
from shoalmark.sources.schemas import COUNTS, LENGTHS
from shoalmark.sources.tables import SurveyFolder, save_tables
from shoalmark.standard import STANDARD, SurveyStandard
from shoalmark.survey import SIGHTING_KEY


def large_bodied_carnivores(
    spark: SparkSession,
    data_dir: str,
    *,
    trophic_level_above: float = STANDARD.carnivore_trophic_level,
    length_above_cm: float = STANDARD.large_body_cm,
) -> DataFrame:
    """Select the large-bodied carnivores, the fish most affected by fishing, from the catalogue."""
    standard = SurveyStandard(
        carnivore_trophic_level=trophic_level_above, large_body_cm=length_above_cm
    )
    return catalogue.large_bodied_carnivores(
        SurveyFolder(spark, data_dir).catalogue, standard
    )


def unmatched_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per campaign, the counted taxa that are not in the catalogue."""
    folder = SurveyFolder(spark, data_dir)
    return integrity.unmatched_taxa(folder.metadata, folder.counts, folder.catalogue)


def taxon_name_suggestions(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest catalogue name for each unmatched taxon, to correct misspellings."""
    folder = SurveyFolder(spark, data_dir)
    return suggest_names(folder.counts, folder.catalogue, max_distance)


def taxon_harmonisation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    catalogue_path: str | None = None,
    max_distance: int = 2,
) -> DataFrame:
    """Correct taxon names in counts and lengths, save both, and return a summary covering all rows.

    The output tables use the input table names. Each row keeps its original taxon and records the
    ``rule`` that matched it to the catalogue; unresolved rows are saved unchanged.
    """
    folder = SurveyFolder(spark, data_dir, catalogue_path)
    output_dir = folder.output_folder(output_dir)
    fact_tables = {COUNTS.name: folder.counts, LENGTHS.name: folder.lengths}
    repairs = taxon_repairs(list(fact_tables.values()), folder.catalogue, max_distance)
    corrected_tables = {
        name: harmonise(df, repairs) for name, df in fact_tables.items()
    }
    counts, lengths = save_tables(corrected_tables, output_dir)
    summaries = {
        "count": repair_summary(counts, "count"),
        "length": repair_summary(lengths, "number"),
    }
    return union_with_label("source", summaries)


def taxon_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find length rows that bypass the size check because their catalogue code is incorrect."""
    folder = SurveyFolder(spark, data_dir)
    return catalogue.code_mismatches(folder.lengths, folder.catalogue)


def oversize_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measurements above their taxon's maximum size, to check against the video."""
    folder = SurveyFolder(spark, data_dir)
    oversize_df = catalogue.oversize_lengths(folder.lengths, folder.catalogue)
    return attach_sample_keys(oversize_df, folder.metadata).select(
        "sample_url", *SIGHTING_KEY, "number", "length_mm", "length_max_mm"
    )


def oversize_by_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often, and in how many campaigns, each taxon exceeds its maximum size."""
    folder = SurveyFolder(spark, data_dir)
    return catalogue.oversize_by_taxon(
        folder.metadata, folder.lengths, folder.catalogue
    )
