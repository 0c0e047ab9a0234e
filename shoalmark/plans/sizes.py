"""Jobs that compute fish size statistics per taxon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalmark.models.length_trimming import trim_length_outliers
from shoalmark.models.size_classes import fit_size_classes
from shoalmark.operators import biomass, catalogue
from shoalmark.operators.histograms import DEFAULT_BINS, histograms_by_taxon
from shoalmark.operators.quantiles import length_quantiles
from shoalmark.session import tune_session_for_input
from shoalmark.sources.tables import SurveyFolder


def length_histograms_by_taxon(
    spark: SparkSession, data_dir: str, *, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute an equal-width length histogram per taxon, counting rows and individual fish."""
    return histograms_by_taxon(SurveyFolder(spark, data_dir).lengths, bins)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each taxon's length percentiles over all measured fish."""
    return length_quantiles(SurveyFolder(spark, data_dir).lengths)


def carnivore_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length and percentage mature of large carnivores per campaign and status."""
    folder = SurveyFolder(spark, data_dir)
    return catalogue.carnivore_maturity(
        folder.metadata, folder.lengths, folder.catalogue
    )


def sample_biomass(
    spark: SparkSession, data_dir: str, *, factor: float = 0.01, exponent: float = 3.0
) -> DataFrame:
    """Estimate each counted sample's fish biomass, imputing sizes for unmeasured fish."""
    folder = SurveyFolder(tune_session_for_input(spark, data_dir), data_dir)
    return biomass.sample_biomass(*folder.survey, folder.catalogue, factor, exponent)


def length_outlier_trimming(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Derive each taxon's plausible length range by iteratively removing outliers."""
    return trim_length_outliers(SurveyFolder(spark, data_dir).lengths, deviations)


def length_size_classes(
    spark: SparkSession, data_dir: str, *, min_rows: int = 100
) -> DataFrame:
    """Fit a small and a large size class for each taxon with enough length measurements."""
    return fit_size_classes(SurveyFolder(spark, data_dir).lengths, min_rows)
