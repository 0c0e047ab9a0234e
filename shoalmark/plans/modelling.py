"""Jobs that fit statistical models to survey data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shoalmark.models import presence, suspects
from shoalmark.models.abundance_response import fit_abundance_responses
from shoalmark.models.assemblages import cluster_assemblages
from shoalmark.models.distribution_surface import distribution_surface
from shoalmark.models.ordination import ordinate_assemblages
from shoalmark.models.permanova import protection_permanova
from shoalmark.models.protection_effect import protection_effect
from shoalmark.plans.defaults import GENUS, SPECIES
from shoalmark.sources.tables import SurveyFolder, save_table

_log = logging.getLogger(__name__)


def protection_effect_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    min_occupied: int = 20,
    replicates: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each common taxon's abundance gain in no-take areas, with a 95% bootstrap interval."""
    folder = SurveyFolder(spark, data_dir)
    return protection_effect(
        folder.metadata, folder.counts, min_occupied, replicates, seed
    )


def species_presence_model(
    spark: SparkSession,
    data_dir: str,
    *,
    genus: str = GENUS,
    species: str = SPECIES,
    hold_out_from: int = 2022,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a species presence model on depth and covariates, holding out the latest years.

    The log loss on the held-out samples is logged and saved as ``presence_log_loss``.
    """
    folder = SurveyFolder(spark, data_dir)
    output_dir = folder.output_folder(output_dir)
    predictions = presence.predict_presence(
        folder.metadata, folder.counts, folder.covariates, genus, species, hold_out_from
    )
    losses = save_table(presence.log_loss(predictions), output_dir, "presence_log_loss")
    test_metrics = losses.filter("held_out").first()
    if test_metrics is not None:
        _log.info(
            "Log loss on %d held-out samples: %s",
            test_metrics.samples,
            test_metrics.log_loss,
        )
    return predictions


def taxon_abundance_models(
    spark: SparkSession, data_dir: str, *, min_occupied: int = 20
) -> DataFrame:
    """Model each common taxon's abundance as a function of depth, temperature and reef cover."""
    folder = SurveyFolder(spark, data_dir)
    return fit_abundance_responses(
        folder.metadata, folder.counts, folder.covariates, min_occupied
    )


def assemblage_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster samples into fish community types by species composition."""
    folder = SurveyFolder(spark, data_dir)
    return cluster_assemblages(folder.metadata, folder.counts, clusters, seed=seed)


def assemblage_ordination(
    spark: SparkSession, data_dir: str, *, axes: int = 2
) -> DataFrame:
    """Project samples onto the main ordination axes of species composition, for plotting."""
    folder = SurveyFolder(spark, data_dir)
    return ordinate_assemblages(folder.metadata, folder.counts, axes)


def assemblage_permanova(
    spark: SparkSession, data_dir: str, *, permutations: int = 1999, seed: int = 0
) -> DataFrame:
    """Run a PERMANOVA per location to test the effect of protection on community composition."""
    folder = SurveyFolder(spark, data_dir)
    return protection_permanova(folder.metadata, folder.counts, permutations, seed)


def species_distribution_surface(
    spark: SparkSession,
    data_dir: str,
    *,
    genus: str = GENUS,
    species: str = SPECIES,
    cells_per_degree: int = 10,
    bandwidth_m: float = 15_000.0,
) -> DataFrame:
    """Predict a species' smoothed abundance surface, with uncertainty, around sampled locations."""
    folder = SurveyFolder(spark, data_dir)
    tables = (folder.metadata, folder.counts, folder.covariates)
    return distribution_surface(*tables, genus, species, cells_per_degree, bandwidth_m)


def suspect_identifications(
    spark: SparkSession, data_dir: str, *, min_suspicion: float = 3.0
) -> DataFrame:
    """Rank likely misidentified sightings within each campaign for expert review."""
    folder = SurveyFolder(spark, data_dir)
    scored = suspects.score_sightings(
        *folder.survey, folder.covariates, folder.catalogue
    )
    return suspects.rank_suspects(scored, min_suspicion)


def suspect_review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate suspicion scores against expert reviews to support threshold selection."""
    folder = SurveyFolder(spark, data_dir)
    scored = suspects.score_sightings(
        *folder.survey, folder.covariates, folder.catalogue
    )
    return suspects.evaluate_thresholds(scored, folder.reviews)
