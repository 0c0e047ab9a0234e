"""Reconciliation reports underlying the count-versus-length scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalmark.operators import reconcile
from shoalmark.session import tune_session_for_input
from shoalmark.sources.tables import SurveyFolder


def length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the fish in the length data per sample and taxon, with and without 3D points."""
    folder = SurveyFolder(tune_session_for_input(spark, data_dir), data_dir)
    return reconcile.length_totals(folder.metadata, folder.lengths).drop(
        "has_measurements"
    )


def count_length_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each count to its length totals and success flags, and compute the difference."""
    return reconcile.reconcile_counts(
        *SurveyFolder(tune_session_for_input(spark, data_dir), data_dir).survey
    )


def campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and fish totals per campaign, flagging those with no uploaded lengths."""
    return reconcile.campaign_totals(*SurveyFolder(spark, data_dir).survey)


def campaigns_without_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each campaign by whether all its samples are marked as having no uploaded lengths."""
    return reconcile.campaigns_without_lengths(SurveyFolder(spark, data_dir).metadata)


def one_sided_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count-only and length-only taxa in fully successful samples; the scores ignore them."""
    return reconcile.one_sided_records(*SurveyFolder(spark, data_dir).survey)


def observer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise agreement between length totals and counts for each length observer."""
    return reconcile.observer_agreement(*SurveyFolder(spark, data_dir).survey)
