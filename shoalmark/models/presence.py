"""Predict species presence from depth and habitat, holding out recent years for evaluation."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    when,
)

from shoalmark.cluster.scratch import checkpoint
from shoalmark.functions.dates import leading_year
from shoalmark.functions.missing import is_finite
from shoalmark.functions.numbers import clamp
from shoalmark.operators.abundance import COVARIATES, species_abundance, with_covariates
from shoalmark.operators.samples import counted_samples

FEATURES = ("depth_m", *COVARIATES)

# The fit diverges under perfect separation; clamping keeps probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 30.0


def _fitted_probability(training: DataFrame) -> Column:
    """Fit a logistic regression for ``present`` and return the predicted probability expression."""
    features = array_to_vector(array(*FEATURES)).alias("features")
    labelled = training.select(features, col("present").cast("double").alias("label"))
    model = GeneralizedLinearRegression(family="binomial").fit(labelled)
    terms = (
        col(name) * float(slope) for name, slope in zip(FEATURES, model.coefficients)
    )
    log_odds = sum(terms, lit(model.intercept))
    return 1 / (1 + exp(-clamp(log_odds, _MAX_LOG_ODDS)))


def predict_presence(
    metadata: DataFrame,
    counts: DataFrame,
    covariates: DataFrame,
    genus: str,
    species: str,
    hold_out_from: int = 2022,
) -> DataFrame:
    """Return ``present``, ``held_out`` and ``probability`` per counted sample with all features.

    Samples from the year ``hold_out_from`` onwards are excluded from training. The probability is
    null unless the training set contains both presences and absences.
    """
    held_out = coalesce(leading_year("date_time") >= hold_out_from, lit(False))
    samples = counted_samples(
        metadata.withColumn("held_out", held_out), "depth_m", "held_out"
    )
    has_valid_features = reduce(operator.and_, map(is_finite, FEATURES)) & (
        col("depth_m") > 0
    )
    valid_samples = with_covariates(samples, covariates).filter(has_valid_features)
    dataset = species_abundance(valid_samples, counts, genus, species)
    dataset = checkpoint(dataset.withColumn("present", col("maxn") > 0))
    training = dataset.filter(~col("held_out"))
    (has_both_classes,) = training.agg(
        bool_or("present") & ~bool_and("present")
    ).first()
    probability = (
        _fitted_probability(training) if has_both_classes else lit(None).cast("double")
    )
    return dataset.select(
        "sample_url", "present", "held_out", probability.alias("probability")
    )


def log_loss(predictions: DataFrame) -> DataFrame:
    """Compute the mean log loss of ``predict_presence`` for the held-out and training sets."""
    probability = col("probability")
    likelihood = when(col("present"), probability).otherwise(1 - probability)
    return predictions.groupBy("held_out").agg(
        count("*").alias("samples"), avg(-log(likelihood)).alias("log_loss")
    )
