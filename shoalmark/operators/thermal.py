"""Community temperature index (CTI): the weighted mean thermal midpoint of a community's taxa."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log1p, substring, when

from shoalmark.cluster.scratch import stage
from shoalmark.functions.dates import leading_year
from shoalmark.functions.missing import is_finite
from shoalmark.operators.abundance import sightings, with_covariates
from shoalmark.operators.joins import join_on, with_match
from shoalmark.operators.quantiles import exact_quantiles
from shoalmark.operators.samples import counted_samples
from shoalmark.survey import TAXON_KEY

_THERMAL_RANGE = {"cool": 0.05, "warm": 0.95}


def thermal_midpoints(sightings_df: DataFrame, min_samples: int) -> DataFrame:
    """Return the thermal range ``midpoint`` of each taxon with enough sightings of known SST."""
    sst_df = sightings_df.filter(col("sst_c").isNotNull())
    eligible_taxa = (
        sst_df.groupBy(*TAXON_KEY).count().filter(col("count") >= min_samples)
    )
    ranges = with_match(
        exact_quantiles(sst_df, TAXON_KEY, "sst_c", _THERMAL_RANGE),
        eligible_taxa,
        TAXON_KEY,
    )
    return ranges.select(
        *TAXON_KEY, ((col("cool") + col("warm")) / 2).alias("midpoint")
    )


def temperature_index(
    metadata: DataFrame, counts: DataFrame, covariates: DataFrame, min_samples: int = 10
) -> DataFrame:
    """Return the mean sample index and mean sea surface temperature per location and year.

    A sample's index is the mean of its taxa's midpoints, weighted by log(1 + MaxN). Samples without
    a location or a year are excluded from the output but still contribute to the midpoints.
    """
    year = when(substring("date_time", 5, 1) == "-", leading_year("date_time"))
    samples_with_year = counted_samples(
        metadata.withColumn("survey_year", year), "location", "survey_year"
    )
    finite_sst = when(is_finite("sst_c"), col("sst_c")).alias("sst_c")
    samples = with_covariates(samples_with_year, covariates).select(
        *samples_with_year.columns, finite_sst
    )
    sightings_df = stage(sightings(samples, counts))

    reportable_df = sightings_df.dropna(subset=["location", "survey_year"])
    weight = log1p("maxn")
    return (
        join_on(
            reportable_df,
            thermal_midpoints(sightings_df, min_samples),
            TAXON_KEY,
            "inner",
        )
        .groupBy(*samples.columns)
        .agg((F.sum(weight * col("midpoint")) / F.sum(weight)).alias("index_c"))
        .groupBy("location", "survey_year")
        .agg(
            count("*").alias("samples"),
            avg("index_c").alias("mean_index_c"),
            avg("sst_c").alias("mean_sst_c"),
        )
    )
