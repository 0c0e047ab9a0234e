"""Estimate fish biomass per sample from counts and a length-weight relationship."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shoalmark.cluster.scratch import stage, stage_all
from shoalmark.functions.missing import is_finite_positive
from shoalmark.operators.catalogue import (
    MM_PER_CM,
    count_exceeded_limits,
    large_bodied_carnivores,
)
from shoalmark.operators.joins import join_on, mark_match, union_tables
from shoalmark.operators.numbering import TAXON_ID, TaxonEncoder
from shoalmark.operators.samples import counted_samples, distinct_samples

_GRAMS_PER_KG = 1000


def _mean_weights(measured: DataFrame, name: str, *group_keys: str) -> DataFrame:
    return measured.groupBy(*group_keys, TAXON_ID).agg(
        (F.sum("grams") / F.sum("fish")).alias(name)
    )


def sample_biomass(
    metadata: DataFrame,
    counts: DataFrame,
    lengths: DataFrame,
    catalogue: DataFrame,
    coefficient: float = 0.01,
    exponent: float = 3.0,
) -> DataFrame:
    """Estimate ``biomass_kg`` and ``carnivore_kg`` (large-bodied carnivores) per counted sample.

    Weight in grams is ``coefficient * length_cm ** exponent``. Each taxon's MaxN is multiplied by
    the mean weight of its valid measurements in the sample, falling back to its campaign mean and
    then its global mean. ``borrowed_fish`` counts fish whose weight was imputed from a fallback.
    ``unsized_fish`` counts fish of taxa with no valid measurements, which contribute no biomass.
    """
    positive_lengths = lengths.filter(
        is_finite_positive("length_mm") & (col("number") > 0)
    )
    grams = col("number") * coefficient * F.pow(col("length_mm") / MM_PER_CM, exponent)
    valid_lengths = count_exceeded_limits(positive_lengths, catalogue).filter(
        col("limits_exceeded") == 0
    )
    positive_counts = counts.filter(col("count") > 0)
    encoder = TaxonEncoder(positive_counts)
    sighting_keys = ("sample_url", TAXON_ID)
    facts = union_tables(
        encoder.numbered(positive_counts).select(*sighting_keys, "count"),
        encoder.numbered(valid_lengths).select(
            *sighting_keys, "number", grams.alias("grams")
        ),
    )
    # Compute MaxN and measurement totals per sample and taxon in a single aggregation.
    aggregated = facts.groupBy(*sighting_keys).agg(
        F.max("count").alias("maxn"),
        F.sum("number").alias("fish"),
        F.sum("grams").alias("grams"),
    )
    campaigns = distinct_samples(metadata, "campaignid").withColumn(
        "is_known", lit(True)
    )
    with_campaign = stage(join_on(aggregated, campaigns, ["sample_url"], "left"))

    maxn = col("maxn")
    is_measured = col("fish").isNotNull()
    measured = with_campaign.filter(is_measured)
    campaign_means = _mean_weights(
        measured.filter("is_known"), "in_campaign", "campaignid"
    )
    observations = union_tables(
        measured.filter(maxn.isNotNull()).withColumn("own", col("grams") / col("fish")),
        join_on(
            with_campaign.filter(~is_measured),
            campaign_means,
            ["campaignid", TAXON_ID],
            "left",
        ),
    )
    carnivores = encoder.numbered(large_bodied_carnivores(catalogue)).select(TAXON_ID)
    global_means, carnivores = stage_all(
        _mean_weights(measured, "anywhere"), carnivores
    )
    observations = join_on(observations, global_means, [TAXON_ID], "left")
    observations = mark_match(observations, carnivores, [TAXON_ID], "is_carnivore")

    has_weight = col("anywhere").isNotNull()
    kilograms = maxn * coalesce("own", "in_campaign", "anywhere") / _GRAMS_PER_KG
    metrics = {
        "biomass_kg": kilograms,
        "carnivore_kg": when(col("is_carnivore"), kilograms),
        "borrowed_fish": when(has_weight & col("own").isNull(), maxn),
        "unsized_fish": when(~has_weight, maxn),
    }
    totals = observations.groupBy("sample_url").agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    samples = counted_samples(metadata, "campaignid", "status")
    zero_filled = {name: coalesce(name, lit(0)) for name in metrics}
    return join_on(samples, totals, ["sample_url"], "left").withColumns(zero_filled)
