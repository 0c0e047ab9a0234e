"""Fish community composition metrics: diversity, dissimilarity and rarefied richness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    count,
    count_if,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log,
    sequence,
    when,
    xxhash64,
)

from shoalmark.functions.missing import sum_or_zero
from shoalmark.functions.numbers import positive_part
from shoalmark.operators.abundance import maxn, sightings
from shoalmark.operators.joins import join_on, union_tables
from shoalmark.operators.samples import counted_samples
from shoalmark.standard import FISHED, NO_TAKE
from shoalmark.survey import TAXON_KEY

STANDARD_EFFORTS = (1, 2, 5, 10, 20, 50, 100)

# A HyperLogLog sketch of 2 ** 13 registers takes 8 KB and has a standard error of 1.2%.
_SKETCH_BITS = 13


def sample_diversity(metadata: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute abundance, richness and Shannon diversity per counted sample (all 0 if no fish)."""
    abundance, total = col("maxn"), F.sum("maxn")
    # Shannon entropy of the relative abundances, rearranged to avoid precomputing the total.
    entropy = log(total) - F.sum(abundance * log(abundance)) / total
    per_sample = maxn(counts).groupBy("sample_url")
    diversity = per_sample.agg(
        total.alias("individuals"),
        count("*").alias("richness"),
        when(count("*") > 1, positive_part(entropy)).alias("shannon"),
    )
    return (
        counted_samples(metadata, "campaignid", "status")
        .join(diversity, "sample_url", "left")
        .fillna(0, ["individuals", "richness", "shannon"])
    )


def protection_dissimilarity(metadata: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute Bray-Curtis dissimilarity between no-take and fished communities per location."""
    is_comparable = col("location").isNotNull() & col("status").isin(NO_TAKE, FISHED)
    samples = counted_samples(metadata.filter(is_comparable), "location", "status")
    is_no_take = col("status") == NO_TAKE
    sample_counts = (
        samples.groupBy("location")
        .agg(
            count_if(is_no_take).alias("no_take_samples"),
            count_if(~is_no_take).alias("fished_samples"),
        )
        .filter(least("no_take_samples", "fished_samples") > 0)
    )
    per_taxon = (
        sightings(samples, counts)
        .groupBy("location", *TAXON_KEY)
        .agg(
            sum_or_zero(when(is_no_take, col("maxn"))).alias("no_take_fish"),
            sum_or_zero(when(~is_no_take, col("maxn"))).alias("fished_fish"),
        )
    )
    no_take_mean = col("no_take_fish") / col("no_take_samples")
    fished_mean = col("fished_fish") / col("fished_samples")
    return (
        union_tables(
            join_on(per_taxon, sample_counts, ["location"], "inner"), sample_counts
        )
        .groupBy(*sample_counts.columns)
        .agg(
            count_if((no_take_mean > 0) & (fished_mean > 0)).alias("shared_taxa"),
            (
                F.sum(F.abs(no_take_mean - fished_mean))
                / F.sum(no_take_mean + fished_mean)
            ).alias("bray_curtis"),
        )
    )


def species_accumulation(
    metadata: DataFrame, counts: DataFrame, efforts: Sequence[int] = STANDARD_EFFORTS
) -> DataFrame:
    """Compute the exact expected number of taxa per campaign and effort (number of samples).

    The probability that a random subset of samples misses a taxon depends only on how many samples
    the taxon occupies, so taxa are grouped by occupancy and no random sampling is needed.
    """
    if not efforts or min(efforts) < 1:
        raise ValueError("Efforts must be at least one sample.")
    samples = counted_samples(metadata, "campaignid")
    sample_counts = samples.groupBy("campaignid").agg(count("*").alias("samples"))
    occupancy_histogram = (
        sightings(samples, counts)
        .groupBy("campaignid", *TAXON_KEY)
        .agg(count("*").alias("occupied"))
        .groupBy("campaignid", "occupied")
        .agg(count("*").alias("taxa"))
    )
    total = col("samples")
    unoccupied = col("samples") - col("occupied")
    miss_probability = aggregate(
        sequence(lit(0), col("effort") - 1),
        lit(1.0),
        lambda acc, i: acc * positive_part(unoccupied - i) / (total - i),
    )
    return (
        union_tables(
            join_on(occupancy_histogram, sample_counts, ["campaignid"], "inner"),
            sample_counts,
        )
        .withColumn("effort", explode(lit(sorted(set(efforts)))))
        .filter(col("effort") <= total)
        .groupBy("campaignid", "effort", "samples")
        .agg(
            sum_or_zero("taxa").alias("observed_taxa"),
            sum_or_zero(col("taxa") * (1 - miss_probability)).alias("expected_taxa"),
        )
    )


def approximate_occupancy(counts: DataFrame) -> DataFrame:
    """Roll up row counts and approximate distinct samples by species, genus, family and overall.

    One HyperLogLog sketch is built per species; the higher levels merge those sketches.
    """
    per_species = (
        counts.filter(col("count") > 0)
        .groupBy(*TAXON_KEY)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("sample_url"), _SKETCH_BITS).alias("sketch"),
        )
    )
    rollup_level = bit_count(grouping_id())
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        per_species.rollup(*TAXON_KEY)
        .agg(
            get(lit(["species", "genus", "family", "all"]), rollup_level).alias(
                "level"
            ),
            F.sum("n_rows").alias("n_rows"),
            least(estimate, F.sum("n_rows")).alias("samples"),
        )
        .filter(col("n_rows") > 0)
        .select("level", *TAXON_KEY, "n_rows", "samples")
    )
