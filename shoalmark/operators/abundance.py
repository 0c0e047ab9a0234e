"""Fish abundance metrics by protection status, location, year, campaign and depth.

Abundance is MaxN, the maximum count of a taxon in a single video frame. Means include samples in
which a taxon was absent, but those zeros are handled arithmetically and never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lag,
    lit,
    map_from_entries,
    row_number,
    sqrt,
    struct,
    substring,
    try_divide,
    try_element_at,
    var_pop,
)

from shoalmark.cluster.scratch import checkpoint
from shoalmark.functions.dates import leading_year
from shoalmark.functions.missing import is_finite_positive, nan_to_null
from shoalmark.functions.names import is_species
from shoalmark.functions.numbers import percentage
from shoalmark.operators.joins import join_on
from shoalmark.operators.quantiles import exact_quantiles
from shoalmark.operators.samples import (
    POSITION,
    counted_samples,
    distinct_samples,
    filter_valid_coordinates,
)
from shoalmark.operators.species import FISH_PER_RADIUS_UNIT
from shoalmark.operators.validation import clean_metadata
from shoalmark.standard import STATUSES
from shoalmark.survey import TAXON_KEY

COVARIATES = ("sst_c", "reef_cover", "slope_deg")


def maxn(counts: DataFrame, by: Sequence[str] = TAXON_KEY) -> DataFrame:
    """Return the maximum positive count per sample and taxon. Duplicate rows have no effect."""
    positive_counts = counts.filter(col("count") > 0)
    return positive_counts.groupBy("sample_url", *by).agg(F.max("count").alias("maxn"))


def sightings(
    samples: DataFrame, counts: DataFrame, by: Sequence[str] = TAXON_KEY
) -> DataFrame:
    """Inner join ``maxn`` to the given deduplicated samples."""
    return join_on(maxn(counts, by), samples, ["sample_url"], "inner")


def species_abundance(
    samples: DataFrame, counts: DataFrame, genus: str, species: str
) -> DataFrame:
    """Add one species' ``maxn`` to the given deduplicated samples, using 0 where it is absent."""
    species_maxn = maxn(counts.filter(is_species(genus, species)), by=())
    return samples.join(species_maxn, "sample_url", "left").fillna({"maxn": 0})


def with_covariates(samples: DataFrame, covariates: DataFrame) -> DataFrame:
    """Add each sample's covariates, with nulls for those that are missing."""
    cleaned = covariates.withColumns({name: nan_to_null(name) for name in COVARIATES})
    return samples.join(distinct_samples(cleaned, *COVARIATES), "sample_url", "left")


def build_model_table(
    metadata: DataFrame,
    counts: DataFrame,
    covariates: DataFrame,
    genus: str,
    species: str,
) -> DataFrame:
    """Return one row per counted sample, with coordinates, depth, covariates and species MaxN."""
    columns = ("campaignid", "status", *POSITION, "depth_m")
    samples = with_covariates(
        counted_samples(clean_metadata(metadata), *columns), covariates
    )
    return species_abundance(samples, counts, genus, species)


def by_status(metadata: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each taxon's mean MaxN and standard error for every sampled protection status."""
    samples = counted_samples(metadata.filter(col("status").isin(*STATUSES)), "status")
    sample_counts = samples.groupBy("status").agg(count("*").alias("samples"))
    presence_stats = struct(
        count("*").alias("occupied"),
        avg("maxn").alias("mean"),
        var_pop("maxn").alias("var"),
    )
    per_taxon = (
        sightings(samples, counts)
        .groupBy(*TAXON_KEY, "status")
        .agg(presence_stats.alias("seen"))
        .groupBy(*TAXON_KEY)
        .agg(
            map_from_entries(collect_list(struct("status", "seen"))).alias("by_status")
        )
    )
    total = col("samples")
    occupied = col("occupied")
    mean = col("mean")
    squared_deviations = occupied * (
        col("var") + mean * mean * (total - occupied) / total
    )
    return (
        per_taxon.withColumn("status", explode(lit(list(STATUSES))))
        .withColumn("seen", try_element_at("by_status", "status"))
        .select("status", *TAXON_KEY, "seen.*")
        .fillna(0, ["occupied", "mean", "var"])
        .join(sample_counts, "status")
        .select(
            "status",
            *TAXON_KEY,
            "samples",
            "occupied",
            (mean * occupied / total).alias("mean_maxn"),
            sqrt(try_divide(squared_deviations, total - 1) / total).alias("se_maxn"),
        )
    )


def aggregate_by_grid_cell(
    metadata: DataFrame,
    counts: DataFrame,
    genus: str,
    species: str,
    cells_per_degree: int = 4,
) -> DataFrame:
    """Aggregate one species' abundance by grid cell, for maps with too many samples to plot."""
    samples = counted_samples(filter_valid_coordinates(metadata), *POSITION)
    cell_y, cell_x = (
        floor(col(name) * cells_per_degree).cast("int") for name in POSITION
    )
    return (
        species_abundance(samples, counts, genus, species)
        .groupBy(cell_y.alias("cell_y"), cell_x.alias("cell_x"))
        .agg(
            count("*").alias("samples"),
            count_if(col("maxn") > 0).alias("occupied"),
            avg("maxn").alias("mean_maxn"),
            F.max("maxn").alias("max_maxn"),
            (avg("maxn") / FISH_PER_RADIUS_UNIT).alias("radius"),
        )
    )


def by_year(
    metadata: DataFrame, counts: DataFrame, genus: str, species: str
) -> DataFrame:
    """Compare a species' mean MaxN per location and local year with the previous survey year."""
    with_year = metadata.withColumn("survey_year", leading_year("date_time")).filter(
        col("location").isNotNull()
        & col("survey_year").isNotNull()
        & (substring("date_time", 5, 1) == "-")
    )
    year_window = Window.partitionBy("location").orderBy("survey_year")
    return (
        species_abundance(
            counted_samples(with_year, "location", "survey_year"),
            counts,
            genus,
            species,
        )
        .groupBy("location", "survey_year")
        .agg(count("*").alias("samples"), avg("maxn").alias("mean_maxn"))
        .withColumn("previous_year", lag("survey_year").over(year_window))
        .withColumn(
            "change_ratio", try_divide("mean_maxn", lag("mean_maxn").over(year_window))
        )
    )


def top_taxa(metadata: DataFrame, counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each campaign's ``top_n`` most abundant taxa and their share of its total MaxN."""
    per_taxon = checkpoint(
        sightings(counted_samples(metadata, "campaignid"), counts)
        .groupBy("campaignid", *TAXON_KEY)
        .agg(F.sum("maxn").alias("individuals"), count("*").alias("occupied"))
    )
    totals = per_taxon.groupBy("campaignid").agg(
        F.sum("individuals").alias("all_individuals")
    )
    rank_window = Window.partitionBy("campaignid").orderBy(
        desc("individuals"), *map(asc_nulls_last, TAXON_KEY)
    )
    # Spark also applies the row_number limit before the shuffle, avoiding shuffling whole campaigns.
    top_ranked = per_taxon.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= top_n)
    return join_on(top_ranked, totals, ["campaignid"], "inner").select(
        "campaignid",
        "position",
        *TAXON_KEY,
        "individuals",
        "occupied",
        percentage("individuals", "all_individuals").alias("share_pct"),
    )


def depth_ranges(metadata: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute exact percentiles and the MaxN-weighted mean of each taxon's observed depths."""
    samples = counted_samples(metadata.filter(is_finite_positive("depth_m")), "depth_m")
    observations = checkpoint(sightings(samples, counts).drop("sample_url"))
    quantiles = {
        "min_depth_m": 0.0,
        "p05_depth_m": 0.05,
        "median_depth_m": 0.5,
        "p95_depth_m": 0.95,
        "max_depth_m": 1.0,
    }
    means = observations.groupBy(*TAXON_KEY).agg(
        count("*").alias("occupied"),
        (F.sum(col("depth_m") * col("maxn")) / F.sum("maxn")).alias("mean_depth_m"),
    )
    ranges = join_on(
        means,
        exact_quantiles(observations, TAXON_KEY, "depth_m", quantiles),
        TAXON_KEY,
        "inner",
    )
    return ranges.select(*TAXON_KEY, "occupied", *quantiles, "mean_depth_m")
