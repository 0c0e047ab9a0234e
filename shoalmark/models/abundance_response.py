"""Per-taxon Poisson regression of MaxN on depth, temperature and reef cover, including absences.

Counts are reduced to sufficient statistics per taxon, so zeros are never materialised (see
``poisson``). Each Newton step needs moments over all samples for every taxon, which Spark computes
in tiles of one block of taxa by one stripe of samples. The solver is warm-started on coarsely
binned samples, after which it needs about three passes over the full data.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from shoalmark.cluster.scratch import checkpoint
from shoalmark.cluster.tiles import hash_bucket, every
from shoalmark.functions.missing import is_finite, is_finite_positive
from shoalmark.functions.numbers import clamp
from shoalmark.models import poisson
from shoalmark.models.arrays import from_matrix, replace_columns, to_matrix
from shoalmark.operators.abundance import sightings, with_covariates
from shoalmark.operators.joins import union_tables
from shoalmark.operators.numbering import with_ids
from shoalmark.operators.samples import counted_samples
from shoalmark.survey import TAXON_KEY

_PREDICTORS = ("depth", "sst", "reef")

_TAXA_PER_BLOCK = 2_000
_SAMPLES_PER_STRIPE = 500_000
_MAX_STEPS = 200

# Bins are half a standard deviation wide and clamped at eight deviations: at most 33 ** 3 rows.
_CELLS_PER_STDDEV = 2
_MAX_CELL_INDEX = 16


def _map_predictors(func: Callable[[Column], Column]) -> Column:
    return array(*(func(col("x")[i]) for i in range(len(_PREDICTORS))))


def _standardise_samples(
    metadata: DataFrame, covariates: DataFrame
) -> tuple[DataFrame, int]:
    """Return the valid samples with standardised predictors in array ``x``, and the sample count."""
    predictors = [log("depth_m"), col("sst_c"), col("reef_cover")]
    is_valid = (
        is_finite_positive("depth_m") & is_finite("sst_c") & is_finite("reef_cover")
    )
    valid_samples = with_covariates(
        counted_samples(metadata, "depth_m"), covariates
    ).filter(is_valid)
    samples = checkpoint(valid_samples.drop("slope_deg"))
    stats = (
        struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in predictors
    )
    sample_count, *stats = samples.agg(count("*"), *stats).first()
    scaled = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(predictors, stats)
    ]
    return samples.select("sample_url", array(*scaled).alias("x")), sample_count


def _bin_samples(samples: DataFrame) -> DataFrame:
    """Bin the samples on a grid over the predictors, returning each cell's centroid and count."""
    cell = _map_predictors(
        lambda x: clamp(floor(x * _CELLS_PER_STDDEV), _MAX_CELL_INDEX)
    )
    centroid = _map_predictors(avg)
    return samples.groupBy(cell).agg(centroid.alias("x"), count("*").alias("samples"))


def _initialise_models(
    samples: DataFrame, counts: DataFrame, min_occupied: int
) -> DataFrame:
    common_taxa = (
        sightings(samples, counts)
        .groupBy(*TAXON_KEY)
        .agg(
            count("*").alias("occupied"),
            F.sum("maxn").cast("double").alias("fish"),
            _map_predictors(lambda x: F.sum(x * col("maxn"))).alias("target"),
        )
        .filter(col("occupied") >= min_occupied)
    )
    zeros = array_repeat(lit(0.0), len(_PREDICTORS))
    return with_ids(common_taxa.sortWithinPartitions(*TAXON_KEY), "id").withColumns(
        {
            "slopes": zeros,
            "step": zeros,
            "objective": lit(-math.inf),
            "intercept": lit(0.0),
            "converged": lit(False),
        }
    )


def _fit_binned_samples(start: pa.Table, cells: pa.Table) -> pa.Table:
    """Fit the models' slopes on the binned samples, as a warm start for the full data."""
    if start.num_rows == 0:
        return start
    points = to_matrix(cells["x"])
    weights = cells["samples"].to_numpy()
    active_models, converged_batches = start, []
    while active_models.num_rows > 0 and len(converged_batches) < _MAX_STEPS:
        moments = poisson.moments(points, weights, to_matrix(active_models["slopes"]))
        models = poisson.newton_step(active_models, moments)
        converged = models["converged"].to_numpy()
        converged_batches.append(models.filter(converged))
        active_models = models.filter(~converged)
    fitted = pa.concat_tables([*converged_batches, active_models]).sort_by("id")
    return replace_columns(start.sort_by("id"), slopes=fitted["slopes"])


def _tile_moments(models: pa.Table, samples: pa.Table) -> pa.Table:
    if models.num_rows == 0 or samples.num_rows == 0:
        models = models.slice(0, 0)
        moments = np.empty((0, 1))
    else:
        points = to_matrix(samples["x"])
        moments = poisson.moments(
            points, np.ones(len(points)), to_matrix(models["slopes"])
        )
    return pa.table({"id": models["id"], "moments": from_matrix(moments)})


def _step_from_tiles(models: pa.Table, parts: pa.Table) -> pa.Table:
    moments = to_matrix(parts.sort_by("id")["moments"])
    moments_by_model = moments.reshape(models.num_rows, -1, moments.shape[1])
    return poisson.newton_step(
        models.sort_by("id"), poisson.merge_moments(moments_by_model)
    )


def _exact_step(
    models: DataFrame, samples: DataFrame, num_blocks: int, num_stripes: int
) -> DataFrame:
    """Run one Newton step for every model, using all samples."""
    num_tiles = num_blocks * num_stripes
    tile = (col("block") * num_stripes + col("stripe")).alias("tile")
    slopes = models.withColumn("stripe", every(num_stripes)).select(
        tile, "id", "slopes"
    )
    striped_samples = samples.withColumn(
        "stripe", hash_bucket(num_stripes, "sample_url")
    )
    points = striped_samples.withColumn("block", every(num_blocks)).select(tile, "x")
    partial_moments = (
        slopes.repartitionById(num_tiles, "tile")
        .groupBy("tile")
        .cogroup(points.repartitionById(num_tiles, "tile").groupBy("tile"))
        .applyInArrow(_tile_moments, "id long, moments array<double>")
    )
    bucket = hash_bucket(num_tiles, "id").alias("lot")
    cogrouped = models.groupBy(bucket).cogroup(partial_moments.groupBy(bucket))
    return cogrouped.applyInArrow(_step_from_tiles, models.schema)


def fit_abundance_responses(
    metadata: DataFrame,
    counts: DataFrame,
    covariates: DataFrame,
    min_occupied: int = 20,
    taxa_per_block: int = _TAXA_PER_BLOCK,
) -> DataFrame:
    """Fit a Poisson regression for each taxon observed in at least ``min_occupied`` samples.

    Returns the expected MaxN under mean conditions and three rate ratios: the factors by which
    abundance changes per standard deviation of log depth, sea temperature and reef cover. Slopes
    have a unit ridge penalty, so a solution always exists.
    """
    samples, sample_count = _standardise_samples(metadata, covariates)
    models = checkpoint(_initialise_models(samples, counts, min_occupied))
    num_blocks = max(1, math.ceil(models.count() / taxa_per_block))
    parallelism = samples.sparkSession.sparkContext.defaultParallelism
    num_stripes = math.ceil(
        max(parallelism / num_blocks, sample_count / _SAMPLES_PER_STRIPE)
    )

    models = models.withColumn("block", hash_bucket(num_blocks, "id"))
    cells = _bin_samples(samples).select(
        "x", "samples", every(num_blocks).alias("block")
    )
    cogrouped = models.groupBy("block").cogroup(cells.groupBy("block"))
    active_models = checkpoint(
        cogrouped.applyInArrow(_fit_binned_samples, models.schema)
    )

    converged_batches = []
    while not converged_batches or not active_models.isEmpty():
        if len(converged_batches) == _MAX_STEPS:
            raise RuntimeError(
                f"Some abundance models did not converge in {_MAX_STEPS} steps."
            )
        models = checkpoint(
            _exact_step(active_models, samples, num_blocks, num_stripes)
        )
        converged_batches.append(models.filter("converged"))
        active_models = models.filter(~col("converged"))

    slopes = col("slopes")
    return union_tables(*converged_batches).select(
        *TAXON_KEY,
        "occupied",
        exp("intercept").alias("baseline_maxn"),
        *(exp(slopes[i]).alias(f"{name}_ratio") for i, name in enumerate(_PREDICTORS)),
    )
