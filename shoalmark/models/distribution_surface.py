"""Estimate a smoothed abundance map for one species, with uncertainty intervals.

Abundance is modelled as log(1 + MaxN) to limit the influence of occasional very large schools. It
is the sum of a habitat trend, linear in depth and the covariates, and a local residual. Each grid
cell averages nearby residuals with a Gaussian kernel and shrinks that average according to the
amount of nearby data (empirical Bayes). Far from the samples, the estimate therefore falls back
to the habitat trend and its interval widens.

The interval assumes the true residuals are correlated over one bandwidth. It accounts for sampling
noise, smoothing error in the residuals and habitat, and the error of the fitted trend.

Cells have roughly equal area, so rows closer to a pole contain fewer of them. Samples are
pre-aggregated by cell, and only the aggregates are exploded to neighbouring cells, so a densely
sampled site costs no more than a single sample.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    ceil,
    coalesce,
    col,
    cos,
    count,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    radians,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shoalmark.cluster.scratch import checkpoint
from shoalmark.cluster.tiles import get_shuffle_partitions
from shoalmark.functions.geo import EARTH_RADIUS_M, cartesian_m, great_circle_m
from shoalmark.functions.missing import is_finite, sum_or_zero
from shoalmark.functions.numbers import positive_part
from shoalmark.operators.abundance import COVARIATES, species_abundance, with_covariates
from shoalmark.operators.samples import (
    POSITION,
    counted_samples,
    filter_valid_coordinates,
)

_CELL_KEY = ("cell_y", "cell_x")
_HABITAT = ("log_depth", *COVARIATES)
_KERNEL_CUTOFF = 3.0
_Z_95 = 1.959964


def _fit_habitat_trend(samples: DataFrame) -> Column:
    """Fit ``response`` on the habitat predictors by least squares, mean-imputing missing values."""
    intercept, *means = samples.agg(*map(avg, ("response", *_HABITAT))).first()
    if intercept is None:
        return lit(0.0)
    centred = [
        coalesce(col(name) - mean, lit(0.0)) for name, mean in zip(_HABITAT, means)
    ]
    moment_exprs = (
        array(*(avg(a * b) for b in (*centred, col("response")))) for a in centred
    )
    moments = np.array(samples.agg(*moment_exprs).first())
    regularised_cov = moments[:, :-1] + 1e-9 * np.eye(len(_HABITAT))
    slopes = np.linalg.solve(regularised_cov, moments[:, -1]).tolist()
    return sum((value * slope for value, slope in zip(centred, slopes)), lit(intercept))


class _Variances(NamedTuple):
    """Variances of the residuals ``between`` and ``within`` cells, the ``trend`` and its ``fit``."""

    between: float
    within: float
    trend: float
    fit: float


def _estimate_variances(cells: DataFrame) -> _Variances:
    size = col("samples")
    residual = col("departure")
    within, mean_square, mean_size, trend_variance, num_cells = cells.agg(
        try_divide(F.sum(size * col("scatter")), F.sum(size - 1)),
        avg(size * residual * residual),
        avg(size),
        var_pop("trend"),
        count("*"),
    ).first()
    mean_square = mean_square or 0.0
    mean_size = mean_size or 1.0
    within = max(mean_square / 2 if within is None else within, 1e-9)
    between = max((mean_square - within) / mean_size, within / 100)
    leverage = min(1.0, (1 + len(_HABITAT)) / max(num_cells, 1))
    return _Variances(
        between,
        within,
        trend_variance or 0.0,
        leverage * (between + within / mean_size),
    )


def _row_latitude(row: Column, cells_per_degree: int) -> Column:
    return (row + 0.5) / cells_per_degree


def _cells_in_row(row: Column, cells_per_degree: int) -> Column:
    return ceil(
        360 * cells_per_degree * cos(radians(_row_latitude(row, cells_per_degree)))
    )


def _column_at(longitude: Column, row: Column, cells_per_degree: int) -> Column:
    """Return the grid column index of a longitude, counting eastwards from -180."""
    num_cells = _cells_in_row(row, cells_per_degree)
    return floor((longitude + 180) / 360 * num_cells) % num_cells


def grid_cell_key(cells_per_degree: int) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` join key that maps numeric coordinates to a grid cell."""
    row = least(
        floor(col("latitude_dd") * cells_per_degree), lit(90 * cells_per_degree - 1)
    )
    return [
        row.alias("cell_y"),
        _column_at(col("longitude_dd"), row, cells_per_degree).alias("cell_x"),
    ]


def _prepare_samples(
    metadata: DataFrame,
    counts: DataFrame,
    covariates: DataFrame,
    genus: str,
    species: str,
) -> DataFrame:
    """Return the position, habitat predictors and ``response`` of each counted sample."""
    samples = counted_samples(filter_valid_coordinates(metadata), *POSITION, "depth_m")
    return (
        species_abundance(with_covariates(samples, covariates), counts, genus, species)
        .withColumn("log_depth", log("depth_m"))
        .select(
            *POSITION,
            *(when(is_finite(name), col(name)).alias(name) for name in _HABITAT),
            log1p("maxn").alias("response"),
        )
    )


def _aggregate_by_cell(samples: DataFrame, cells_per_degree: int) -> DataFrame:
    """Compute each cell's sample count, residual variance, and mean position, trend and residual."""
    residual = col("response") - col("trend")
    return (
        samples.withColumn("trend", _fit_habitat_trend(samples))
        .groupBy(*grid_cell_key(cells_per_degree))
        .agg(
            count("*").alias("samples"),
            *(avg(name).alias(name) for name in (*POSITION, "trend")),
            avg(residual).alias("departure"),
            var_pop(residual).alias("scatter"),
        )
    )


def _cell_centre(cells_per_degree: int) -> list[Column]:
    row = col("cell_y")
    longitude = (col("cell_x") + 0.5) * 360 / _cells_in_row(row, cells_per_degree) - 180
    return [
        _row_latitude(row, cells_per_degree).alias("latitude_dd"),
        longitude.alias("longitude_dd"),
    ]


def _explode_to_neighbours(
    cells: DataFrame, cells_per_degree: int, bandwidth_m: float
) -> DataFrame:
    """Explode each cell to one row per grid cell within the cutoff, with its ``kernel`` weight."""
    angular_radius = min(_KERNEL_CUTOFF * bandwidth_m / EARTH_RADIUS_M, math.pi / 2)
    row_radius = math.ceil(math.degrees(angular_radius) * cells_per_degree)
    row, source_row = col("row"), col("cell_y")
    neighbour_rows = sequence(
        greatest(source_row - row_radius, lit(-90 * cells_per_degree)),
        least(source_row + row_radius, lit(90 * cells_per_degree - 1)),
    )
    # If the radius includes a pole, it spans all longitudes.
    sine = math.sin(angular_radius) / cos(radians("latitude_dd"))
    longitude_fraction = when(sine < 1, asin(sine) / (2 * math.pi)).otherwise(0.5)
    num_cols = _cells_in_row(row, cells_per_degree)
    col_radius = ceil(longitude_fraction * num_cols)
    col_offsets = sequence(-col_radius, least(col_radius, num_cols - col_radius - 1))
    column = pmod(
        _column_at(col("longitude_dd"), row, cells_per_degree) + col("step"), num_cols
    )

    is_own_cell = (row == source_row) & (column == col("cell_x"))
    distance = (
        great_circle_m(*map(col, POSITION), *_cell_centre(cells_per_degree))
        / bandwidth_m
    )
    return (
        cells.repartition(get_shuffle_partitions(cells), *_CELL_KEY)
        .withColumn("row", explode(neighbour_rows))
        .withColumn("step", explode(col_offsets))
        .withColumns({"cell_y": row, "cell_x": column, "is_own_cell": is_own_cell})
        .filter((distance <= _KERNEL_CUTOFF) | col("is_own_cell"))
        .withColumn("kernel", exp(-(least(distance, lit(_KERNEL_CUTOFF)) ** 2) / 2))
    )


def _estimate_aggregates(
    variances: _Variances, bandwidth_m: float
) -> dict[str, Column]:
    """Build the aggregates that compute a grid cell's estimate and interval from its neighbours."""
    weight = col("samples") * col("kernel")
    support = F.sum(weight)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / support

    shrinkage_weight = support / (support + variances.within / variances.between)
    estimate = weighted_mean(col("trend")) + shrinkage_weight * weighted_mean(
        col("departure")
    )

    # Mean correlation of the samples with the grid cell and, from their spatial spread, each other.
    cell_corr = weighted_mean(col("kernel"))
    centroid_sq_norm = sum(
        weighted_mean(axis) ** 2 for axis in cartesian_m(*POSITION).values()
    )
    pairwise_corr = 1 / (
        1 + positive_part(EARTH_RADIUS_M**2 - centroid_sq_norm) / bandwidth_m**2
    )

    def unexplained_fraction(coef: Column) -> Column:
        return positive_part(1 - 2 * coef * cell_corr + coef**2 * pairwise_corr)

    margin = _Z_95 * sqrt(
        variances.within * shrinkage_weight**2 * cell_corr / support
        + variances.between * unexplained_fraction(shrinkage_weight)
        + variances.trend * unexplained_fraction(lit(1.0))
        + variances.fit * (1 - shrinkage_weight) ** 2
    )
    log_estimates = {
        "typical_maxn": estimate,
        "typical_low": estimate - margin,
        "typical_high": estimate + margin,
    }
    return {"support": support} | {
        name: positive_part(expm1(value)) for name, value in log_estimates.items()
    }


def distribution_surface(
    metadata: DataFrame,
    counts: DataFrame,
    covariates: DataFrame,
    genus: str,
    species: str,
    cells_per_degree: int = 10,
    bandwidth_m: float = 15_000.0,
) -> DataFrame:
    """Estimate ``typical_maxn`` for every grid cell within three bandwidths of a counted sample.

    ``typical_low`` and ``typical_high`` bound the 95% interval, ``samples`` is the sample count of
    the cell itself, and ``support`` is the kernel-weighted count of nearby samples.
    """
    if cells_per_degree < 1 or bandwidth_m <= 0:
        raise ValueError("cells_per_degree and bandwidth_m must be positive.")
    samples = checkpoint(_prepare_samples(metadata, counts, covariates, genus, species))
    cells = checkpoint(_aggregate_by_cell(samples, cells_per_degree))
    estimates = _estimate_aggregates(_estimate_variances(cells), bandwidth_m)
    cell_key = [col(name).cast("int").alias(name) for name in _CELL_KEY]
    return (
        _explode_to_neighbours(cells, cells_per_degree, bandwidth_m)
        .groupBy(*cell_key, *_cell_centre(cells_per_degree))
        .agg(
            sum_or_zero(when(col("is_own_cell"), col("samples"))).alias("samples"),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
    )
