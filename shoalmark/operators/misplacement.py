"""Detect samples that are spatial outliers within their location and suggest coordinate repairs.

Neighbour counts are checked without a self-join of each location's samples. Samples are aggregated
into grid cells, each with a bounding box. A box entirely inside or outside the search radius is
resolved immediately. Boxes that cross the boundary are subdivided, down to individual positions,
only if they could change the result.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    struct,
    when,
)

from shoalmark.cluster.scratch import stage, stage_all
from shoalmark.functions.geo import (
    EARTH_RADIUS_M,
    cartesian_m,
    great_circle_m,
    is_latitude,
    is_longitude,
)
from shoalmark.functions.missing import is_finite, sum_or_zero
from shoalmark.functions.numbers import parse_decimal
from shoalmark.operators.joins import join_on, mark_match, with_match

# Coordinate repairs in priority order, mapped to their latitude and longitude SQL expressions.
REPAIRS = {
    "swap": ("longitude_dd", "latitude_dd"),
    "negate_latitude": ("-latitude_dd", "longitude_dd"),
    "negate_longitude": ("latitude_dd", "-longitude_dd"),
}

_QUESTION = ("location", "latitude", "longitude", "needed")
_PARTS_PER_SIDE = 8
_FINEST_CELL_M = 1.0

# Boxes within this tolerance of the search boundary are resolved using exact point distances.
_ROUNDING_M = 1e-3


def _cell_hash_sql(cell_m: float, offsets: tuple[float, ...] = (0, 0, 0)) -> str:
    indices = (
        f"floor({axis} / {cell_m}D + {offset})" for axis, offset in zip("xyz", offsets)
    )
    return f"xxhash64({', '.join(indices)})"


def _weigh(
    questions: DataFrame, points: DataFrame, reach_m: float, chord_m: float
) -> DataFrame:
    """Count samples in sub-cells inside each query's radius and collect unresolved sub-cells."""
    bounds = [
        f"{agg}({axis}) AS {agg}_{axis}" for agg in ("min", "max") for axis in "xyz"
    ]
    sub_cells = points.groupBy("location", "cell", "part").agg(
        F.sum("samples").alias("samples"),
        (count("*") == 1).alias("is_point"),
        *(F.min(name).alias(f"its_{name}") for name in ("latitude", "longitude")),
        *map(expr, bounds),
    )

    def euclidean_norm(template: str) -> Column:
        return expr(
            f"sqrt({' + '.join(f'pow({template.format(axis)}, 2)' for axis in 'xyz')})"
        )

    coords = map(col, ("latitude", "longitude", "its_latitude", "its_longitude"))
    is_within = (
        when(col("is_point"), great_circle_m(*coords) <= reach_m)
        .when(
            euclidean_norm("greatest(max_{0} - {0}, {0} - min_{0})")
            < chord_m - _ROUNDING_M,
            True,
        )
        .when(
            euclidean_norm("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
            > chord_m + _ROUNDING_M,
            False,
        )
    )
    is_unresolved = col("is_within").isNull()
    samples = col("samples")
    return (
        join_on(questions, sub_cells, ["location", "cell"], "inner")
        .withColumn("is_within", is_within)
        .groupBy(*_QUESTION, *"xyz")
        .agg(
            (F.min("lacking") - sum_or_zero(when(col("is_within"), samples))).alias(
                "lacking"
            ),
            sum_or_zero(when(is_unresolved, samples)).alias("doubtful"),
            collect_list(when(is_unresolved, col("part"))).alias("cells"),
        )
        .filter(col("lacking") <= col("doubtful"))
    )


def _filter_occupied_cells(questions: DataFrame, points: DataFrame) -> DataFrame:
    """Prune each query's empty ``cells`` and drop queries whose cells contain too few samples.

    Nearby queries share the same cells, so each set of cells is looked up only once.
    """
    keys = ["location", "corner"]
    keyed_queries = questions.withColumn("corner", col("cells")[0])
    corner_cells = (
        keyed_queries.select(*keys, "cells")
        .distinct()
        .withColumn("cell", explode("cells"))
    )
    cell_counts = points.groupBy("location", "cell").agg(
        F.sum("samples").alias("samples")
    )
    occupied = (
        join_on(corner_cells.drop("cells"), cell_counts, ["location", "cell"], "inner")
        .groupBy(*keys)
        .agg(collect_list("cell").alias("cells"), F.sum("samples").alias("around"))
    )
    return (
        join_on(
            keyed_queries.select(*_QUESTION, "lacking", "corner"),
            occupied,
            keys,
            "inner",
        )
        .filter(col("lacking") <= col("around"))
        .drop("corner", "around")
    )


def filter_by_neighbour_count(
    questions: DataFrame, points: DataFrame, reach_m: float
) -> DataFrame:
    """Return query points with at least ``needed`` samples within ``reach_m``.

    ``needed`` must be at least 1. Both tables have ``location``, ``latitude`` and ``longitude``.
    ``points`` has one row per position with its count of ``samples``. Only points with the same
    location as the query are counted.
    """
    chord_m = 2 * EARTH_RADIUS_M * math.sin(min(reach_m / EARTH_RADIUS_M, math.pi) / 2)
    # Cells are wider than the search diameter, so the eight around a corner cover the search area.
    cell_m = 2 * chord_m + _FINEST_CELL_M
    nearby_cells_sql = ", ".join(
        _cell_hash_sql(cell_m, offsets) for offsets in product((-0.5, 0.5), repeat=3)
    )
    xyz_cols = cartesian_m("latitude", "longitude")
    initial_state = {
        "cells": expr(f"array({nearby_cells_sql})"),
        "lacking": col("needed"),
    }
    pending = (
        questions.select(*_QUESTION)
        .distinct()
        .withColumns(xyz_cols)
        .withColumns(initial_state)
    )
    points = points.withColumns(xyz_cols).withColumn(
        "cell", expr(_cell_hash_sql(cell_m))
    )
    pending = _filter_occupied_cells(pending, points).withColumns(xyz_cols)
    results = []
    while True:
        cell_m /= _PARTS_PER_SIDE
        sub_cell_sql = (
            _cell_hash_sql(cell_m)
            if cell_m > _FINEST_CELL_M
            else "xxhash64(latitude, longitude)"
        )
        points = points.withColumn("part", expr(f"xxhash64(cell, {sub_cell_sql})"))
        query_cells = pending.withColumn("cell", explode("cells")).drop("cells")
        evaluated = stage(_weigh(query_cells, points, reach_m, chord_m))
        results.append(evaluated.filter(col("lacking") <= 0).select(*_QUESTION))
        pending = evaluated.filter(col("lacking") > 0)
        if pending.isEmpty():
            return reduce(DataFrame.union, results)
        unresolved_cells = pending.select("location", explode("cells").alias("part"))
        points = stage(with_match(points, unresolved_cells, unresolved_cells.columns))
        points = points.withColumn("cell", col("part"))


def _candidate_positions(samples: DataFrame, reach_m: float) -> DataFrame:
    """Return each sample's original and repaired positions with the neighbour count ``needed``."""
    candidate_exprs = (
        f"struct({repair} AS repair, {latitude} AS latitude, {longitude} AS longitude)"
        for repair, (latitude, longitude) in [
            ("string(NULL)", ("latitude_dd", "longitude_dd")),
            *((repr(name), position) for name, position in REPAIRS.items()),
        ]
    )
    coords = map(col, ("latitude", "longitude", "latitude_dd", "longitude_dd"))
    includes_self = col("is_valid") & (great_circle_m(*coords) <= reach_m)
    return (
        samples.selectExpr(
            "*", f"posexplode(array({', '.join(candidate_exprs)})) AS (turn, trial)"
        )
        .select(*samples.columns, "turn", "trial.*")
        .withColumn("needed", ceil(col("peers") / 2) + includes_self.cast("int"))
        .withColumn("is_on_earth", is_latitude("latitude") & is_longitude("longitude"))
    )


def _flag_plausible_positions(
    candidates: DataFrame, points: DataFrame, reach_m: float
) -> DataFrame:
    dense_positions = filter_by_neighbour_count(
        candidates.filter("is_on_earth"), points, reach_m
    )
    is_plausible = col("is_on_earth") & (col("is_surrounded") | (col("needed") == 0))
    return mark_match(
        candidates, dense_positions, _QUESTION, "is_surrounded"
    ).withColumn("fits", is_plausible)


def misplaced_samples(
    metadata: DataFrame, reach_m: float = 50_000.0, min_peers: int = 5
) -> DataFrame:
    """Return samples with implausible positions, each with its first plausible ``repair``, if any.

    A sample's peers are the other samples in its location with valid coordinates. A position is
    plausible if it is valid and at least half of the peers are within ``reach_m``. Samples with
    no location, unparseable coordinates or fewer than ``min_peers`` peers are skipped.
    """
    if reach_m < 0:
        raise ValueError("The reach must not be negative.")
    coord_cols = ("latitude_dd", "longitude_dd")
    sample_cols = ("sample_url", "campaignid", "location", *coord_cols)
    samples = stage(
        metadata.select(*sample_cols)
        .withColumns({name: parse_decimal(name) for name in coord_cols})
        .filter(
            col("location").isNotNull()
            & is_finite(coord_cols[0])
            & is_finite(coord_cols[1])
        )
        .distinct()
        .withColumn(
            "is_valid", is_latitude(coord_cols[0]) & is_longitude(coord_cols[1])
        )
    )
    valid_counts = samples.groupBy("location").agg(
        count_if("is_valid").alias("valid_samples")
    )
    eligible = (
        join_on(samples, valid_counts, ["location"], "inner")
        .withColumn("peers", col("valid_samples") - col("is_valid").cast("int"))
        .filter(col("peers") >= min_peers)
    )
    points = samples.filter("is_valid").groupBy("location", *coord_cols).count()
    originals = _candidate_positions(eligible, reach_m).filter(col("turn") == 0)
    originals, points = stage_all(originals, points.toDF(*_QUESTION[:3], "samples"))
    # Nearly all original positions are plausible, so evaluate repairs only for the outliers.
    misplaced = (
        _flag_plausible_positions(originals, points, reach_m)
        .filter(~col("fits"))
        .select(*eligible.columns)
    )
    repairs = stage(_candidate_positions(misplaced, reach_m).filter(col("turn") > 0))
    repaired_cols = (
        col(name).alias(f"repaired_{name}_dd") for name in ("latitude", "longitude")
    )
    return (
        _flag_plausible_positions(repairs, points, reach_m)
        .groupBy(*sample_cols)
        .agg(
            F.min(when(col("fits"), struct("turn", "repair", *repaired_cols))).alias(
                "first"
            )
        )
        .select(*sample_cols, "first.*")
        .drop("turn")
    )
