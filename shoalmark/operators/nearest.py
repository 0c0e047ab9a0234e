"""Exact nearest-neighbour search on the sphere that stays efficient in densely sampled areas.

Points are indexed in a grid of cubic cells. A query scans every point in a sparse cell, but in a
dense cell it scans only the sub-cells, each summarised by a bounding box and a representative
point. It descends into a sub-cell only if the box could contain a better match than the current
best. A query therefore compares at most 64 rows per cell, however many points the cell contains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from shoalmark.cluster.scratch import checkpoint
from shoalmark.cluster.tiles import get_shuffle_partitions
from shoalmark.functions.geo import cartesian_m, chord_to_arc_m, great_circle_m
from shoalmark.operators.joins import (
    join_on,
    mark_match,
    union_tables,
    with_match,
    without_match,
)
from shoalmark.operators.samples import POSITION

AXES = "xyz"

# Floating-point tolerance, so that a distance bound never prunes a true match.
TOLERANCE_M = 1e-6

_SPLITS_PER_AXIS = 4
_MAX_LEAF_POINTS = _SPLITS_PER_AXIS**3
_MIN_CELL_M = 1e-5


def with_cartesian(df: DataFrame) -> DataFrame:
    """Add Cartesian ``x``, ``y`` and ``z`` columns to rows with numeric coordinates."""
    return df.withColumns(cartesian_m(*POSITION))


def cell_of(cell_m: float, prefix: str = "") -> Column:
    """Return the grid cell containing the point in columns ``<prefix>x`` to ``<prefix>z``."""
    return struct(*(floor(col(prefix + axis) / cell_m).alias(axis) for axis in AXES))


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the bounding box columns ``low_x`` to ``high_z``."""
    lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in AXES]
    return lower_bounds + [F.max(axis).alias(f"high_{axis}") for axis in AXES]


def explode_nearby_cells(
    df: DataFrame,
    radius_m: float,
    cell_m: float,
    low_prefix: str = "",
    high_prefix: str = "",
) -> DataFrame:
    """Emit each row once per ``cell`` in range of its point, or its box if prefixes are given."""
    for axis in AXES:
        first = floor((col(low_prefix + axis) - (radius_m + TOLERANCE_M)) / cell_m)
        last = floor((col(high_prefix + axis) + (radius_m + TOLERANCE_M)) / cell_m)
        df = df.withColumn(f"cell_{axis}", explode(sequence(first, last)))
    cell = struct(*(col(f"cell_{axis}").alias(axis) for axis in AXES))
    return df.withColumn("cell", cell).drop(*(f"cell_{axis}" for axis in AXES))


def min_box_distance_m(box_a: tuple[str, str], box_b: tuple[str, str]) -> Column:
    """Return a lower bound on the distance between two boxes, given as column prefix pairs."""
    (low_a, high_a), (low_b, high_b) = box_a, box_b
    gaps = [
        greatest(
            col(low_a + axis) - col(high_b + axis),
            col(low_b + axis) - col(high_a + axis),
            lit(0.0),
        )
        for axis in AXES
    ]
    return chord_to_arc_m(sqrt(sum(gap * gap for gap in gaps))) - TOLERANCE_M


def _build_cell_index(points: DataFrame, cell_m: float) -> DataFrame:
    """Index sparse cells by point and dense cells by sub-cell.

    Each sub-cell is represented by its point with the smallest label.
    """
    dense_cells = points.groupBy("cell").count().filter(col("count") > _MAX_LEAF_POINTS)
    is_split = col("is_crowded") & lit(cell_m > _MIN_CELL_M)
    sub_cell = when(is_split, cell_of(cell_m / _SPLITS_PER_AXIS)).alias("sub_cell")
    return (
        mark_match(points, dense_cells, ["cell"], "is_crowded")
        .groupBy("cell", sub_cell, when(~is_split, col("label")).alias("single"))
        .agg(
            F.min(struct("label", *POSITION)).alias("lead"),
            count("*").alias("places"),
            *bounding_box(),
        )
    )


def _search_cells(
    queries: DataFrame,
    cell_index: DataFrame,
    within_m: float,
    measure: Callable[[Column], Column],
) -> DataFrame:
    """Return each query's current ``best`` match and the sub-cells that could improve on it."""
    representative_coords = [col("lead")[name] for name in POSITION]
    distances = {
        "distance": measure(
            great_circle_m(*map(col, POSITION), *representative_coords)
        ),
        "at_best": measure(min_box_distance_m(("", ""), ("low_", "high_"))),
    }
    candidate_match = when(
        col("distance") <= within_m, struct("distance", "lead.label")
    )
    lower_bound = struct(col("at_best").alias("distance"), "lead.label").alias("bound")
    in_range = col("at_best") <= within_m
    best = col("best")
    candidate_cell = when(
        in_range & (col("places") > 1), struct(lower_bound, "sub_cell")
    )
    cells_to_visit = F.filter(
        "hopes", lambda entry: best.isNull() | (entry["bound"] < best)
    )
    # Query rows are small but compute-heavy, so Spark would give the join too few tasks.
    repartitioned = queries.repartition(get_shuffle_partitions(queries), "search")
    return (
        join_on(repartitioned, cell_index, ["cell"], "inner")
        .withColumns(distances)
        .filter(in_range | best.isNotNull())
        .groupBy("search", *POSITION, *AXES)
        .agg(
            F.min(least(candidate_match, best)).alias("best"),
            collect_list(candidate_cell).alias("hopes"),
        )
        .withColumn("hopes", cells_to_visit["sub_cell"])
    )


def nearest_in_cells(
    queries: DataFrame,
    points: DataFrame,
    cell_m: float,
    within_m: float,
    measure: Callable[[Column], Column] = lambda metres: metres,
    team: str | None = None,
) -> DataFrame:
    """For each ``search``, return the ``label`` and ``distance`` of the nearest point in its cells.

    ``queries`` has one row per ``search`` key and ``cell`` of size ``cell_m`` to scan. Both tables
    have coordinates and ``x``, ``y`` and ``z``. ``measure`` may coarsen distances, e.g. by
    rounding; ties go to the smallest label. Queries with no match ``within_m`` are omitted.

    ``team`` optionally names a field of ``search`` to group queries by. A group stops early as
    soon as one of its queries finds any point in range, which need not be the nearest.
    """
    results = []
    queries = queries.withColumn("best", lit(None))
    points = points.withColumn("cell", cell_of(cell_m))
    while True:
        state = checkpoint(
            _search_cells(queries, _build_cell_index(points, cell_m), within_m, measure)
        )
        matched = state.filter(col("best").isNotNull())
        if team is None:
            results.append(matched.filter(size("hopes") == 0))
        else:
            results.append(matched)
            group_key = col("search")[team].alias(team)
            matched_groups = matched.select(group_key)
            state = without_match(state.select("*", group_key), matched_groups, [team])
        queries = state.withColumn("cell", explode("hopes")).drop("hopes")
        if queries.isEmpty():
            return union_tables(*results).select(
                "search", "best.label", "best.distance"
            )
        cell_m /= _SPLITS_PER_AXIS
        points = points.withColumn("cell", cell_of(cell_m))
        points = checkpoint(with_match(points, queries, ["cell"]))
