"""Spatial operations on samples: matching fished controls and clustering into sites."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, struct

from shoalmark.cluster.scratch import checkpoint, stage
from shoalmark.functions.geo import EARTH_RADIUS_M, great_circle_m
from shoalmark.operators.components import connected_components
from shoalmark.operators.joins import join_on, union_tables
from shoalmark.operators.nearest import (
    bounding_box,
    cell_of,
    min_box_distance_m,
    nearest_in_cells,
    with_cartesian,
    explode_nearby_cells,
)
from shoalmark.operators.numbering import with_ids
from shoalmark.operators.samples import (
    POSITION,
    distinct_samples,
    filter_valid_coordinates,
)
from shoalmark.standard import FISHED, NO_TAKE

_CELLS_PER_DISTRICT = 8


def _geolocated_samples(metadata: DataFrame) -> DataFrame:
    return with_cartesian(
        distinct_samples(filter_valid_coordinates(metadata), *POSITION)
    )


def _distinct_positions(samples: DataFrame) -> DataFrame:
    """Deduplicate positions, labelling each with its smallest sample URL."""
    return with_cartesian(
        samples.groupBy(*POSITION).agg(F.min("sample_url").alias("label"))
    )


def nearest_fished_sample(metadata: DataFrame, within_m: int = 5000) -> DataFrame:
    """Return each no-take sample with the nearest fished sample in range, if any, as its control.

    Distances are rounded to whole metres first, and ties go to the smallest sample URL.
    """
    if within_m < 0:
        raise ValueError("within_m must not be negative.")
    radius_m = within_m + 0.5
    cell_m = 2 * radius_m
    no_take_samples = _geolocated_samples(metadata.filter(col("status") == NO_TAKE))
    controls = nearest_in_cells(
        explode_nearby_cells(
            no_take_samples.withColumnRenamed("sample_url", "search"), radius_m, cell_m
        ),
        _distinct_positions(
            filter_valid_coordinates(metadata.filter(col("status") == FISHED))
        ),
        cell_m,
        within_m,
        measure=lambda metres: floor(metres + 0.5),
    )
    controls = controls.toDF("sample_url", "control_url", "distance_m")
    return no_take_samples.select("sample_url").join(controls, "sample_url", "left")


def _neighbouring_cells(cells: DataFrame, cell_m: float, link_m: float) -> DataFrame:
    """Return cell pairs whose bounding boxes are within ``link_m`` of each other.

    ``leads_are_linked`` flags pairs whose representative points are also within that distance.
    """
    coarse_cell_m = cell_m * _CELLS_PER_DISTRICT
    index = cells.select(
        cell_of(coarse_cell_m, "low_").alias("cell"), struct("*").alias("b")
    )
    probes = explode_nearby_cells(
        cells.select(struct("*").alias("a")),
        link_m + cell_m,
        coarse_cell_m,
        "a.low_",
        "a.high_",
    )
    representative_coords = [
        col(f"{side}.lead.{name}") for side in "ab" for name in POSITION
    ]
    return (
        probes.join(index, "cell")
        .filter(col("a.node") < col("b.node"))
        .filter(
            min_box_distance_m(("a.low_", "a.high_"), ("b.low_", "b.high_")) <= link_m
        )
        .select(
            *(col(f"{side}.node").alias(side) for side in "ab"),
            *(col(f"{side}.home").alias(f"home_{side}") for side in "ab"),
            (great_circle_m(*representative_coords) <= link_m).alias(
                "leads_are_linked"
            ),
        )
    )


def _linked_cells(
    samples: DataFrame, cells: DataFrame, cell_m: float, link_m: float
) -> DataFrame:
    """Return cell pairs where a sample in ``a`` is within ``link_m`` of a sample in ``b``."""
    neighbours = checkpoint(_neighbouring_cells(cells, cell_m, link_m))
    points = _distinct_positions(samples)
    unresolved_pairs = neighbours.filter(~col("leads_are_linked"))
    query_key = struct(struct("a", "b").alias("pair"), "label")
    queries = (
        join_on(
            points.withColumn("home_a", cell_of(cell_m)),
            unresolved_pairs,
            ["home_a"],
            "inner",
        )
        .withColumns({"search": query_key, "cell": col("home_b")})
        .drop("label")
    )
    matched_pairs = nearest_in_cells(
        queries, points, cell_m, link_m, team="pair"
    ).select("search.pair.*")
    return union_tables(
        neighbours.filter("leads_are_linked").select("a", "b"), matched_pairs
    )


def site_clusters(metadata: DataFrame, link_m: float = 250.0) -> DataFrame:
    """Assign samples to sites by single-linkage clustering with a maximum link of ``link_m``.

    Cells are small enough that any two samples in the same cell are linked. The graph therefore
    has one node per cell, each with few neighbours, however many samples share a position.
    """
    if link_m <= 0:
        raise ValueError("link_m must be positive.")
    chord_m = 2 * EARTH_RADIUS_M * math.sin(min(link_m / EARTH_RADIUS_M, math.pi) / 2)
    cell_m = 0.999 * chord_m / math.sqrt(3)
    samples = checkpoint(
        _geolocated_samples(metadata).withColumn("home", cell_of(cell_m))
    )
    occupied_cells = samples.groupBy("home").agg(
        F.min(struct("sample_url", *POSITION)).alias("lead"),
        count("*").alias("samples"),
        *bounding_box(),
    )
    cells = stage(with_ids(occupied_cells.sortWithinPartitions("home"), "node"))
    components = connected_components(_linked_cells(samples, cells, cell_m, link_m))
    cells = cells.join(components, "node", "left")
    cells = cells.withColumn("site", coalesce("component", "node"))
    sites = cells.groupBy("site").agg(
        F.min("lead.sample_url").alias("site_url"),
        F.sum("samples").alias("site_samples"),
    )
    cell_to_site = join_on(cells.select("home", "site"), sites, ["site"], "inner")
    sample_sites = join_on(samples, cell_to_site, ["home"], "inner")
    return sample_sites.select("sample_url", "site_url", "site_samples")
