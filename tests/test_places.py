"""Test control matching and site clustering against a brute-force pairwise reference."""

import numpy as np
import pytest

from shoalmark.operators.components import connected_components
from shoalmark.operators.places import nearest_fished_sample, site_clusters
from tests.builders import make_df, sample, write_survey_tables
from tests.support import JOBS, assert_matches_sql, collect_by_key, settings

METRES_PER_DEGREE = 111_195


def scatter(rng, count, latitude, longitude, spread_m):
    """Generate random (latitude, longitude) positions around a point."""
    lat_offsets, lon_offsets = rng.normal(0, spread_m / METRES_PER_DEGREE, (2, count))
    if abs(latitude) == 90:
        return [
            (latitude - np.sign(latitude) * abs(offset), rng.uniform(-180, 180))
            for offset in lat_offsets
        ]
    return list(
        zip(latitude + lat_offsets, (longitude + lon_offsets + 180) % 360 - 180)
    )


def make_edge_case_positions(rng):
    return [
        *scatter(rng, 300, -32, 115, 6000),
        *scatter(rng, 80, 10, 180, 900),
        *scatter(rng, 60, 90, 0, 900),
        *scatter(rng, 80, -90, 0, 0),
        *scatter(rng, 150, -32.01, 115.01, 0),
        *scatter(rng, 400, -32.02, 115.02, 0.4),
        *[(0.0, 0.0), (0.0, 180.0), (0.0, -180.0), (50.0, 50.0)],
    ]


def make_metadata_df(spark, positions, statuses):
    rows = [
        sample(
            f"u{i}",
            latitude_dd=repr(float(lat)),
            longitude_dd=repr(float(lon)),
            status=status,
        )
        for i, ((lat, lon), status) in enumerate(zip(positions, statuses))
    ]
    invalid_rows = [
        sample("x1", latitude_dd="91"),
        sample("x2", longitude_dd=None, status="No-Take"),
    ]
    return make_df(spark, "metadata", rows + rows[::7] + invalid_rows)


def compute_pairwise_distances(positions):
    lat, lon = np.radians(positions).T
    points = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    chords = np.linalg.norm(points[:, None] - points, axis=2)
    return 2 * 6_371_000 * np.arcsin(np.minimum(chords / 2, 1))


def assert_controls(spark, positions, statuses, within_m):
    distances_m = np.floor(compute_pairwise_distances(positions) + 0.5)
    fished_indices = [i for i, status in enumerate(statuses) if status == "Fished"]
    expected = {}
    for i in (i for i, status in enumerate(statuses) if status == "No-Take"):
        distance, url = min((distances_m[i, j], f"u{j}") for j in fished_indices)
        expected[f"u{i}"] = (url, distance) if distance <= within_m else (None, None)
    metadata_df = make_metadata_df(spark, positions, statuses)
    actual = collect_by_key(nearest_fished_sample(metadata_df, within_m), "sample_url")
    assert {url: row[1:] for url, row in actual.items()} == expected


def assert_sites(spark, positions, link_m=250.0):
    adjacency = compute_pairwise_distances(positions) <= link_m
    expected = {}
    unvisited = set(range(len(positions)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(np.flatnonzero(adjacency[node]))
            unvisited -= neighbours
            component.extend(neighbours)
        urls = [f"u{i}" for i in component]
        expected |= dict.fromkeys(urls, (min(urls), len(urls)))
    metadata_df = make_metadata_df(spark, positions, ["Fished"] * len(positions))
    actual = collect_by_key(site_clusters(metadata_df, link_m), "sample_url")
    assert {url: row[1:] for url, row in actual.items()} == expected


@pytest.mark.parametrize("within_m", [5000, 300, 0])
def test_control_matching_handles_poles_antimeridian_and_duplicate_positions(
    spark, within_m
):
    rng = np.random.default_rng(1)
    positions = make_edge_case_positions(rng)
    statuses = rng.choice(
        ["Fished", "No-Take", "II"], len(positions), p=[0.6, 0.3, 0.1]
    )
    assert_controls(spark, positions, statuses.tolist(), within_m)


def test_control_matching_breaks_rounded_distance_ties_between_dense_clusters(spark):
    rng = np.random.default_rng(2)
    positions = scatter(rng, 300, -20, 150, 8) + scatter(rng, 1200, -20.045, 150, 3)
    assert_controls(spark, positions, ["No-Take"] * 300 + ["Fished"] * 1200, 5000)


@pytest.mark.parametrize("link_m", [250.0, 0.1, 3000.0])
def test_site_clustering_handles_poles_antimeridian_and_duplicate_positions(
    spark, link_m
):
    assert_sites(spark, make_edge_case_positions(np.random.default_rng(3)), link_m)


def test_dense_clusters_merge_only_if_a_pair_is_within_link_distance(spark):
    rng = np.random.default_rng(4)
    offsets_m = np.cumsum([0, 255, 265, 270, 275, 280, 300])
    clusters = [
        scatter(rng, 200, 5 + offset_m / METRES_PER_DEGREE, 60, 4)
        for offset_m in offsets_m
    ]
    assert_sites(spark, [position for cluster in clusters for position in cluster])


def test_long_chain_splits_where_gap_exceeds_link_distance(spark):
    steps_m = np.full(1200, 249.0)
    steps_m[800] = 251.0
    longitudes = (179 + np.cumsum(steps_m) / METRES_PER_DEGREE + 180) % 360 - 180
    assert_sites(
        spark, [(0.0, lon) for lon in np.random.default_rng(5).permutation(longitudes)]
    )


@pytest.mark.parametrize("chunk", [20, 500_000])
def test_connected_components_handles_star_cycle_and_self_loop_across_partitions(
    spark, monkeypatch, chunk
):
    monkeypatch.setattr("shoalmark.operators.components._EDGES_PER_CHUNK", chunk)
    star_edges = [(0, leaf) for leaf in range(1, 200)]
    cycle_edges = [(1000 + i, 1000 + (i + 1) % 500) for i in range(500)]
    edges_df = spark.createDataFrame(
        [*star_edges, *cycle_edges, (5000, 5000)], "a long, b long"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labels = connected_components(edges_df).collect()
    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(200)),
        set(range(1000, 1500)),
        {5000},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_detects_misplaced_samples_and_suggests_corrections(spark, tmp_path):
    positions = {f"fine{i}": ("-17.0", ("179.9", "-179.95")[i % 2]) for i in range(7)}
    positions |= {
        "swapped": ("179.9", "-17"),
        "north": ("17", "179.9"),
        "lost": ("0", "0"),
    }
    positions |= {"unreadable": ("17S", "179.9"), "infinite": ("1e999", "0")}
    rows = [
        sample(url, latitude_dd=lat, longitude_dd=lon)
        for url, (lat, lon) in positions.items()
    ]
    rows += [sample(f"few{i}", location="Few", latitude_dd=str(i)) for i in range(5)]
    result_df = JOBS["misplaced_samples"](
        spark, write_survey_tables(tmp_path, metadata=rows * 2)
    )
    assert {
        url: row[5:] for url, row in collect_by_key(result_df, "sample_url").items()
    } == {
        "swapped": ("swap", -17, 179.9),
        "north": ("negate_latitude", -17, 179.9),
        "lost": (None, None, None),
    }


def test_misplaced_samples_matches_sql_when_about_half_of_peers_are_in_range(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    position_samplers = {
        "wide": lambda: (rng.uniform(-0.55, 0.55), rng.uniform(-0.55, 0.55)),
        "pole": lambda: (
            rng.choice([90, rng.uniform(89.2, 90)]),
            rng.uniform(-180, 180),
        ),
    }
    rows = [
        sample(
            f"{location}{i}",
            location=location,
            latitude_dd=str(lat),
            longitude_dd=str(lon),
        )
        for location, sampler in position_samplers.items()
        for i, (lat, lon) in enumerate(sampler() for _ in range(400))
    ]
    assert_matches_sql(
        spark, "misplaced_samples", write_survey_tables(tmp_path, metadata=rows)
    )
