"""Test quantiles, outlier trimming and size classes against in-memory NumPy references."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoalmark.models.length_trimming import trim_length_outliers
from shoalmark.models.size_classes import fit_size_classes
from shoalmark.operators.histograms import histograms_by_taxon
from shoalmark.operators.quantiles import exact_quantiles, length_quantiles
from shoalmark.survey import TAXON_KEY
from tests.builders import make_df, length
from tests.support import collect_by_key


def make_edge_case_lengths():
    """Generate synthetic lengths per species, including distributions far narrower than a bin."""
    rng = np.random.default_rng(1)
    return {
        "single": [123.0],
        "equal": [50.0] * 200,
        "two_values": [10.0] * 150 + [1000.0] * 3,
        "heavy_tails": np.exp(5 + 0.1 * rng.standard_t(2, 6000)),
        "narrow": 300 + 1e-3 * rng.standard_t(3, 5000),
        "narrow_with_strays": [*(300 + 1e-5 * rng.normal(size=3000)), 1e-3, 1e6],
        "two_classes": np.exp([*rng.normal(4, 0.1, 300), *rng.normal(5.5, 0.3, 1200)]),
        "staircase": [100.0] * 30 + [100 * 1.0001 ** (2**step) for step in range(18)],
    }


@pytest.fixture(params=["awkward", "medium_dir", "messy_dir"])
def length_rows(request):
    if request.param != "awkward":
        path = f"{request.getfixturevalue(request.param)}/survey_lengths.parquet"
        return pq.read_table(path).to_pylist()
    fish_counts = np.random.default_rng(2).zipf(1.7, 10_000).tolist()
    return [
        length("u1", species, float(value), fish_count)
        for species, values in make_edge_case_lengths().items()
        for value, fish_count in zip(values, fish_counts)
    ]


def group_lengths_by_taxon(rows, predicate):
    lengths_by_taxon = defaultdict(list)
    for row in rows:
        size = row["length_mm"]
        fish_count = row["number"] or 0
        if size is not None and np.isfinite(size) and predicate(size, fish_count):
            lengths_by_taxon[tuple(row[rank] for rank in TAXON_KEY)].append(
                (size, fish_count)
            )
    return {taxon: np.array(pairs).T for taxon, pairs in lengths_by_taxon.items()}


def test_exact_quantiles(spark):
    groups = make_edge_case_lengths()
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    levels = {"least": 0.0, "low": 0.05, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    df = spark.createDataFrame(rows, "name string, value double")
    actual = collect_by_key(exact_quantiles(df, ["name"], "value", levels), "name")
    for name, values in groups.items():
        assert actual[name][1:] == pytest.approx(
            np.quantile(values, [*levels.values()]), rel=1e-14
        )


def test_approximate_quantile_rank_error_is_within_one_percent(spark, length_rows):
    lengths_by_taxon = group_lengths_by_taxon(
        length_rows, lambda size, fish_count: fish_count > 0
    )
    actual = collect_by_key(
        length_quantiles(make_df(spark, "lengths", length_rows).repartition(7)),
        *TAXON_KEY,
    )
    assert actual.keys() == lengths_by_taxon.keys()
    for taxon, (sizes, fish_counts) in lengths_by_taxon.items():
        row = actual[taxon]
        weights = fish_counts / fish_counts.sum()
        assert row.individuals == fish_counts.sum()
        assert (row.min_mm, row.max_mm) == (sizes.min(), sizes.max())
        assert list(row[4:]) == sorted(row[4:])
        for level, value in zip((0.05, 0.25, 0.5, 0.75, 0.95), row[5:]):
            assert weights[sizes < value].sum() <= level + 0.01
            assert weights[sizes <= value].sum() >= level - 0.01


def trim_outliers(sizes, max_z_score):
    while sizes.min() < sizes.max():
        log_sizes = np.log(sizes)
        inlier_mask = np.abs(
            log_sizes - log_sizes.mean()
        ) <= max_z_score * log_sizes.std(ddof=1)
        if inlier_mask.all():
            break
        sizes = sizes[inlier_mask]
    return sizes


@pytest.mark.parametrize("deviations", [3.0, 2.1])
def test_outlier_trimming_matches_reference_exactly(spark, length_rows, deviations):
    expected = {}
    for taxon, (sizes, _) in group_lengths_by_taxon(
        length_rows, lambda size, fish_count: size > 0
    ).items():
        inliers = trim_outliers(sizes, deviations)
        expected[taxon] = (
            len(inliers),
            len(sizes) - len(inliers),
            inliers.min(),
            inliers.max(),
        )
    actual = collect_by_key(
        trim_length_outliers(make_df(spark, "lengths", length_rows), deviations),
        *TAXON_KEY,
    )
    assert {taxon: row[3:] for taxon, row in actual.items()} == expected


def compute_component_log_densities(log_sizes, weights, means, stddevs):
    z = (log_sizes[:, None] - means) / stddevs
    return np.log(np.maximum(weights, 1e-300) / stddevs) - z * z / 2


def compute_mean_log_likelihood(log_sizes, *mixture):
    return np.logaddexp.reduce(
        compute_component_log_densities(log_sizes, *map(np.array, mixture)), axis=1
    ).mean()


def fit_reference_mixture(log_sizes):
    initial_sd = max(log_sizes.std(), 0.05)
    weights = np.full(2, 0.5)
    means = log_sizes.mean() + [-initial_sd, initial_sd]
    stddevs = np.full(2, initial_sd)
    for _ in range(30):
        log_densities = compute_component_log_densities(
            log_sizes, weights, means, stddevs
        )
        posteriors = np.exp(
            log_densities - np.logaddexp.reduce(log_densities, axis=1, keepdims=True)
        )
        weights = posteriors.mean(axis=0)
        means = log_sizes @ posteriors / posteriors.sum(axis=0)
        variances = ((log_sizes[:, None] - means) ** 2 * posteriors).sum(
            axis=0
        ) / posteriors.sum(axis=0)
        stddevs = np.maximum(np.sqrt(variances), 0.05)
    return weights, means, stddevs


def test_size_class_log_likelihood_is_no_worse_than_reference_fit(spark, length_rows):
    lengths_by_taxon = group_lengths_by_taxon(
        length_rows, lambda size, fish_count: size > 0
    )
    eligible_log_sizes = {
        taxon: np.log(sizes)
        for taxon, (sizes, _) in lengths_by_taxon.items()
        if len(sizes) >= 100
    }
    actual = collect_by_key(
        fit_size_classes(make_df(spark, "lengths", length_rows)), *TAXON_KEY
    )
    assert actual.keys() == eligible_log_sizes.keys()
    for taxon, log_sizes in eligible_log_sizes.items():
        n_rows, small_weight, small_mean, small_sd, large_mean, large_sd = actual[
            taxon
        ][3:]
        assert n_rows == len(log_sizes)
        assert (
            0 <= small_weight <= 1
            and small_mean <= large_mean
            and min(small_sd, large_sd) >= 0.05
        )
        log_likelihood = compute_mean_log_likelihood(
            log_sizes,
            [small_weight, 1 - small_weight],
            [small_mean, large_mean],
            [small_sd, large_sd],
        )
        assert (
            log_likelihood
            >= compute_mean_log_likelihood(
                log_sizes, [1], [log_sizes.mean()], [max(log_sizes.std(), 0.05)]
            )
            - 0.005
        )
        assert (
            log_likelihood
            >= compute_mean_log_likelihood(log_sizes, *fit_reference_mixture(log_sizes))
            - 0.005
        )


def test_histogram_bins_are_centred_on_min_and_max_and_right_closed(spark):
    sizes = [100.0, 150.0, 150.1, 400.0]
    lengths_df = make_df(
        spark, "lengths", [length("u1", "a", size, 2) for size in sizes]
    )
    bins_df = histograms_by_taxon(lengths_df, bins=4).select(
        "centre_mm", "n_rows", "individuals"
    )
    assert sorted(bins_df.collect()) == [
        (100, 2, 4),
        (200, 1, 2),
        (300, 0, 0),
        (400, 1, 2),
    ]
    assert histograms_by_taxon(lengths_df, bins=1).select(
        "bin", "n_rows"
    ).collect() == [(0, 4)]
