"""The statistical models against dense calculations and held-out samples."""

import logging
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shoalmark.models.abundance_response import fit_abundance_responses
from shoalmark.models.distribution_surface import grid_cell_key
from shoalmark.models.permanova import _tile_layouts, protection_permanova
from shoalmark.plans import modelling
from shoalmark.sources.tables import SurveyFolder
from shoalmark.survey import TAXON_KEY
from tests.builders import (
    TABLES,
    TREVALLY,
    count,
    make_timestamp,
    length,
    sample,
    write_survey_tables,
)
from tests.support import assert_same_rows, collect_by_key


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_dense_survey(data_dir):
    """Return successfully counted samples with covariates, the taxa and the dense MaxN matrix."""
    metadata, covariates = (
        pd.read_parquet(f"{data_dir}/{name}.parquet").drop_duplicates("sample_url")
        for name in ("survey_metadata", "sample_covariates")
    )
    samples = metadata[metadata.successful_count == "TRUE"].merge(
        covariates, how="left"
    )
    index_by_url = {url: i for i, url in enumerate(samples.sample_url)}
    columns = {}
    for fact in pq.read_table(f"{data_dir}/survey_counts.parquet").to_pylist():
        if fact["sample_url"] in index_by_url and (fact["count"] or 0) > 0:
            column = columns.setdefault(
                tuple(fact[rank] for rank in TAXON_KEY), np.zeros(len(samples))
            )
            i = index_by_url[fact["sample_url"]]
            column[i] = max(column[i], fact["count"])
    return samples, list(columns), np.column_stack(list(columns.values()))


def load_dense_profiles(data_dir):
    samples, _, maxn = load_dense_survey(data_dir)
    totals = maxn.sum(axis=1)
    has_fish = totals > 0
    return samples.sample_url[has_fish].tolist(), np.sqrt(
        maxn[has_fish] / totals[has_fish, None]
    )


def write_community_survey(folder, communities):
    """Write a survey with one synthetic sample per species-to-count mapping."""
    return write_survey_tables(
        folder,
        metadata=[sample(f"u{i}") for i in range(len(communities))],
        counts=[
            count(f"u{i}", *sighting)
            for i, community in enumerate(communities)
            for sighting in community.items()
        ],
    )


def test_bootstrap_intervals_match_reference_resampling(spark, data_dir):
    samples, taxa, maxn = load_dense_survey(data_dir)
    no_take, fished = (
        maxn[samples.status == status] for status in ("No-Take", "Fished")
    )
    common_indices = np.flatnonzero(
        (no_take > 0).sum(axis=0) + (fished > 0).sum(axis=0) >= 20
    )
    rng = np.random.default_rng(1)

    def bootstrap_means(rows):
        size = len(rows)
        return (
            rng.multinomial(size, np.full(size, 1 / size), 8000)
            @ rows[:, common_indices]
            / size
        )

    gains = bootstrap_means(no_take) - bootstrap_means(fished)
    bounds = np.quantile(gains, [0.005, 0.06, 0.94, 0.995], axis=0).T
    result = modelling.protection_effect_bootstrap(spark, data_dir)
    actual = collect_by_key(result, *TAXON_KEY)
    assert set(actual) == {taxa[i] for i in common_indices} != set()
    for i, (lower_min, lower_max, upper_min, upper_max) in zip(common_indices, bounds):
        row = actual[taxa[i]]
        assert row[3:5] == pytest.approx((no_take[:, i].mean(), fished[:, i].mean()))
        assert lower_min - 1e-9 <= row.gain_low <= lower_max + 1e-9
        assert upper_min - 1e-9 <= row.gain_high <= upper_max + 1e-9
    assert_same_rows(result, modelling.protection_effect_bootstrap(spark, data_dir))


def test_bootstrap_resamples_large_counts_without_precision_loss(spark, tmp_path):
    large_counts = [10**6, 10**6 + 1, 10**6 + 7]
    data_dir = write_survey_tables(
        tmp_path,
        metadata=[
            sample("fished"),
            *(sample(f"u{i}", status="No-Take") for i in range(3)),
        ],
        counts=[count(f"u{i}", "a", n) for i, n in enumerate(large_counts)],
    )
    (row,) = modelling.protection_effect_bootstrap(
        spark, data_dir, min_occupied=1, replicates=20_000
    ).collect()
    assert (row.gain_low, row.gain_high) == pytest.approx(
        (large_counts[0], large_counts[-1]), abs=1e-6
    )


def test_bootstrap_is_empty_without_no_take_samples(spark, tmp_path):
    data_dir = write_community_survey(tmp_path, [{"a": 1}] * 30)
    assert modelling.protection_effect_bootstrap(spark, data_dir).collect() == []


def test_presence_model_matches_logistic_regression_on_training_years(
    spark, data_dir, tmp_path, caplog
):
    samples, taxa, maxn = load_dense_survey(data_dir)
    features = samples[["depth_m", "sst_c", "reef_cover", "slope_deg"]].to_numpy()
    is_valid = np.isfinite(features).all(axis=1) & (features[:, 0] > 0)
    x = np.column_stack([np.ones(is_valid.sum()), features[is_valid]])
    present = maxn[is_valid][:, [taxon[1:] == TREVALLY[1:] for taxon in taxa]].any(
        axis=1
    )
    years = samples.date_time[is_valid].str.extract(r"^([0-9]{4})")[0].astype(float)
    held_out = (years >= 2022).to_numpy()
    coefs, x_train = np.zeros(5), x[~held_out]
    for _ in range(25):
        p = 1 / (1 + np.exp(-x_train @ coefs))
        gradient = x_train.T @ (present[~held_out] - p)
        coefs += np.linalg.solve(x_train.T * (p * (1 - p)) @ x_train, gradient)
    probability = 1 / (1 + np.exp(-x @ coefs))

    with caplog.at_level(logging.INFO, "shoalmark"):
        result = modelling.species_presence_model(
            spark, data_dir, output_dir=str(tmp_path)
        )
    actual = collect_by_key(result, "sample_url")
    rows = [actual.pop(url) for url in samples.sample_url[is_valid]]
    assert not actual
    assert [row[1:3] for row in rows] == list(zip(present, held_out))
    assert [row.probability for row in rows] == pytest.approx(probability, abs=1e-4)
    losses = (
        pd.read_parquet(tmp_path / "presence_log_loss.parquet")
        .set_index("held_out")
        .log_loss
    )
    expected_loss = -np.log(np.where(present, probability, 1 - probability))[
        held_out
    ].mean()
    assert losses[True] == pytest.approx(expected_loss, abs=1e-4)
    assert "held-out samples" in caplog.text


@pytest.mark.parametrize("seen_from", [0, 10, 20])
def test_presence_model_handles_perfect_separation_and_single_class(
    spark, tmp_path, seen_from
):
    habitat = {"sst_c": 20.0, "reef_cover": 0.5, "slope_deg": 1.0}
    data_dir = write_survey_tables(
        tmp_path,
        metadata=[sample(f"u{i}", depth_m=1.0 + i) for i in range(20)],
        counts=[count(f"u{i}", TREVALLY, 1) for i in range(seen_from, 20)],
        covariates=[{"sample_url": f"u{i}", **habitat} for i in range(20)],
    )
    rows = modelling.species_presence_model(spark, data_dir).collect()
    assert len(rows) == 20
    if seen_from == 10:
        assert all(0 < row.probability < 1 for row in rows)
        assert all((row.probability > 0.5) == row.present for row in rows)
    else:
        assert {row.probability for row in rows} == {None}


def assert_responses_are_optimal(result, data_dir, min_occupied=20):
    """Assert convergence: another Newton step on the full penalised likelihood is negligible."""
    samples, taxa, maxn = load_dense_survey(data_dir)
    features = samples[["depth_m", "sst_c", "reef_cover"]].to_numpy()
    is_valid = np.isfinite(features).all(axis=1) & (features[:, 0] > 0)
    features, maxn = features[is_valid], maxn[is_valid]
    features[:, 0] = np.log(features[:, 0])
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    x = np.column_stack(
        [np.ones(len(features)), (features - features.mean(axis=0)) / scale]
    )
    penalty = np.diag([0.0, 1, 1, 1])
    actual = collect_by_key(result, *TAXON_KEY)
    common_taxa = {
        taxon: y for taxon, y in zip(taxa, maxn.T) if (y > 0).sum() >= min_occupied
    }
    assert actual.keys() == common_taxa.keys() != set()
    for taxon, y in common_taxa.items():
        assert actual[taxon].occupied == (y > 0).sum()
        coefs = np.log(actual[taxon][4:])
        mean = np.exp(x @ coefs)
        step = np.linalg.solve(
            x.T * mean @ x + penalty, x.T @ (y - mean) - penalty @ coefs
        )
        assert np.abs(step).max() < 1e-7


def test_abundance_responses_maximise_likelihood(spark, data_dir):
    assert_responses_are_optimal(
        modelling.taxon_abundance_models(spark, data_dir), data_dir
    )


def test_abundance_responses_converge_with_small_blocks_and_extreme_counts(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    urls = [f"u{i}" for i in range(60)]
    data_dir = write_survey_tables(
        tmp_path,
        metadata=[sample(url, depth_m=1.0 + i) for i, url in enumerate(urls)],
        covariates=[
            {"sample_url": url, "sst_c": rng.normal(20), "reef_cover": 0.1}
            for url in urls
        ],
        counts=[count(url, "everywhere", 3) for url in urls]
        + [
            count("u0", "school", 10**7),
            count("u1", "school", 1),
            count("u59", "stray", 1),
        ],
    )
    folder = SurveyFolder(spark, data_dir)
    tables = (folder.metadata, folder.counts, folder.covariates)
    result = fit_abundance_responses(*tables, min_occupied=1, taxa_per_block=1)
    assert_responses_are_optimal(result, data_dir, min_occupied=1)


def assert_equal_profiles_agree(profiles, results):
    profiles_with_results = np.column_stack([profiles, results])
    assert len(set(map(tuple, profiles_with_results))) == len(set(map(tuple, profiles)))


def squared_distances(profiles, centroids):
    return 1 - 2 * profiles @ centroids.T + (centroids**2).sum(axis=1)


def converged_kmeans_cost(profiles, rng):
    centroids, labels = profiles[rng.choice(len(profiles), 8, replace=False)], None
    while True:
        distances = squared_distances(profiles, centroids)
        if np.array_equal(labels, labels := distances.argmin(axis=1)):
            return distances.min(axis=1).sum()
        centroids = np.array(
            [profiles[labels == i].mean(axis=0) for i in np.unique(labels)]
        )


def assert_clusters_are_as_tight_as_plain_kmeans(spark, data_dir):
    urls, profiles = load_dense_profiles(data_dir)
    actual = collect_by_key(
        modelling.assemblage_clusters(spark, data_dir), "sample_url"
    )
    assert set(actual) == set(urls)
    labels = np.array([actual[url].cluster for url in urls])
    assert set(labels) == set(range(8))
    centroids = np.array([profiles[labels == i].mean(axis=0) for i in range(8)])
    distances = np.linalg.norm(profiles - centroids[labels], axis=1)
    assert [actual[url].distance for url in urls] == pytest.approx(distances, abs=1e-7)
    assert (
        squared_distances(profiles, centroids).argmin(axis=1) == labels
    ).mean() >= 0.98
    rng = np.random.default_rng(3)
    baseline_cost = np.median([converged_kmeans_cost(profiles, rng) for _ in range(7)])
    assert (distances**2).sum() <= 1.02 * baseline_cost
    assert_equal_profiles_agree(profiles, labels)


def test_clustering_cost_is_comparable_to_reference_kmeans(spark, data_dir):
    assert_clusters_are_as_tight_as_plain_kmeans(spark, data_dir)


def test_clustering_handles_many_distinct_profiles_and_taxa(spark, tmp_path):
    rng = np.random.default_rng(7)
    species_probs = rng.dirichlet(np.full(900, 0.02), size=12) * 0.9 + 0.1 / 900
    components = rng.choice(12, size=12_000, p=rng.dirichlet(np.ones(12)))
    count_vectors = (
        rng.multinomial(25, species_probs[component]) for component in components
    )
    communities = [
        {f"s{i}": int(counts[i]) for i in np.flatnonzero(counts)}
        for counts in count_vectors
    ]
    data_dir = write_community_survey(tmp_path, communities)
    assert_clusters_are_as_tight_as_plain_kmeans(spark, data_dir)


@pytest.mark.parametrize("rare_kinds", [0, 3, 7])
def test_rare_profiles_get_own_clusters_when_one_profile_dominates(
    spark, tmp_path, rare_kinds
):
    dominant = [{"a": 1 + i % 3, "b": 2 + 2 * (i % 3)} for i in range(9000)]
    rare = [{"a": 1, f"rare{i}": 1} for i in range(rare_kinds)]
    result = modelling.assemblage_clusters(
        spark, write_community_survey(tmp_path, dominant + rare)
    )
    sizes = sorted(
        row["count"] for row in result.groupBy("cluster", "distance").count().collect()
    )
    assert sizes == [1] * rare_kinds + [9000]
    assert result.filter("distance > 0").count() == 0


def assert_axes_are_principal(spark, data_dir):
    urls, profiles = load_dense_profiles(data_dir)
    actual = collect_by_key(
        modelling.assemblage_ordination(spark, data_dir), "sample_url"
    )
    assert set(actual) == set(urls)
    axes = np.array([actual[url][2:] for url in urls])
    centred = profiles - profiles.mean(axis=0)
    top_eigenvalues = np.append(
        np.linalg.svd(centred, compute_uv=False) ** 2 / len(urls), 0
    )[:2]
    assert axes.mean(axis=0) == pytest.approx([0, 0], abs=1e-9)
    assert axes.var(axis=0) == pytest.approx(top_eigenvalues, rel=0.002, abs=1e-12)
    loadings = np.linalg.lstsq(centred, axes[:, top_eigenvalues > 1e-12])[0]
    assert centred @ loadings == pytest.approx(
        axes[:, top_eigenvalues > 1e-12], abs=1e-8
    )
    assert loadings.T @ loadings == pytest.approx(np.eye(loadings.shape[1]), abs=1e-4)
    assert_equal_profiles_agree(profiles, axes)


def test_ordination_finds_principal_components(spark, data_dir):
    assert_axes_are_principal(spark, data_dir)


@pytest.mark.parametrize(
    "communities",
    [
        [{"a": 1}],
        [{"a": 1, "b": 2}, {"a": 2, "b": 4}],
        [{"a": 1}, {"b": 1}, {"b": 5}],
        [
            {f"s{species_id}": 1 for species_id in species_ids}
            for species_ids in np.random.default_rng(4).integers(150, size=(600, 5))
        ],
    ],
    ids=["one sample", "one profile", "two profiles", "no structure"],
)
def test_ordination_handles_degenerate_surveys(spark, tmp_path, communities):
    assert_axes_are_principal(spark, write_community_survey(tmp_path, communities))


def compute_reference_permanova(data_dir):
    """Return sample count, total and within-group sums of squares, and p-value per location.

    The p-value is exact for small locations and estimated from random permutations otherwise.
    """
    samples, _, maxn = load_dense_survey(data_dir)
    rng, expected = np.random.default_rng(8), {}
    eligible = samples[samples.status.isin(["No-Take", "Fished"]) & maxn.any(axis=1)]
    for location, group in eligible.groupby("location"):
        is_protected, values = (group.status == "No-Take").to_numpy(), maxn[
            group.index
        ] ** 0.25
        if not 2 <= is_protected.sum() <= len(group) - 2:
            continue
        sq_distances = np.square(
            [abs(values - v).sum(1) / (values + v).sum(1) for v in values]
        )
        if len(group) <= 12:
            subsets = combinations(range(len(group)), is_protected.sum())
            permutations = [
                np.isin(range(len(group)), protected) for protected in subsets
            ]
        else:
            permutations = rng.permuted(np.tile(is_protected, (10_000, 1)), axis=1)
        labels = np.vstack([is_protected, permutations])
        ss_within = sum(
            (z * (z @ sq_distances)).sum(1) / 2 / z[0].sum() for z in (labels, ~labels)
        )
        p_value = np.mean(ss_within[1:] <= ss_within[0] + 1e-12)
        expected[location] = (
            len(group),
            sq_distances.sum() / 2 / len(group),
            ss_within[0],
            p_value,
        )
    return expected


def assert_permanova_matches_reference(result, data_dir):
    actual = collect_by_key(result, "location")
    expected = compute_reference_permanova(data_dir)
    assert actual.keys() == expected.keys() != set()
    for location, (*stats, p_value) in expected.items():
        assert actual[location][1:4] == pytest.approx(stats, abs=1e-9)
        tolerance = 0.003 + 4 * np.sqrt(p_value * (1 - p_value) / 999)
        assert 0 < actual[location].p_value == pytest.approx(p_value, abs=tolerance)


@pytest.mark.parametrize("block_size", [512, 12])
def test_permanova_matches_reference_for_any_block_size(spark, data_dir, block_size):
    metadata, counts, _ = SurveyFolder(spark, data_dir).survey
    result = protection_permanova(metadata, counts, block_size=block_size)
    assert_permanova_matches_reference(result, data_dir)
    duplicated_dfs = (df.union(df).repartition(3) for df in (metadata, counts))
    assert_same_rows(
        result, protection_permanova(*duplicated_dfs, block_size=block_size)
    )


def test_large_location_has_one_layout_row_per_tile(spark):
    samples = spark.range(20_000).selectExpr(
        "'Bay' location", "id % 40 block", "true is_protected"
    )
    layouts = (
        _tile_layouts(samples, seed=0)
        .selectExpr("low", "high", "size(layout)")
        .collect()
    )
    assert sorted(layouts) == [
        (low, high, 40) for low in range(40) for high in range(low, 40)
    ]


def test_permanova_counts_tied_permutations(spark, tmp_path):
    species_by_location = {
        "apart": "aabb",
        "mixed": "abab",
        "alike": "aaaa",
        "too few": "aab",
    }
    sightings = [
        (f"{location}{i}", location, i, name)
        for location, names in species_by_location.items()
        for i, name in enumerate(names)
    ]
    data_dir = write_survey_tables(
        tmp_path,
        metadata=[
            sample(url, location=location, status="No-Take" if i < 2 else "Fished")
            for url, location, i, _ in sightings
        ],
        counts=[count(url, name, 3) for url, _, _, name in sightings],
    )
    result = modelling.assemblage_permanova(spark, data_dir)
    assert_permanova_matches_reference(result, data_dir)
    p_values = dict(result.select("location", "p_value").collect())
    assert p_values == {"apart": pytest.approx(1 / 3, abs=0.04), "mixed": 1, "alike": 1}


def test_surface_outperforms_mean_baseline_on_held_out_samples(
    spark, medium_dir, tmp_path
):
    tables = {
        table_key: pq.read_table(
            f"{medium_dir}/{TABLES[table_key].name}.parquet"
        ).to_pylist()
        for table_key in ("metadata", "counts", "covariates")
    }
    samples, taxa, maxn = load_dense_survey(medium_dir)
    samples["truth"] = np.log1p(
        maxn[:, [taxon[1:] == TREVALLY[1:] for taxon in taxa]].max(axis=1)
    )
    held_out = samples.sample(frac=0.25, random_state=5)
    held_out_urls = set(held_out.sample_url)
    tables["metadata"] = [
        row for row in tables["metadata"] if row["sample_url"] not in held_out_urls
    ]

    data_dir = write_survey_tables(tmp_path, **tables)
    surface = modelling.species_distribution_surface(spark, data_dir).toPandas()
    assert not surface.duplicated(["cell_y", "cell_x"]).any()
    assert surface.eval("0 <= typical_low <= typical_maxn <= typical_high").all()
    positions = held_out[["latitude_dd", "longitude_dd"]].apply(
        pd.to_numeric, errors="coerce"
    )
    positions = positions.query("abs(latitude_dd) <= 90 and abs(longitude_dd) <= 180")
    cells = spark.createDataFrame(positions).select(*grid_cell_key(10)).toPandas()
    held_out = held_out.join(cells.set_index(positions.index))
    scored = held_out.merge(surface, on=["cell_y", "cell_x"])
    assert len(scored) > 0.95 * len(held_out)
    assert (
        (np.log1p(scored.typical_maxn) - scored.truth) ** 2
    ).mean() < 0.95 * scored.truth.var()


def test_surface_wraps_antimeridian_and_widens_intervals_away_from_samples(
    spark, tmp_path
):
    positions = [("10.05", "179.95")] * 40 + [("90", "0"), ("-40", "180")] * 20
    data_dir = write_survey_tables(
        tmp_path,
        metadata=[
            sample(f"u{i}", latitude_dd=y, longitude_dd=x)
            for i, (y, x) in enumerate(positions)
        ],
        counts=[count(f"u{i}", TREVALLY, 20 + i % 9) for i in range(40)],
    )
    cells = collect_by_key(
        modelling.species_distribution_surface(spark, data_dir), "cell_y", "cell_x"
    )
    sampled = cells[max(key for key in cells if key[0] == 100)]
    wrapped = cells[100, 2]
    assert (sampled.longitude_dd, wrapped.longitude_dd) == pytest.approx(
        (179.95, -179.75), abs=0.01
    )
    assert (sampled.samples, wrapped.samples) == (40, 0)
    assert sampled.typical_low < 24 < sampled.typical_high
    assert wrapped.typical_high - wrapped.typical_low > 2 * (
        sampled.typical_high - sampled.typical_low
    )
    assert sum(cell.samples for cell in cells.values()) == len(positions)
    assert all(
        abs(c.latitude_dd) < 90 and abs(c.longitude_dd) < 180 for c in cells.values()
    )


def test_cell_count_per_sample_is_similar_across_latitudes(spark, tmp_path):
    latitudes = np.array([-89.8, -60, 0, 45, 88, 90])
    metadata = [sample(f"u{lat}", latitude_dd=str(lat)) for lat in latitudes]
    data_dir = write_survey_tables(tmp_path, metadata=metadata)
    surface = modelling.species_distribution_surface(spark, data_dir)
    nearest = abs(
        surface.toPandas().latitude_dd.to_numpy()[:, None] - latitudes
    ).argmin(axis=1)
    cells_in_radius = np.pi * 45**2 / 11.12**2
    assert np.bincount(nearest) == pytest.approx(
        [cells_in_radius] * len(latitudes), rel=0.15
    )


@pytest.mark.parametrize(("sites", "repeats"), [(150, 12), (2000, 3)])
def test_intervals_cover_known_surface(spark, tmp_path, sites, repeats):
    def temperature(lat, lon):
        return 20 + lat + np.sin(3 * lon)

    def log_abundance(lat, lon):
        spatial_effect = np.sin(6 * lat + 3 * lon) + np.cos(7 * lon - 4 * lat)
        return 5 + 0.2 * (temperature(lat, lon) - 20) + 0.6 * spatial_effect

    rng = np.random.default_rng(9)
    positions = list(
        enumerate(np.repeat(rng.uniform(-3, 3, (sites, 2)), repeats, axis=0))
    )
    data_dir = write_survey_tables(
        tmp_path,
        metadata=[
            sample(f"u{i}", latitude_dd=str(y), longitude_dd=str(x))
            for i, (y, x) in positions
        ],
        covariates=[
            {"sample_url": f"u{i}", "sst_c": temperature(*position)}
            for i, position in positions
        ],
        counts=[
            count(
                f"u{i}",
                TREVALLY,
                round(np.expm1(rng.normal(log_abundance(*position), 0.5))),
            )
            for i, position in positions
        ],
    )
    surface = modelling.species_distribution_surface(spark, data_dir).toPandas()
    true_maxn = np.expm1(log_abundance(surface.latitude_dd, surface.longitude_dd))
    assert true_maxn.between(surface.typical_low, surface.typical_high).mean() >= 0.93
    margin = (np.log1p(surface.typical_high) - np.log1p(surface.typical_maxn)).mean()
    assert margin < 4 * (np.log1p(surface.typical_maxn) - np.log1p(true_maxn)).std()


def make_disjoint_fauna_survey(samples_per_region):
    """Build synthetic tables for one campaign across two regions with no species in common."""
    rng = np.random.default_rng(6)
    regions = {"tropical": ("-12", 8.0, 28.0), "temperate": ("-42", 90.0, 13.0)}
    tables = {"metadata": [], "covariates": [], "counts": [], "lengths": []}
    for region, (latitude, depth, temperature) in regions.items():
        for url in (f"{region}{i}" for i in range(samples_per_region)):
            tables["metadata"].append(sample(url, latitude_dd=latitude, depth_m=depth))
            tables["covariates"].append({"sample_url": url, "sst_c": temperature})
            for name in (f"{region}_{suffix}" for suffix in "abcdef"):
                tables["counts"].append(count(url, name, 2))
                tables["lengths"].append(length(url, name, rng.lognormal(5, 0.1)))
    return tables


def test_injected_misidentifications_rank_highest(spark, tmp_path):
    tables = make_disjoint_fauna_survey(100)
    tables["counts"].append(count("temperate3", "tropical_a", 1))
    tables["lengths"][0]["length_mm"] *= 8

    data_dir = write_survey_tables(tmp_path, **tables)
    first, second = (
        modelling.suspect_identifications(spark, data_dir).orderBy("position").collect()
    )
    assert (first.sample_url, first.species) == ("temperate3", "tropical_a")
    assert min(first.place_surprise, first.depth_surprise, first.company_surprise) > 2
    assert (second.sample_url, second.species) == ("tropical0", "tropical_a")
    assert second.main_clue == "size"


def test_all_suspects_are_ranked_per_campaign_including_orphans(spark, tmp_path):
    tables = make_disjoint_fauna_survey(400)
    injected = {(f"temperate{i}", f"tropical_{'abcdef'[i % 6]}") for i in range(50)}
    tables["counts"] += [count(url, name, 1) for url, name in injected]
    tables["counts"] += [count("lost", f"temperate_{suffix}", 1) for suffix in "abc"]
    tables["lengths"].append(length("lost", "temperate_a", 2000.0))

    result = modelling.suspect_identifications(
        spark, write_survey_tables(tmp_path, **tables)
    )
    orphan, *ranked = result.orderBy("campaignid", "position").collect()
    assert (orphan.sample_url, orphan.position, orphan.main_clue) == ("lost", 1, "size")
    assert {(row.sample_url, row.species) for row in ranked[:50]} == injected
    assert [row.position for row in ranked] == list(range(1, len(ranked) + 1))
    assert ranked == sorted(ranked, key=lambda row: -row.suspicion)


def test_review_outcomes_use_latest_conclusive_review_per_sighting(spark, tmp_path):
    tables = make_disjoint_fauna_survey(100)
    tables["counts"] += [count(f"temperate{i}", "tropical_a", 1) for i in (1, 2)]
    reviews = [
        ("temperate1", 1, "confirmed"),
        ("temperate1", 2, " Misidentified"),
        ("temperate1", 3, "unsure"),
        ("tropical1", 1, "misidentified"),
        ("tropical2", 1, "confirmed"),
        ("tropical3", 1, "confirmed"),
        ("tropical4", 1, None),
        ("never counted", 1, "misidentified"),
    ]
    tables["reviews"] = 2 * [
        count(
            url,
            "tropical_a",
            1,
            review_id=i,
            reviewed_at=make_timestamp(day),
            verdict=verdict,
        )
        for i, (url, day, verdict) in enumerate(reviews)
    ]
    result = modelling.suspect_review_outcomes(
        spark, write_survey_tables(tmp_path, **tables)
    )
    rows_by_threshold = collect_by_key(result, "min_suspicion")
    assert rows_by_threshold[0] == (0, 1202, 4, 2, 50, 100)
    assert rows_by_threshold[8] == (8, 2, 1, 1, 100, 50)


@pytest.mark.parametrize(
    "job", [modelling.species_distribution_surface, modelling.suspect_identifications]
)
def test_surface_and_suspect_outputs_are_finite_on_messy_input(spark, messy_dir, job):
    options = {"min_suspicion": 0.0} if job is modelling.suspect_identifications else {}
    numeric_df = job(spark, messy_dir, **options).toPandas().select_dtypes("number")
    assert len(numeric_df) > 0
    assert np.isfinite(numeric_df.to_numpy()).all()
