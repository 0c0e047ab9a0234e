"""Compare name suggestions, co-occurrence, occupancy and zero-filling with brute-force results."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shoalmark.operators.cooccurrence import name_cooccurrence
from shoalmark.operators.name_matching import suggest_names
from shoalmark.operators.zero_fill import zero_fill
from shoalmark.plans import ecology, ecology_sql, taxonomy
from shoalmark.sources.tables import SurveyFolder
from shoalmark.survey import TAXON_KEY
from tests.builders import catalogued, count, make_df, sample, write_survey_tables
from tests.support import (
    JOBS,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    run_sql,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def find_nearest_names(observed_taxa, known_taxa, max_distance):
    expected = {}
    for taxon, n_rows in Counter(observed_taxa).items():
        if None in taxon[1:] or taxon in known_taxa:
            continue
        binomial = " ".join(taxon[1:])
        candidates = [
            (
                edit_distance(binomial, f"{genus} {species}"),
                genus,
                species,
                family is None,
                family,
            )
            for family, genus, species in known_taxa
            if None not in (genus, species)
            and len(set(binomial) ^ set(f"{genus} {species}")) <= 2 * max_distance
        ]
        matches = [
            candidate for candidate in candidates if candidate[0] <= max_distance
        ]
        distance, genus, species, _, family = min(matches, default=[None] * 5)
        expected[taxon] = (n_rows, family, genus, species, distance)
    return expected


def read_taxa(path):
    return [
        tuple(row.values())
        for row in pq.read_table(path, columns=list(TAXON_KEY)).to_pylist()
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_suggestions_on_random_names(spark, max_distance):
    # Generate names from a small alphabet of one- to four-byte characters to get many near matches.
    rng = random.Random(max_distance)

    def make_taxon():
        words = (
            "".join(rng.choices("ab éèｚ\U0001f41f", k=rng.randrange(5))) for _ in "gs"
        )
        return (rng.choice(["F", "E", None]), *words)

    known_taxa = {make_taxon() for _ in range(60)} | {
        ("F", "a", None),
        ("F", "long", "x" * 300),
    }
    observed_taxa = [make_taxon() for _ in range(400)]
    observed_taxa += [("F", None, "a"), ("F", "long", "x" * 150 + "y" + "x" * 150)]
    counts = make_df(
        spark, "counts", [count("u1", taxon, 1) for taxon in observed_taxa]
    )
    catalogue = make_df(
        spark, "catalogue", [catalogued(taxon) for taxon in [*known_taxa, *known_taxa]]
    )
    actual = collect_by_key(suggest_names(counts, catalogue, max_distance), *TAXON_KEY)
    assert {key: row[3:] for key, row in actual.items()} == find_nearest_names(
        observed_taxa, known_taxa, max_distance
    )


def test_suggestions_on_survey_data(spark, small_dir):
    observed_taxa = read_taxa(f"{small_dir}/survey_counts.parquet")
    known_taxa = set(read_taxa(f"{small_dir}/life_history.parquet"))
    actual = collect_by_key(
        taxonomy.taxon_name_suggestions(spark, small_dir), *TAXON_KEY
    )
    assert {key: row[3:] for key, row in actual.items()} == find_nearest_names(
        observed_taxa, known_taxa, 2
    )


def test_cooccurrence_is_independent_of_block_size(spark, messy_dir):
    folder = SurveyFolder(spark, messy_dir)
    cooccurrence_df = name_cooccurrence(
        folder.metadata, folder.counts, names_per_block=3
    )
    assert_same_rows(
        cooccurrence_df, run_sql(ecology_sql.TAXON_COOCCURRENCE, messy_dir)
    )


@pytest.mark.parametrize("data", ["medium_dir", "messy_dir"])
def test_occupancy_estimates_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    urls = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/survey_counts.parquet").to_pylist():
        if (row["count"] or 0) > 0:
            for depth, level in enumerate(["all", *TAXON_KEY]):
                names = [row[rank] for rank in TAXON_KEY[:depth]] + [None] * (3 - depth)
                urls[level, *names].append(row["sample_url"])
    actual = collect_by_key(
        ecology.approx_taxon_occupancy(spark, data_dir), "level", *TAXON_KEY
    )
    assert {key: row.n_rows for key, row in actual.items()} == {
        k: len(v) for k, v in urls.items()
    }
    for key, row in actual.items():
        assert row.samples == pytest.approx(len(set(urls[key])), rel=0.05)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_zero_fill_with_chunked_taxa_adds_each_absence_once(
    spark, messy_dir, broadcast_bytes
):
    folder = SurveyFolder(spark, messy_dir)
    synthesis_by_url = {
        row.sample_url: row.synthesis_id for row in folder.metadata.collect()
    }
    count_rows = folder.counts.collect()
    observed_keys = {(row.sample_url, row[2:5]) for row in count_rows}
    expected = [
        (*row, False) for row in count_rows if row.sample_url in synthesis_by_url
    ] + [
        (url, synthesis_id, *taxon, None, 0, True)
        for url, synthesis_id in synthesis_by_url.items()
        for taxon in {taxon for _, taxon in observed_keys}
        if (url, taxon) not in observed_keys
    ]
    options = {"taxa_per_list": 2, "broadcast_bytes": broadcast_bytes}
    filled_df = zero_fill(folder.metadata, folder.counts, "count", **options)
    assert Counter(map(tuple, filled_df.collect())) == Counter(expected)


def test_zero_fill_with_explicit_taxa_includes_unobserved_taxon(spark):
    metadata = make_df(spark, "metadata", [sample("u1"), sample("u2")])
    counts = make_df(
        spark, "counts", [count("u1", "seen", 3), count("u1", "unwanted", 1)]
    )
    taxa = make_df(spark, "catalogue", [catalogued("seen"), catalogued("never")])
    filled_df = zero_fill(metadata, counts, "count", taxa).select(
        "sample_url", "species", "count"
    )
    assert sorted(filled_df.collect()) == [
        ("u1", "never", 0),
        ("u1", "seen", 3),
        ("u2", "never", 0),
        ("u2", "seen", 0),
    ]


def test_harmonisation_applies_each_rule_and_is_idempotent(spark, tmp_path):
    catalogue = [
        catalogued("alba", "1"),
        catalogued("alta", "2"),
        catalogued("rubra", "3"),
    ]
    catalogue += [
        catalogued("rubra", " 3.0"),
        catalogued("nigra", "2"),
        catalogued(None, None),
    ]
    cases = {
        (("F", "G", "alba"), 3): ("exact", "alba"),
        (("F", "G", None), None): ("exact", None),
        (("Other", " g", "AL\xa0BA"), 3): ("name", "alba"),
        (("F", "G", "alxa"), 3): ("code", "rubra"),
        (("F", "G", "rübrá"), 2): ("spelling", "rubra"),
        (("F", "G", "alxa"), 2): ("unresolved", "alxa"),
        (("Other", "G", "rubro"), None): ("unresolved", "rubro"),
    }
    counts = [
        count(f"u{i}", taxon, 1, code) for i, (taxon, code) in enumerate(cases)
    ] * 2
    data_dir = write_survey_tables(tmp_path / "in", counts=counts, catalogue=catalogue)
    assert_matches_sql(
        spark, "taxon_harmonisation", data_dir, output_dir=str(tmp_path / "once")
    )
    saved_df = SurveyFolder(spark, str(tmp_path / "once")).counts
    actual_df = (
        saved_df.distinct()
        .orderBy("sample_url")
        .select("original_species", "rule", "species")
    )
    assert actual_df.collect() == [
        (taxon[2], *outcome) for (taxon, _), outcome in cases.items()
    ]
    rerun_rows = JOBS["taxon_harmonisation"](
        spark, str(tmp_path / "once"), catalogue_path=f"{data_dir}/life_history.parquet"
    ).collect()
    assert sum(row.n_rows for row in rerun_rows) == len(counts)
    assert all(row[1:4] == row[5:8] for row in rerun_rows)
