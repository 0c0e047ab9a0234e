"""Test near deduplication against an all-pairs comparison, and check SetSketch properties."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, explode

from shoalmark.llm import crowds, jobs, jobs_sql, near_dedup, setsketch
from shoalmark.llm.near_dedup import drop_near_duplicates, near_duplicates
from shoalmark.llm.similarity import SimilarityConfig
from shoalmark.llm.words import RaggedArray, mix64
from shoalmark.operators.components import connected_components
from tests.llm.brute_force import compare_all_pairs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_other_columns_preserved,
    documents,
    generate_templated_pages,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, collect_by_key, run_sql


def compute_sketches(*sets):
    hashes = mix64(np.concatenate([np.array(members, np.uint64) for members in sets]))
    return setsketch.sketch(RaggedArray.of_sizes(hashes, list(map(len, sets))))


def test_merged_sketches_equal_sketch_of_union():
    small, large, union, empty = compute_sketches(
        range(3), range(2, 5000), range(5000), []
    )
    assert np.array_equal(setsketch.merge(small, large), union)
    assert np.array_equal(setsketch.merge(small, empty), small)
    assert np.array_equal(compute_sketches([2, 0, 1, 1])[0], small)


@pytest.mark.parametrize(
    ("size", "shift", "other_size"), [(20, 2, 20), (400, 0, 340), (300, 150, 450)]
)
def test_jaccard_mle_is_unbiased_and_as_precise_as_match_rate(size, shift, other_size):
    overlap = min(size - shift, other_size)
    true_jaccard = overlap / (size + other_size - overlap)
    estimates = []
    match_rates = []
    for start in range(0, 300_000, 1000):
        a, b = compute_sketches(
            start + np.arange(size), start + shift + np.arange(other_size)
        )
        estimates += [
            *setsketch.estimate_jaccard(a, size, b[None], np.array([other_size]))
        ]
        match_rates.append(np.mean(a == b))
    assert np.mean(match_rates) == pytest.approx(true_jaccard, abs=0.006)
    assert np.mean(estimates) == pytest.approx(true_jaccard, abs=0.006)
    assert np.std(estimates) < 1.05 * np.std(match_rates)


def generate_near_duplicates(count, seed, max_edits):
    rng = random.Random(seed)
    original = words(150, seed)
    for i in range(count):
        edited = original.copy()
        for pos in rng.sample(range(150), rng.randint(0, max_edits)):
            edited[pos] = f"edit{i}"
        yield " ".join(edited)


@pytest.mark.parametrize(("percent", "block_size"), [(85, 256), (85, 4), (80, 16)])
def test_groups_match_all_pairs_comparison(spark, percent, block_size):
    chain_words = words(400, "chain")
    texts = [
        *generate_near_duplicates(90, 1, 5),
        *generate_near_duplicates(40, 2, 4),
        *generate_near_duplicates(10, 3, 12),
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 7)]
    texts += [
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
        "",
        " ",
    ]
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    config = SimilarityConfig(
        percent / 100, block_size=block_size, block_tokens=64 * block_size
    )
    result = collect_by_key(near_duplicates(documents(spark, rows), config), "doc_id")
    assert result == compare_all_pairs(rows, percent)


def test_matches_pairs_at_threshold_but_not_below(spark):
    rows = []
    for pair in range(300):
        tokens = words(104, pair)
        rows += [
            (2 * pair, " ".join(tokens)),
            (2 * pair + 1, " ".join(tokens[: 89 - pair % 2])),
        ]
    duplicates = near_duplicates(documents(spark, rows), SimilarityConfig(0.85)).filter(
        "NOT kept"
    )
    assert sorted(collect_by_key(duplicates, "doc_id")) == list(range(1, 600, 4))


def test_members_of_same_component_are_not_compared_again(spark):
    members = spark.range(1000).selectExpr(
        *("0 AS parent", "0 AS cell", "id AS node", "if(id < 3, id, 3) AS label"),
        *("5 AS n_shingles", "array(7L) AS tokens", "array(0, 5) AS bounds"),
    )
    tiles = crowds._tiles(
        members, crowds._plan_cell_layout(members, SimilarityConfig(block_tokens=20))
    )
    assert tiles.filter("label = 3").count() == 997
    assert tiles.groupBy("low", "high").count().filter("count > 30").isEmpty()


@pytest.fixture
def work(monkeypatch):
    """Count neighbourhood ``members``, their text lookups (``visits``) and nodes in ``tiles``."""
    counts = Counter()
    fetch_texts = near_dedup._visitors
    find_edges = crowds._links_in

    def count_visits(docs, members, neighbourhoods):
        texts_df = fetch_texts(docs, members, neighbourhoods)
        counts.update(
            members=members.count(), visits=texts_df.select(explode("visits")).count()
        )
        return texts_df

    def count_tile_rows(tiles, similarity):
        counts["tiles"] += tiles.count()
        return find_edges(tiles, similarity)

    monkeypatch.setattr(near_dedup, "_visitors", count_visits)
    monkeypatch.setattr(crowds, "_links_in", count_tile_rows)
    return counts


@pytest.mark.parametrize("crowd", ["near copies", "one template"])
def test_hot_bucket_cost_is_linear_in_size(spark, work, crowd):
    texts = list(generate_near_duplicates(600, 4, 4))
    if crowd == "one template":
        template = words(120, "template")
        texts = [" ".join(template + words(40 + i % 2, i // 2)) for i in range(600)]
    result = near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(0.85, block_size=32)
    )
    assert collect_by_key(result, "doc_id") == compare_all_pairs(
        list(enumerate(texts)), 85
    )
    assert work["tiles"] <= work["members"] / 10


def test_templated_pages_with_common_values_avoid_all_pairs_comparison(spark, work):
    tile_row_counts = []
    for count in (750, 3000):
        pages = list(generate_templated_pages(count))
        pages += [re.sub(r"value\d", "value0", page, count=6) for page in pages[:30]]
        rows = list(enumerate(pages))
        config = SimilarityConfig(0.85, block_size=32, block_tokens=17 * 48)
        result = collect_by_key(
            near_duplicates(documents(spark, rows), config), "doc_id"
        )
        assert result == compare_all_pairs(rows, 85)
        assert work["visits"] <= 4 * len(rows)
        tile_row_counts.append(work.pop("tiles"))
        work.clear()
    assert sum(not row.kept for row in result.values()) >= 30
    assert tile_row_counts[1] < 3**2 * tile_row_counts[0]


@pytest.mark.parametrize(
    ("percent", "block_tokens"), [(60, 40), (85, 100), (80, 1 << 16)]
)
def test_hot_bucket_search_alone_recovers_all_components(spark, percent, block_tokens):
    texts = [
        *generate_templated_pages(250, fields=6, values=9),
        *generate_near_duplicates(40, 5, 9),
        "a b",
        "a b c",
    ]
    texts += [" ".join(words(60, "nested")[:size]) for size in (5, 6, 20, 23, 40, 60)]
    texts = [
        " ".join(word for i, word in enumerate(t.split()) if i % 25 < 16) for t in texts
    ]
    expected = compare_all_pairs(list(enumerate(texts)), percent)
    rows = [(0, i, i, expected[i][1], text) for i, text in enumerate(texts)]
    members = spark.createDataFrame(
        rows, ["crowd", "node", "label", "n_shingles", "text"]
    )
    config = SimilarityConfig(percent / 100, block_tokens=block_tokens)
    edges = crowds.find_cross_group_edges(members, config)
    groups = (
        connected_components(edges)
        .groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    result = {
        node: min(nodes) for _, nodes in groups for node in nodes if node != min(nodes)
    }
    assert result == {
        i: min_id for i, _, min_id, is_kept in expected.values() if not is_kept
    }


def test_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (950, VERY_LONG_TEXT + " and more"),
        (None, VERY_LONG_TEXT),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = near_duplicates(docs).collect()
    assert len(result) == len(rows)
    dropped = {(row.doc_id, row.component_id) for row in result if not row.kept}
    assert dropped == {(907, 907), (950, 905), (None, 905)}
    assert {row.doc_id for row in result if row.n_shingles == 0} == {
        900,
        901,
        902,
        None,
    }
    deduped = drop_near_duplicates(docs).collect()
    assert sorted((row[:2] for row in deduped), key=repr) == sorted(
        set(EDGE_CASE_ROWS), key=repr
    )
    assert_other_columns_preserved(deduped[0])


def test_job_matches_sql_on_full_corpus(spark, medium_dir):
    expected = run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
    assert_same_rows(jobs.near_duplicate_groups(spark, medium_dir), expected)
