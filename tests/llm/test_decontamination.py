"""Test benchmark decontamination against a reference dynamic-programming edit distance."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoalmark.llm import decontamination, jobs
from shoalmark.llm.cgk import calibrate_embedding
from shoalmark.llm.decontamination import find_contamination
from shoalmark.llm.edit_distance import find_closest_substring
from tests.llm.brute_force import edit_distance
from tests.llm.corpus import (
    EDIT_PATTERNS,
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_other_columns_preserved,
    documents,
    stored,
    with_clashing_columns,
    words,
)
from tests.support import collect_by_key, executed_plans


def make_benchmark_df(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


def search(spark, texts, items, **options):
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    contaminated_df = find_contamination(docs, benchmark, **options).filter(
        "contaminated"
    )
    return dict(contaminated_df.select("doc_id", "matches").collect())


@pytest.mark.parametrize("strip", [3, 4096])
def test_closest_substring_is_exact_and_prefers_earliest_then_shortest(
    monkeypatch, strip
):
    monkeypatch.setattr("shoalmark.llm.edit_distance._STRIP", strip)
    symbols = st.integers(1, 3)

    @settings(database=None, deadline=None)
    @given(st.lists(symbols, min_size=1, max_size=8), st.lists(symbols, max_size=12))
    def check(pattern, text):
        bounds = [
            (start, end) for end in range(len(text) + 1) for start in range(end + 1)
        ]
        best = min(
            (edit_distance(pattern, text[start:end]), start, end)
            for start, end in bounds
        )
        assert find_closest_substring(pattern, text, limit=best[0]) == best
        assert find_closest_substring(pattern, text, limit=best[0] - 1) is None

    check()


def test_repetitions_increase_with_edits_and_recall():
    cases = [(20, 0.9), (5, 0.9), (5, 0.99)]
    repetitions = [len(calibrate_embedding(64, 30, *case)) for case in cases]
    assert repetitions == sorted(set(repetitions))
    assert len(calibrate_embedding(64, 30, 1, 0.99)) == 1


def test_meets_target_recall_across_edit_patterns_and_item_lengths(spark):
    rng = random.Random(2)
    lengths = [
        *range(5, 70),
        *range(10, 70),
        *range(70, 140),
        200,
        320,
        640,
        1000,
        1100,
    ]
    items = [words(length, f"item {i}") for i, length in enumerate(lengths)]
    cases = [(pattern, i) for pattern in EDIT_PATTERNS for i in range(len(items))]
    texts = []
    for pattern, i in cases:
        prefix, suffix = (
            words(30 * (side not in pattern), (i, side)) for side in ("start", "end")
        )
        texts.append(
            prefix + EDIT_PATTERNS[pattern](items[i], lengths[i] // 5, rng) + suffix
        )

    matches = search(spark, texts, items)
    hit_counts = Counter(cases[doc_id][0] for doc_id in matches)
    assert all(
        hit_counts[pattern] >= 0.99 * len(items) for pattern in EDIT_PATTERNS
    ), hit_counts
    for doc_id, ((item_id, edits, start, end),) in matches.items():
        text, item = texts[doc_id], items[item_id]
        assert item_id == cases[doc_id][1]
        assert edits == edit_distance(item, text, anywhere=True)
        assert edits == edit_distance(item, text[start:end])


@pytest.mark.parametrize(
    ("share", "filter_bytes"), [(0.2, 1 << 20), (0.2, 8), (0, 64), (0.4, 4096)]
)
def test_finds_edited_items_without_false_positives(spark, share, filter_bytes):
    rng = random.Random(2)
    items = [words(length, f"item{length}") for length in range(8, 65, 2)]
    texts, distances = [], []
    for i in range(900):
        item = items[i % len(items)]
        edits = rng.choice(
            [0, 1, len(item) // 5, len(item) // 5, len(item) // 3, len(item)]
        )
        prefix, suffix = (words(rng.choice([0, 30]), (i, side)) for side in "ab")
        texts.append(prefix + EDIT_PATTERNS["scattered"](item, edits, rng) + suffix)
        distances.append(edit_distance(item, texts[-1], anywhere=True))

    matches = search(
        spark, texts, items, max_edit_share=share, filter_bytes=filter_bytes
    )
    within_limit = {
        i for i in range(900) if distances[i] <= share * len(items[i % len(items)])
    }
    assert (
        {i for i in within_limit if distances[i] == 0} <= set(matches) <= within_limit
    )
    assert 0.99 * len(within_limit) <= len(matches) < 800
    for i, ((item_id, edits, start, end),) in matches.items():
        assert (item_id, edits) == (i % len(items), distances[i])
        assert edit_distance(items[item_id], texts[i][start:end]) == edits


def test_truncated_items_match_only_within_edit_limit(spark):
    items = [words(length, length) for length in (10, 64, 65, 640)]
    texts = [
        item[: len(item) - len(item) // 5 - extra] for item in items for extra in (0, 1)
    ]
    texts += [item[: len(item) // 2 + 1] for item in items]
    assert search(spark, texts, items) == {
        2 * i: [(i, len(item) // 5, 0, len(texts[2 * i]))]
        for i, item in enumerate(items)
    }


def test_reports_closest_occurrence_and_breaks_ties_by_position(spark):
    item, gap = words(20, "item"), words(100, "gap")
    edited = [*item[:9], "other", *item[10:]]
    texts = [
        edited + gap + item + gap + item,
        gap + edited + gap + edited,
        ["a", "b", "a", "b"],
    ]
    matches = search(spark, texts, [item, ["a", "b"], ["b"]])
    assert matches == {
        0: [(0, 0, 120, 140)],
        1: [(0, 1, 100, 120)],
        2: [(1, 0, 0, 2), (2, 0, 1, 2)],
    }


def test_large_benchmark_uses_single_pass_and_bounded_bloom_filter(spark, monkeypatch):
    filters = []
    build_filter = decontamination.bloom_filter

    def capture_filter(*args):
        filters.append(build_filter(*args))
        return filters[-1]

    monkeypatch.setattr(decontamination, "bloom_filter", capture_filter)
    items = [words(40, f"item {i}") for i in range(3000)]
    texts = [words(200, i) + items[i * 13] * (i % 2) for i in range(200)]
    plan_counts = []
    for count in (30, 3000):
        with executed_plans() as plans:
            matches = search(spark, texts, items[:count], filter_bytes=1 << 20)
        assert matches == {
            i: [(i * 13, 0, 200, 240)] for i in range(1, 200, 2) if i * 13 < count
        }
        plan_counts.append(len(plans))
    assert plan_counts[0] == plan_counts[1]
    assert filters[0].nbytes < filters[1].nbytes == 1 << 20


def test_repeated_words_do_not_cause_join_explosion(spark, monkeypatch):
    join_counts = []
    find_candidates = decontamination._candidates

    def count_collisions(suspects, index):
        join_counts.append(
            suspects.selectExpr("inline(keys)").join(index, "key").count()
        )
        return find_candidates(suspects, index)

    monkeypatch.setattr(decontamination, "_candidates", count_collisions)
    texts = [["x", *["la"] * 3000], ["la"] * 2500 + ["end"], ["la"] * 39]
    assert search(spark, texts, [["la"] * 50, ["la"] * 49 + ["end"]]) == {
        0: [(0, 0, 1, 51), (1, 1, 1, 50)],
        1: [(0, 0, 0, 50), (1, 0, 2451, 2501)],
    }
    assert join_counts[0] < sum(map(len, texts))


def test_ignores_case_and_punctuation_but_respects_document_boundaries(spark):
    item = words(20, "item", "bb")
    halves = " ".join(item[:10]), " ".join(item[10:])
    rows = [
        (1, "«" + ",\n".join(item).replace("ö", "Ö").title() + "!»"),
        *enumerate(halves, 2),
    ]
    docs = documents(spark, rows, 1).sortWithinPartitions("doc_id")
    result = find_contamination(docs, make_benchmark_df(spark, [(7, " ".join(item))]))
    assert result.filter("contaminated").select(
        "doc_id", "matches.item_id"
    ).collect() == [(1, [7])]


def test_edge_case_rows_items_and_clashing_columns(spark):
    suffix = " ".join(VERY_LONG_TEXT.split()[-30:])
    duplicate_text = dict(EDGE_CASE_ROWS)[907]
    long_item = " ".join(words(100, "unseen") + VERY_LONG_TEXT.split()[500:10_500])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, suffix),
        (4, suffix),
        (None, duplicate_text),
        (5, long_item),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = find_contamination(
        docs, with_clashing_columns(make_benchmark_df(spark, items))
    ).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    hits = [
        (row.doc_id, [m.item_id for m in row.matches])
        for row in result
        if row.contaminated
    ]
    assert sorted(hits) == [(905, [4, 5]), (907, [None]), (907, [None])]
    assert_other_columns_preserved(result[0], "matches")


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    )
    assert result.select("contaminated").distinct().collect() == [(False,)]


def test_job_finds_verbatim_items_in_full_corpus(spark, medium_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    docs, items = stored(medium_dir, "documents"), stored(medium_dir, "benchmark")
    items = dict(zip(items.item_id, map(normalize, items.text)))
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in zip(docs.doc_id, map(normalize, docs.text))
    }
    result = collect_by_key(jobs.benchmark_contamination(spark, medium_dir), "doc_id")
    assert {
        i: [match.item_id for match in row.matches] for i, row in result.items()
    } == expected
    assert any(expected.values())
