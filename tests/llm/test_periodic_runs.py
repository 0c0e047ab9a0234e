"""Tests for periodic run detection against a brute-force search of all periods and positions."""

import random
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoalmark.llm import jobs
from shoalmark.llm.periodic_runs import collapse_runs
from shoalmark.llm.run_tiles import Tiling, z_function
from tests.llm.brute_force import find_periodic_runs, words_left
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_other_columns_preserved,
    documents,
    stored,
    with_clashing_columns,
    words,
)
from tests.support import collect_by_key


def nested_loops(seed):
    """Generate words from a small vocabulary with nested, randomly truncated repetitions."""
    rng, tokens = random.Random(seed), []
    while len(tokens) < 150:
        tokens += rng.choices("abc", k=rng.randint(0, 3))
        phrase = tokens[-rng.choice([1, 2, 3, 5, 7, 16, 33]) :]
        tokens += (phrase * 12)[: rng.randint(0, 70)]
    return tokens


def fibonacci_words(count):
    previous, current = ["b"], ["a"]
    while len(current) < count:
        previous, current = current, current + previous
    return current[:count]


def assert_matches_brute_force(row, text, min_length=12):
    tokens = text.encode().split()
    expected = find_periodic_runs(tokens, min_length)
    assert row.runs == expected
    assert row.collapsed_text.encode().split() == words_left(tokens, expected)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=40))
def test_z_function_matches_brute_force(symbols):
    prefix_lengths = [
        max(
            size
            for size in range(len(symbols) + 1)
            if symbols[i : i + size] == symbols[:size]
        )
        for i in range(len(symbols))
    ]
    assert z_function(symbols) == prefix_lengths


@pytest.mark.parametrize(
    ("tiling", "spread_bytes"),
    [
        (Tiling(), 1 << 20),
        (Tiling(12, 5), 330),
        (Tiling(2, 1), 1 << 20),
        (Tiling(31, 17), 0),
    ],
)
def test_runs_match_brute_force_for_any_tiling(spark, tiling, spread_bytes):
    texts = [
        *map(nested_loops, range(300)),
        fibonacci_words(1500),
        words(500, "no loop"),
    ]
    texts += [words(period, 1) * 2 for period in (5, 6, 31, 32, 33, 255, 256, 700)]
    texts += [["a"] * count for count in (1, 2, 11, 12, 13, 1000)]
    texts = [" ".join(text) for text in texts]
    result = collapse_runs(
        documents(spark, enumerate(texts)), tiling, spread_bytes
    ).collect()
    assert len(result) == len(texts)
    for row in result:
        assert_matches_brute_force(row, texts[row.doc_id], tiling.min_length)


def test_collapse_preserves_whitespace_of_remaining_words(spark):
    text = " Title\n\n" + "né  buy\tnow\n" * 5 + "né Buy it\r\n"
    row = collapse_runs(documents(spark, [(1, text)])).first()
    assert row.runs == [(1, 3, 16)]
    assert row.collapsed_text == " Title\n\nné  buy\tnow Buy it\r\n"


def test_time_and_fragment_count_are_subquadratic_for_single_repeated_word():
    tiling, cpu_seconds = Tiling(), []
    for count in (4_000, 32_000):
        batch = pa.record_batch(
            {"id_order": [1], "text_hash": [2], "text": ["a " * count]}
        )
        start = time.process_time()
        fragments = pa.Table.from_batches(tiling.fragments(tiling.tiles([batch])))
        cpu_seconds.append(time.process_time() - start)
        assert fragments["period"].to_pylist() == [1] * (count // tiling.core_words + 1)
    assert cpu_seconds[1] < 30 * cpu_seconds[0]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    num_words = len(VERY_LONG_TEXT.split())
    run_text = "on and " * 8
    periodic_rows = [
        (950, f"{VERY_LONG_TEXT} {VERY_LONG_TEXT}"),
        (None, run_text),
        (908, run_text),
        (908, run_text),
    ]
    docs = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, *periodic_rows]))
    result = collapse_runs(docs).collect()
    unchanged = [(row.doc_id, row.collapsed_text) for row in result if not row.runs]
    assert sorted(unchanged, key=repr) == sorted(EDGE_CASE_ROWS, key=repr)
    changed = [(row.doc_id, row.runs, row.collapsed_text) for row in result if row.runs]
    assert sorted(changed, key=repr) == [
        *[(908, [(0, 2, 16)], "on and ")] * 2,
        (950, [(0, num_words, 2 * num_words)], VERY_LONG_TEXT),
        (None, [(0, 2, 16)], "on and "),
    ]
    assert_other_columns_preserved(result[0], "runs")


def test_job_matches_brute_force_on_full_corpus(spark, small_dir):
    docs = stored(small_dir, "documents")
    result = jobs.collapsed_loops(spark, small_dir)
    result = collect_by_key(result, "doc_id")
    for doc_id, text in zip(docs.doc_id, docs.text):
        assert_matches_brute_force(result[doc_id], text)
