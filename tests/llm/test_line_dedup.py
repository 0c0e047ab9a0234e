"""Test line deduplication against a sequential reference implementation."""

import random

import pytest

from shoalmark.llm import jobs
from shoalmark.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_other_columns_preserved,
    documents,
    stored,
    with_clashing_columns,
)
from tests.support import collect_by_key


def deduplicate_sequentially(rows, width=3):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [i for i, line in enumerate(lines) if line.encode().strip()]
        removed = set()
        for window in zip(*(non_blank[offset:] for offset in range(width))):
            content = tuple(lines[i].encode().strip() for i in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        span_starts = sorted(i for i in removed if i - 1 not in removed)
        span_ends = sorted(i for i in removed if i + 1 not in removed)
        result[doc_id] = (deduped_text, len(removed), list(zip(span_starts, span_ends)))
    return result


def collect_dedup_results(df):
    rows = collect_by_key(df, "doc_id").items()
    return {
        doc_id: (row.text, row.removed_lines, row.removed_spans) for doc_id, row in rows
    }


@pytest.mark.parametrize("width", [1, 3])
def test_random_lines_match_reference(spark, width):
    rng = random.Random(1)
    lines = ["a", "b", "c", "d", "e", "é", " a", "b\r", "", "\t", "ab"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(15)))) for i in range(120)]
    result = collect_dedup_results(
        remove_repeated_lines(documents(spark, rows, 5), width)
    )
    assert result == deduplicate_sequentially(rows, width)


def test_overlapping_windows_merge_into_one_span(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "new\na\nb\n\nc\nd\nend\na\nb")]
    result = collect_dedup_results(remove_repeated_lines(documents(spark, rows)))
    assert result == {1: (rows[0][1], 0, []), 2: ("new\nend\na\nb", 5, [(1, 5)])}


def test_keeps_only_first_occurrence_of_shared_passage(spark):
    rows = [(i, f"own {i}\nterms\nof\nuse") for i in range(2000)]
    deduped = remove_repeated_lines(documents(spark, rows, 7))
    assert deduped.filter("removed_lines != 3").select("doc_id").collect() == [(0,)]


def test_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(950, VERY_LONG_TEXT)] * 2,
        (None, "a\nb\nc"),
        (951, "a\nb\nc"),
    ]
    result = remove_repeated_lines(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    expected = [*EDGE_CASE_ROWS, (950, ""), (950, ""), (None, ""), (951, "a\nb\nc")]
    assert sorted((row[:2] for row in result), key=repr) == sorted(expected, key=repr)
    assert_other_columns_preserved(result[0])


def test_job_matches_reference_on_full_corpus(spark, medium_dir):
    docs = stored(medium_dir, "documents")
    expected = deduplicate_sequentially(zip(docs.doc_id, docs.text))
    assert collect_dedup_results(jobs.deduplicated_lines(spark, medium_dir)) == expected
    assert any(removed for _, removed, _ in expected.values())
