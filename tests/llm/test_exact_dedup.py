"""Test exact deduplication against the reference SQL, including hot key handling."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shoalmark.llm import exact_dedup, jobs, jobs_sql
from shoalmark.llm.exact_dedup import drop_exact_duplicates
from shoalmark.llm.tables import DOCUMENTS
from shoalmark.sources.tables import MissingColumnsError
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_other_columns_preserved,
    documents,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, run_sql

WHITESPACE_VARIANT_ROWS = list(
    enumerate(["a b", "a  b", "a\tb", "a \r\n\x0b\x0cb", " a b", "a b ", "a b", "A b"])
)
HOT_KEY_ROWS = [(1000 + i, "same" + " " * (1 + i % 3) + "text") for i in range(3000)]


def assert_matches_sql(spark, data_dir):
    expected = run_sql(jobs_sql.EXACT_DUPLICATE_GROUPS, data_dir)
    assert_same_rows(jobs.exact_duplicate_groups(spark, data_dir), expected)


def test_job_matches_sql_on_full_corpus(spark, medium_dir):
    assert_matches_sql(spark, medium_dir)


@pytest.mark.parametrize(
    "crowd", [[], HOT_KEY_ROWS, [(None, "no ids")] * 900, [(7, "one row")] * 900]
)
def test_edge_case_rows_with_hot_key(spark, tmp_path, crowd):
    rows = [
        *EDGE_CASE_ROWS,
        *WHITESPACE_VARIANT_ROWS,
        (950, VERY_LONG_TEXT + "!"),
        (951, VERY_LONG_TEXT),
        *crowd,
    ]
    assert_matches_sql(spark, write_corpus(tmp_path, documents=rows))


def test_groups_match_in_memory_grouping(spark):
    rng, groups = random.Random(0), defaultdict(list)
    texts = (
        "".join(rng.choices("aé \t\n\xa0", k=rng.randrange(6))) for _ in range(900)
    )
    rows = list(enumerate(texts))
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text)].append(doc_id)
    assert collect_by_key(
        exact_dedup.exact_duplicates(documents(spark, rows)), "doc_id"
    ) == {
        doc_id: (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_rejects_missing_text_column_but_accepts_null_texts(spark, tmp_path):
    table_dir = tmp_path / "documents.parquet"
    table_dir.mkdir()
    for name, text in (("whole", "some text"), ("nulls", None)):
        rows = [{"doc_id": i, "text": text} for i in range(100)]
        table = pa.Table.from_pylist(rows, to_arrow_schema(DOCUMENTS.schema))
        pq.write_table(table, table_dir / f"{name}.parquet")
    assert jobs.exact_duplicate_groups(spark, str(tmp_path)).filter("kept").count() == 2
    pq.write_table(table.drop_columns("text"), table_dir / "without text.parquet")
    with pytest.raises(
        MissingColumnsError, match="without.*text.parquet lacks columns: text$"
    ):
        jobs.exact_duplicate_groups(spark, str(tmp_path))


def test_hot_key_is_split_for_sorting_and_merged_into_one_group(spark):
    groups = exact_dedup._group_duplicates(
        documents(spark, HOT_KEY_ROWS + WHITESPACE_VARIANT_ROWS)
    ).filter("doc_id >= 1000")
    assert groups.select("piece").distinct().count() >= 4
    assert groups.select("keep_id", "group_size").distinct().collect() == [(1000, 3000)]
    assert groups.filter("kept").count() == 1


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) * 0)
    rows = [(i, f"an opening that they all share, {i % 3}") for i in range(600)]
    result = collect_by_key(
        exact_dedup.exact_duplicates(documents(spark, rows)), "doc_id"
    )
    assert all(
        row[1:4] == (doc_id % 3, 200, doc_id < 3) for doc_id, row in result.items()
    )


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    docs = with_clashing_columns(
        documents(spark, [*WHITESPACE_VARIANT_ROWS, (0, "a b"), (9, None), (None, "")])
    )
    deduped = collect_by_key(drop_exact_duplicates(docs), "doc_id")
    assert set(deduped) == {0, 4, 5, 6, 7, 9}
    assert deduped[9].text is None
    assert_other_columns_preserved(deduped[0])
