"""Test the Merkle manifest against reference trees built level by level in pure Python."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, reverse

from shoalmark.llm import jobs, merkle_tree
from shoalmark.llm.manifest import (
    build_manifest,
    find_unlisted_documents,
    verify_documents,
)
from shoalmark.llm.tables import DOCUMENTS, read
from tests.llm.brute_force import build_expected_manifest
from tests.llm.corpus import EDGE_CASE_ROWS, with_clashing_columns, write_corpus
from tests.support import collect_by_key


def make_document_rows(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (7 * i % 10_007, f"text {i}", "aa", source, 6)
        for i, source in enumerate(sources)
    ]


def table(spark, folder, rows):
    return read(spark, write_corpus(folder, documents=rows), DOCUMENTS).repartition(3)


def assert_matches_brute_force(manifest, rows, arity=3):
    actual = [
        (*row[:5], [(before.hex(), after.hex()) for before, after in row.proof])
        for row in manifest.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        build_expected_manifest(rows, arity), key=repr
    )


@pytest.mark.parametrize(
    ("sizes", "arity"),
    [
        ({"only": 1}, 3),
        ({None: 4}, 3),
        ({"hot": 2500, "": 1, None: 2, "￿": 3, "\U0001f41f": 730, "Z": 729, "é": 1}, 3),
        ({f"site {i}": 1 + i % 2 for i in range(800)}, 3),
        ({"a": 1025, "b": 1, "c": 5}, 2),
    ],
    ids=["one leaf", "one source", "uneven sources", "many sources", "binary"],
)
def test_digests_and_proofs_match_brute_force(spark, tmp_path, sizes, arity):
    docs = table(spark, tmp_path, make_document_rows(sizes))
    manifest = build_manifest(docs, arity)
    assert_matches_brute_force(manifest, make_document_rows(sizes), arity)
    computed_root = merkle_tree.compute_root_from_proof(col("leaf"), col("proof"))
    assert manifest.filter(~computed_root.eqNullSafe(col("root"))).isEmpty()


def test_edge_case_rows_and_clashing_columns(spark, tmp_path):
    rows = [
        (*row, None, (None, "web")[i % 3 > 0], None)
        for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    docs = with_clashing_columns(table(spark, tmp_path, rows))
    manifest = build_manifest(docs)
    assert_matches_brute_force(manifest, rows)
    verified = verify_documents(manifest.withColumn("change", lit("mine")), docs)
    assert [row.verified for row in verified.collect()] == [True] * len(rows)


def test_detects_modified_missing_and_added_documents_and_forged_proofs(
    spark, tmp_path
):
    rows = [(i, f"text {i}", "aa", f"site {i % 2}", 6) for i in range(12)]
    rows += [(11, "same id", "aa", "site 0", 7)]
    manifest_path = str(tmp_path / "manifest")
    original_dir = write_corpus(tmp_path / "then", documents=rows)
    jobs.dataset_manifest(spark, original_dir).write.parquet(manifest_path)

    current_rows = [
        (0, "text 0!", "aa", "site 0", 6),
        (1, "text 1", None, "site 1", 6),
        *rows[3:12],
    ]
    current_rows += [
        (11, "same id, edited", "aa", "site 0", 7),
        (99, "new", "aa", "site 0", 3),
    ]
    data_dir = write_corpus(tmp_path / "now", documents=current_rows)
    result = jobs.dataset_manifest(
        spark, data_dir, verify_against=manifest_path
    ).collect()
    failed = sorted(
        (row.doc_id, row.folded_root is None) for row in result if not row.verified
    )
    assert (len(result), failed) == (
        13,
        [(0, False), (1, False), (2, True), (11, False)],
    )

    manifest = spark.read.parquet(manifest_path)
    docs = read(spark, data_dir, DOCUMENTS)
    assert sorted(
        collect_by_key(find_unlisted_documents(manifest, docs), "doc_id")
    ) == [0, 1, 11, 99]
    forged = manifest.withColumn("proof", reverse("proof"))
    assert verify_documents(forged, docs).filter("verified").isEmpty()


def test_pointer_doubling_bounds_join_count_and_ancestor_skew(
    spark, tmp_path, monkeypatch
):
    max_group_sizes = []

    def spy_on_join(name):
        original_join = getattr(merkle_tree, name)

        def join_spy(rows, lookup, keys, how, *salt):
            max_group_sizes.append(
                rows.groupBy(*keys, *salt).count().agg(F.max("count")).first()[0]
            )
            return original_join(rows, lookup, keys, how, *salt)

        monkeypatch.setattr(merkle_tree, name, join_spy)

    spy_on_join("join_on")
    spy_on_join("salted_join")
    manifest = build_manifest(table(spark, tmp_path, make_document_rows({"hot": 7000})))
    assert len(manifest.first().proof) == 9
    assert len(max_group_sizes) == 4
    assert max(max_group_sizes) < 200
