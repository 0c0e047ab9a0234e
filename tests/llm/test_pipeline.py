"""Tests for each corpus pipeline stage and for invariants shared by all corpus jobs."""

import random

import pytest

import corpus_pipeline
from shoalmark import cli, llm
from shoalmark.cluster.scratch import stage
from shoalmark.llm import jobs, recipe
from shoalmark.llm.near_dedup import near_duplicates
from shoalmark.llm.tables import DOCUMENTS, read
from tests.llm.brute_force import compare_all_pairs
from tests.llm.corpus import (
    EDIT_PATTERNS,
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    generate_text,
    generate_templated_pages,
    with_clashing_columns,
    words,
    write_corpus,
)
from tests.support import collect_by_key, executed_plans

JOBS = cli.discover_jobs([jobs])


def make_document(doc_id, text, lang="aa"):
    return doc_id, text, lang, "web", text and len(text) or None


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    footer = generate_text(36, "footer")
    benchmark_item = generate_text(30, "item")
    single_line = generate_text(200, "line", per_line=200)
    clean_texts = {i: generate_text(120, i, ("aa", "bb")[i % 2]) for i in range(40)}
    rows = [
        make_document(i, text, ("aa", "bb")[i % 2]) for i, text in clean_texts.items()
    ]
    dirty_texts = {
        50: "1234 5678",
        51: f"{generate_text(50, 51)}\n{footer}",
        52: f"{generate_text(50, 52)}\n{footer}",
        53: clean_texts[0],
        54: single_line,
        55: single_line + " kalo",
        56: f"{generate_text(50, 56)} {benchmark_item.upper()} {generate_text(50, 57)}",
    }
    rows += [make_document(*row) for row in dirty_texts.items()]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_item)])

    docs = read(spark, data_dir, DOCUMENTS)
    removed = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(transform(spark, docs, data_dir))
        assert docs.dtypes == before.dtypes
        removed[name] = (
            collect_by_key(before, "doc_id").keys()
            - collect_by_key(docs, "doc_id").keys()
        )
    assert removed == {
        "language_id": {50},
        "line_dedup": {53},
        "near_dedup": {55},
        "decontamination": {56},
    }

    result = collect_by_key(docs, "doc_id")
    assert (result[51].text, result[52].text) == (
        dirty_texts[51],
        generate_text(50, 52),
    )
    assert all(result[doc_id].text == text for doc_id, text in clean_texts.items())
    assert all(row.n_chars == len(row.text) for row in result.values())
    assert (
        collect_by_key(corpus_pipeline.run(spark, data_dir), "doc_id").keys()
        == result.keys()
    )


def test_pipeline_removes_templated_duplicates_and_edited_benchmark_items(
    spark, tmp_path
):
    rng = random.Random(0)
    pages = list(enumerate(generate_templated_pages(400)))
    items = [
        words(length, f"item {i}") for i, length in enumerate([15, 64, 65, 300] * 9)
    ]
    edits = [edit for edit in EDIT_PATTERNS.values() for _ in range(4)]
    leaks = [edit(item, len(item) // 5, rng) for edit, item in zip(edits, items)]
    leaks = [" ".join(leak + words(300, i)) for i, leak in enumerate(leaks)]
    partial_matches = [
        item[: len(item) // 2] + words(300, -1 - i) for i, item in enumerate(items)
    ]
    partial_matches = list(map(" ".join, partial_matches))
    rows = [
        make_document(*row)
        for row in (*pages, *enumerate(leaks, 1000), *enumerate(partial_matches, 2000))
    ]
    benchmark = enumerate(map(" ".join, items))
    packed = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, benchmark=benchmark)
    )
    deduped_ids = {
        doc_id
        for doc_id, _, _, is_kept in compare_all_pairs(pages, 80).values()
        if is_kept
    }
    assert len(deduped_ids) < len(pages)
    assert collect_by_key(packed, "doc_id").keys() == deduped_ids | set(
        range(2000, 2000 + len(partial_matches))
    )


def test_rejects_corpus_without_language_labels(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[make_document(1, generate_text(50, 1), lang=None)]
    )
    with pytest.raises(ValueError, match="no language can be learned"):
        corpus_pipeline.run(spark, data_dir)


def test_operators_preserve_session_config_and_jobs_only_set_missing_keys(spark):
    session = spark.newSession()
    overridden_key, unset_key = recipe.SESSION_SETTINGS
    session.conf.set(overridden_key, "1m")
    initial_conf = session.conf.getAll
    near_duplicates(documents(session, [(1, "a"), (2, "a")])).collect()
    assert session.conf.getAll == initial_conf
    recipe.configure_session(session)
    assert session.conf.getAll == initial_conf | {
        unset_key: recipe.SESSION_SETTINGS[unset_key]
    }


@pytest.mark.parametrize(
    ("name", "surviving_rows"),
    [
        ("language_id", 7),
        ("line_dedup", 14),
        ("near_dedup", 13),
        ("decontamination", 14),
    ],
)
def test_stage_handles_edge_case_rows_and_clashing_columns(
    spark, tmp_path, name, surviving_rows
):
    rows = [
        make_document(*row, lang="aa" if row[0] in (905, 907, 908) else None)
        for row in EDGE_CASE_ROWS
    ]
    rows += [make_document(i, generate_text(300, i, "bb"), "bb") for i in range(5)]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(None, None)])
    docs = with_clashing_columns(read(spark, data_dir, DOCUMENTS))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    assert result.count() == surviving_rows + 5
    assert_other_columns_preserved(result.first())


def test_packing_stage_handles_edge_case_rows_and_clashing_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=EDGE_CASE_ROWS)
    docs = with_clashing_columns(read(spark, data_dir, DOCUMENTS))
    packed = corpus_pipeline.pack_into_sequences(spark, docs, data_dir)
    assert packed.filter("piece = 0").count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "job", [*JOBS.values(), corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "exact_duplicate_groups", "url_verdicts"]
)
def test_jvm_only_jobs_use_no_python_udfs(spark, small_dir, name):
    with executed_plans() as plans:
        JOBS[name](spark, small_dir).collect()
    assert plans
    assert not any(
        marker in plan for plan in plans for marker in ("Python", "Arrow", "Pandas")
    )


def test_cli_exposes_corpus_jobs():
    parser = cli.build_parser([jobs], llm)
    args = parser.parse_args(["near_duplicate_groups", "corpus", "--threshold", "0.9"])
    assert (args.job, args.threshold) == (jobs.near_duplicate_groups, 0.9)
