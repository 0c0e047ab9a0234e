"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoalmark.cluster import files
from shoalmark.cluster.scratch import get_application_dir
from shoalmark.sources.tables import MissingColumnsError
from shoalmark.streaming import transitions
from tests.builders import (
    TABLES,
    count,
    append_file,
    make_df,
    length,
    make_messy_survey,
    make_revision,
    sample,
    uploaded,
)
from tests.support import (
    JOBS,
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    run_sql,
    settings,
    get_reference_sql,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = ("count_uploads", "length_uploads", "revisions")


def initialise_input_folder(folder, metadata, catalogue):
    append_file(folder, "metadata", metadata)
    append_file(folder, "catalogue", catalogue)
    for kind in STREAMED_TABLES:
        (folder / f"{TABLES[kind].name}.parquet").mkdir()
    return str(folder)


def delete_last_commit(output_dir):
    """Delete the latest commit to simulate a crash between writing and committing a micro-batch."""
    last_commit = max(
        output_dir.glob("progress/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_handles_late_data_restarts_and_batch_replay(spark, tmp_path, name):
    survey = make_messy_survey(seed=3)
    data_dir = initialise_input_folder(
        tmp_path / "in", survey["metadata"], survey["catalogue"]
    )
    options = {"output_dir": str(tmp_path / "out"), "files_per_batch": 1}
    JOBS[name](spark, data_dir, **options).collect()

    for kind in STREAMED_TABLES:
        append_file(data_dir, kind, survey[kind][0::3])
        append_file(data_dir, kind, survey[kind][1::3])
    assert_matches_sql(spark, name, data_dir, **options)

    delete_last_commit(tmp_path / "out")
    for kind in STREAMED_TABLES:
        append_file(data_dir, kind, survey[kind][2::3])
    assert_matches_sql(spark, name, data_dir, **options)
    assert_matches_sql(spark, name, data_dir, **options)


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    data_dir = initialise_input_folder(tmp_path / "in", [sample("u1")], [])
    options = {"output_dir": str(tmp_path / "out")}
    append_file(data_dir, "count_uploads", [uploaded(count("u1", "a", 1), 1, 100)])
    JOBS["stream_count_ingest"](spark, data_dir, **options)
    append_file(data_dir, "count_uploads", [uploaded(count("u1", "a", 1), 2, 1)])
    os.utime(tmp_path / "in" / "count_uploads.parquet" / "part-1.parquet", (1e9, 1e9))
    assert_matches_sql(spark, "stream_count_ingest", data_dir, **options)


def test_campaign_with_no_remaining_samples_is_removed(spark, tmp_path):
    data_dir = initialise_input_folder(
        tmp_path / "in", [sample("u1"), sample("u2", campaignid="B")], []
    )
    job = JOBS["stream_metadata_format"]
    options = {"output_dir": str(tmp_path / "out")}
    assert sorted(job(spark, data_dir, **options).collect()) == [
        ("A", 1, 100),
        ("B", 1, 100),
    ]
    append_file(
        data_dir, "revisions", [make_revision("u2", 1, 1, campaignid="A", status=None)]
    )
    assert job(spark, data_dir, **options).collect() == [("A", 2, 50)]


def test_stream_fails_to_start_with_missing_column(spark, tmp_path):
    data_dir = initialise_input_folder(tmp_path / "in", [], [])
    incomplete_df = make_df(spark, "length_uploads", []).drop("number")
    incomplete_df.write.mode("append").parquet(f"{data_dir}/length_uploads.parquet")
    with pytest.raises(MissingColumnsError, match="number"):
        JOBS["stream_oversize_alerts"](spark, data_dir)


def test_stream_casts_column_types(spark, tmp_path):
    data_dir = initialise_input_folder(tmp_path / "in", [], [])
    row = sample("u1", site="x", latitude_dd=-32.5, successful_count=True, boat="B")
    metadata_path = f"{data_dir}/survey_metadata.parquet/part-0.parquet"
    pq.write_table(pa.Table.from_pylist([row]), metadata_path)
    assert JOBS["stream_metadata_format"](spark, data_dir).collect() == [("A", 1, 100)]


def test_partially_written_scores_table_is_ignored(spark, tmp_path):
    data_dir = initialise_input_folder(tmp_path / "in", [sample("u1")], [])
    (tmp_path / "out" / "metadata_format.parquet" / "_temporary").mkdir(parents=True)
    scores_df = JOBS["stream_metadata_format"](
        spark, data_dir, output_dir=str(tmp_path / "out")
    )
    assert scores_df.collect() == [("A", 1, 100)]


def test_single_key_batch_reads_only_its_partition(spark, tmp_path):
    data_dir = initialise_input_folder(tmp_path / "in", [], [])
    name = "stream_unknown_taxa"
    initial_rows = [uploaded(count("u1", str(i), 1), 1, 1) for i in range(40)]
    append_file(data_dir, "count_uploads", initial_rows)
    JOBS[name](spark, data_dir, output_dir=str(tmp_path / "out"))

    # The files of all other partitions are deliberately corrupted, so reading one would fail.
    output_files = list(tmp_path.glob("out/unknown_taxa_details/*/*/*.parquet"))
    other_files = [
        path
        for path in output_files
        if "7" not in pq.read_table(path)["species"].to_pylist()
    ]
    assert len(other_files) == len(output_files) - 1 > 1
    for path in other_files:
        path.write_text("not a table")
    append_file(data_dir, "count_uploads", [uploaded(count("u2", "7", 1), 7, -90)])
    assert_matches_sql(spark, name, data_dir, output_dir=str(tmp_path / "out"))


@pytest.mark.parametrize(
    "name", ["stream_upload_reconciliation", "stream_metadata_format"]
)
def test_late_batch_with_many_keys_does_not_scan_output_tables(spark, tmp_path, name):
    urls = [f"u{i}" for i in range(1500)]
    options = {"output_dir": str(tmp_path / "stored")}
    data_dir = initialise_input_folder(tmp_path / "in", map(sample, urls), [])
    append_file(
        data_dir,
        "count_uploads",
        [uploaded(count("u", "a", 2), i, 9) for i in range(1500)],
    )
    JOBS[name](spark, data_dir, **options)

    late_rows = [uploaded(length("u", "a", 1.0, i % 3), i, -90) for i in range(1000)]
    append_file(data_dir, "length_uploads", late_rows)
    invalid_revisions = [
        make_revision(urls[i], -i, -90, status=None) for i in range(1000)
    ]
    append_file(data_dir, "revisions", invalid_revisions)
    with executed_plans() as plans, settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        result_df = JOBS[name](spark, data_dir, **options)
    batch_plans = plans[:-1] if name == "stream_metadata_format" else plans
    assert batch_plans and not any(
        options["output_dir"] in plan for plan in batch_plans
    )
    assert_same_rows(result_df, run_sql(get_reference_sql(JOBS[name]), data_dir))


def test_ingest_reads_metadata_once_per_batch_and_cleans_up_scratch_tables(
    spark, tmp_path
):
    data_dir = initialise_input_folder(tmp_path / "in", [sample("u1")], [])
    append_file(data_dir, "count_uploads", [uploaded(count("u1", "a", 1), 1, 1)])
    scratch_before = files.list_completed_tables(spark, get_application_dir(spark))
    with executed_plans() as plans, settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        JOBS["stream_count_ingest"](spark, data_dir, output_dir=str(tmp_path / "out"))
    assert sum("survey_metadata.parquet" in plan for plan in plans) == 1
    assert (
        files.list_completed_tables(spark, get_application_dir(spark)) == scratch_before
    )


def test_preaggregation_buffer_size_is_bounded():
    one_mb_batch = pa.record_batch({"key": ["k" * 1024] * 1024, "fish": [1] * 1024})
    aggregated_batches = transitions._preaggregate_batches(
        ["key"], {"fish": "sum"}, iter([one_mb_batch] * 61)
    )
    rows_per_flush = [
        row_count
        for batch in aggregated_batches
        for row_count in batch["fish"].to_pylist()
    ]
    assert sum(rows_per_flush) == 61 * 1024
    assert max(rows_per_flush) <= 8 * 1024


def test_metadata_scoring_avoids_per_sample_python_calls(spark, messy_dir, monkeypatch):
    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandasWithState", None)
    assert_matches_sql(spark, "stream_metadata_format", messy_dir)
