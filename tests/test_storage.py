"""Test reading, writing and archiving tables, including recovery from interrupted runs."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoalmark.cluster import files, scratch
from shoalmark.operators import scores
from shoalmark.plans import audits, releases, scoring, syntheses
from shoalmark.sources.archive import SynthesisArchive
from shoalmark.sources.tables import MissingColumnsError, SurveyFolder, read_table
from shoalmark.survey import Survey
from tests.builders import (
    TABLES,
    make_arrow_table,
    count,
    append_file,
    make_df,
    length,
    make_revision,
    sample,
    write_survey_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, executed_plans


def make_survey(spark, synthesis_id, url, with_lengths=True):
    lengths = [length(url, "a", 1.0, synthesis_id=synthesis_id)] if with_lengths else []
    return Survey(
        make_df(spark, "metadata", [sample(url, synthesis_id=synthesis_id)]),
        make_df(spark, "counts", [count(url, "a", 1, synthesis_id=synthesis_id)]),
        make_df(spark, "lengths", lengths),
    )


def collect_sample_urls(survey):
    return [sorted(row.sample_url for row in df.collect()) for df in survey]


def test_missing_columns_error_lists_columns(spark, tmp_path):
    write_survey_tables(tmp_path)
    incomplete_table = make_arrow_table("counts", []).drop_columns(["genus", "count"])
    pq.write_table(incomplete_table, tmp_path / "survey_counts.parquet")
    with pytest.raises(
        MissingColumnsError, match="survey_counts .* lacks columns: genus, count"
    ):
        scoring.campaign_scorecard(spark, str(tmp_path))


@pytest.mark.parametrize(
    "place", ["part-!.parquet", "part-9.parquet"], ids=["first", "last"]
)
@pytest.mark.parametrize(
    ("kind", "row", "lacking"),
    [
        ("counts", count("u1", "a", 1), ["species"]),
        ("lengths", length("u1", "a", 1.0), ["caab_code", "length_mm", "number"]),
        ("revisions", make_revision("u1", 1, 1), ["revised_at", "withdrawn"]),
    ],
)
def test_missing_columns_error_identifies_part_file(
    spark, tmp_path, kind, row, lacking, place
):
    table = TABLES[kind]
    path = tmp_path / f"{TABLES[kind].name}.parquet"
    append_file(tmp_path, kind, [row, row])
    append_file(
        tmp_path, kind, [row | dict.fromkeys(lacking) | {"count": -2_000_000_000}]
    )
    assert read_table(spark, str(path), table).count() == 3
    pq.write_table(make_arrow_table(kind, [row]).drop_columns(lacking), path / place)
    with pytest.raises(
        MissingColumnsError, match=f"{place} lacks columns: {', '.join(lacking)}$"
    ):
        read_table(spark, str(path), table)


def test_read_casts_column_types_and_preserves_extra_columns(spark, tmp_path):
    row = sample(
        "u1",
        site="x",
        latitude_dd=-32.5,
        depth_m="deep",
        successful_count=True,
        boat="B",
    )
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "survey_metadata.parquet")
    actual = SurveyFolder(spark, str(tmp_path)).metadata.first()
    assert (actual.latitude_dd, actual.depth_m, actual.successful_count) == (
        "-32.5",
        None,
        "TRUE",
    )
    assert actual.boat == "B"


def test_job_rejects_overwriting_its_input(spark, messy_dir):
    with pytest.raises(ValueError, match="must differ"):
        syntheses.synthesis_extract(spark, messy_dir, output_dir=f"file://{messy_dir}/")


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )
    assert staged_df.count() == 3
    assert scratch.get_application_dir(spark) == scratch.get_application_dir(spark)


def test_checkpointer_retains_only_latest_completed_iteration(spark):
    def check_paths_exist(paths):
        return [files.exists(spark, path) for path in paths]

    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.stage(spark.range(3, numPartitions=1))
    first_files = first_df.inputFiles()
    assert check_paths_exist(first_files) == [True]
    second_df = checkpointer.stage(first_df.selectExpr("id + 1 AS id"))
    assert check_paths_exist(first_files) == [False]
    with pytest.raises(Exception, match="stopped"):
        checkpointer.stage(
            second_df.selectExpr("if(id > 0, raise_error('stopped'), id) AS id")
        )
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]


def test_cleanup_deletes_only_own_scratch_tables(spark, tmp_path):
    with scratch.staged(spark.range(3)) as staged_df:
        (staging_dir,) = {path.rpartition("/")[0] for path in staged_df.inputFiles()}
        assert staged_df.count() == 3
    assert not files.exists(spark, staging_dir)
    files.remove_scratch_table(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_checkpoint_dir_is_optional_only_in_local_mode(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    if master == "yarn":
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_application_dir(session)
    else:
        scratch.get_application_dir(session)
        assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_extract_preserves_rows_and_overwrites_previous_output(
    spark, messy_dir, tmp_path
):
    output_dir = str(tmp_path)
    syntheses.synthesis_extract(
        spark, messy_dir, output_dir=output_dir, include_zeros=True
    )
    (tmp_path / "survey_counts.parquet" / "part-half-written.parquet").write_text(
        "PAR1"
    )
    syntheses.synthesis_extract(
        spark, messy_dir, synthesis_id="021", output_dir=output_dir
    )
    expected_survey = SurveyFolder(spark, messy_dir).survey.of_synthesis("021")
    for actual_df, expected_df in zip(
        SurveyFolder(spark, output_dir).survey, expected_survey
    ):
        assert_same_rows(actual_df, expected_df)


def test_archive_round_trip_preserves_rows(spark, messy_dir, tmp_path):
    survey = SurveyFolder(spark, messy_dir).survey
    archive = SynthesisArchive(spark, str(tmp_path))
    archive.store(survey)
    archive.store(survey)
    for actual_df, expected_df in zip(archive.load(), survey):
        assert_same_rows(actual_df, expected_df)
    for (synthesis_id,) in survey.counts.select("synthesis_id").distinct().collect():
        loaded_df = archive.load(synthesis_id).counts
        assert_same_rows(loaded_df, survey.of_synthesis(synthesis_id).counts)
        assert len({Path(path).parent for path in loaded_df.inputFiles()}) == 1


@pytest.mark.parametrize("one_by_one", [True, False])
def test_new_download_fully_overwrites_only_its_own_synthesis(
    spark, tmp_path, one_by_one
):
    archive = SynthesisArchive(spark, str(tmp_path))
    archive.store(make_survey(spark, "21", "old"))
    archive.store(make_survey(spark, "021", "other"))
    new_survey = make_survey(spark, "21", "new", with_lengths=False)
    if one_by_one:
        archive.replace("21", new_survey)
    else:
        archive.store(new_survey)
    assert collect_sample_urls(archive.load()) == [
        ["new", "other"],
        ["new", "other"],
        ["other"],
    ]
    assert collect_sample_urls(archive.load("never stored")) == [[], [], []]


def test_truncation_query_count_is_independent_of_synthesis_count(spark, tmp_path):
    query_counts = []
    for synthesis_count in (1, 20):
        ids = list(map(str, range(synthesis_count)))
        metadata_df = make_df(
            spark,
            "metadata",
            [sample("u", synthesis_id=synthesis_id) for synthesis_id in ids],
        )
        counts_df = make_df(
            spark,
            "counts",
            [count("u", "a", 1, synthesis_id=synthesis_id) for synthesis_id in ids],
        )
        archive = SynthesisArchive(spark, str(tmp_path / str(synthesis_count)))
        empty_lengths_df = make_df(spark, "lengths", [])
        archive.store(
            Survey(
                metadata_df, counts_df.union(counts_df).repartition(4), empty_lengths_df
            )
        )
        assert len(archive.load().counts.inputFiles()) == synthesis_count
        with executed_plans() as plans:
            archive.store(Survey(metadata_df, counts_df.limit(0), empty_lengths_df))
        query_counts.append(len(plans))
        for survey in (archive.load(), SurveyFolder(spark, archive.root).survey):
            assert [df.count() for df in survey] == [synthesis_count, 0, 0]
    assert query_counts[0] == query_counts[1] <= 12


def test_truncated_synthesis_leaves_no_stale_rows_for_any_reader(spark, tmp_path):
    ids = ["21", "021", "Other / one", ""]
    archive_dir = str(tmp_path / "archive")
    metadata = [
        sample(f"u{synthesis_id}", synthesis_id=synthesis_id) for synthesis_id in ids
    ]
    counts = [
        count(f"u{synthesis_id}", "a", 1, synthesis_id=synthesis_id)
        for synthesis_id in ids
    ]
    for run, input_counts in enumerate([counts, counts[:1], [], counts[1:]]):
        data_dir = write_survey_tables(
            tmp_path / f"in{run}", metadata=metadata, counts=input_counts
        )
        assert_matches_sql(
            spark, "synthesis_archive_write", data_dir, output_dir=archive_dir
        )
        expected = make_arrow_table("counts", input_counts)
        assert_same_rows(
            SurveyFolder(spark, archive_dir).counts.drop("synthesis"), expected
        )
        arrow_table = pq.read_table(
            f"{archive_dir}/survey_counts.parquet", partitioning=None
        )
        assert_same_rows(arrow_table, expected)


def test_retry_completes_archive_write_interrupted_before_truncation(
    spark, tmp_path, monkeypatch
):
    archive = SynthesisArchive(spark, str(tmp_path))
    archive.store(make_survey(spark, "21", "old"))
    new_survey = make_survey(spark, "21", "new", with_lengths=False)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        raise_interrupted = Mock(side_effect=InterruptedError)
        patch.setattr("shoalmark.sources.archive._empty_folders", raise_interrupted)
        archive.store(new_survey)
    archive.store(new_survey)
    assert collect_sample_urls(SurveyFolder(spark, str(tmp_path)).survey) == [
        ["new"],
        ["new"],
        [],
    ]


def test_only_syntheses_in_current_input_are_scored(spark, tmp_path):
    rows = [
        sample("u1", synthesis_id="1"),
        sample("u2", synthesis_id="2", campaignid="B"),
    ]
    counts_only = {"counts": [count("u2", "a", 1, synthesis_id="2")]}
    for run, tables in enumerate(
        [{"metadata": rows}, {"metadata": rows[:1]}, counts_only]
    ):
        data_dir = write_survey_tables(tmp_path / f"in{run}", **tables)
        assert_matches_sql(
            spark, "synthesis_to_scorecard", data_dir, output_dir=str(tmp_path)
        )


def test_scoring_resumes_from_archive_after_interruption(
    spark, messy_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    options = {"output_dir": str(tmp_path)}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scores, "scorecard", raise_interrupted)
        scoring.synthesis_to_scorecard(spark, messy_dir, **options)

    monkeypatch.setattr(SynthesisArchive, "store", raise_interrupted)
    assert_matches_sql(spark, "synthesis_to_scorecard", messy_dir, **options)
    with pytest.raises(InterruptedError):
        scoring.synthesis_to_scorecard(spark, messy_dir, **options)


def test_scorecard_overwrites_previous_output(spark, small_dir, messy_dir, tmp_path):
    scoring.campaign_scorecard(spark, small_dir, output_dir=str(tmp_path))
    result_df = scoring.campaign_scorecard(spark, messy_dir, output_dir=str(tmp_path))
    assert_same_rows(pq.read_table(tmp_path / "scorecard.parquet"), result_df)
    assert {row.campaignid for row in result_df.collect()} <= {*"ABCDEFa", "", None}


def test_invalid_metadata_is_written_raw_and_valid_metadata_is_cleaned(spark, tmp_path):
    rows = [
        sample("good", latitude_dd=" -32.5"),
        sample("bad", latitude_dd="32°S", depth_m=0.0),
    ]
    data_dir = write_survey_tables(tmp_path / "in", metadata=rows)
    audits.metadata_validation(spark, data_dir, output_dir=str(tmp_path))
    (valid_row,) = pq.read_table(tmp_path / "passed_metadata.parquet").to_pylist()
    (invalid_row,) = pq.read_table(tmp_path / "failed_metadata.parquet").to_pylist()
    assert valid_row["latitude_dd"] == -32.5
    assert (invalid_row["latitude_dd"], invalid_row["depth_m"]) == ("32°S", 0.0)
    assert invalid_row["failed_rules"] == "latitude,depth"


def test_orphan_rows_are_quarantined_unchanged(spark, tmp_path):
    orphans = [count("lost", "a", None), count("lost", "a", None)]
    counts = [count("u1", "a", 1), *orphans]
    data_dir = write_survey_tables(
        tmp_path / "in", metadata=[sample("u1")], counts=counts
    )
    audits.orphan_facts(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(
        pq.read_table(tmp_path / "orphan_counts.parquet"),
        make_arrow_table("counts", orphans),
    )


def test_release_rejects_input_with_existing_verdict_column(spark, tmp_path):
    data_dir = write_survey_tables(tmp_path)
    counts_with_verdict = make_arrow_table(
        "counts", [count("u1", "a", 1)]
    ).append_column("verdict", [["mine"]])
    pq.write_table(counts_with_verdict, tmp_path / "survey_counts.parquet")
    with pytest.raises(ValueError, match="column called verdict"):
        releases.analysis_ready_release(spark, data_dir)
