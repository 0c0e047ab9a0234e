"""Test that batching, reordering or replaying revisions and uploads gives the same stored tables."""

import random
import re
import shutil
from math import nan

import pyarrow.parquet as pq
import pytest

from shoalmark.operators import evidence
from shoalmark.plans import updates
from shoalmark.sources.layered import LayeredTable
from shoalmark.sources.schemas import COUNTS
from shoalmark.sources.stores import FactStore
from tests.builders import (
    catalogued,
    count,
    length,
    make_messy_survey,
    make_revision,
    sample,
    uploaded,
    write_survey_tables,
)
from tests.support import (
    JOBS,
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    count_scanned_rows,
    run_sql,
    settings,
    get_reference_sql,
)


@pytest.fixture
def layered(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(list(pairs), "k string, v int")

    return (
        LayeredTable(spark, str(tmp_path), ["k"], make_df().schema, max_layers=3),
        make_df,
    )


def values(df):
    return sorted(row.v for row in df.collect())


def test_read_returns_all_rows_from_latest_layer_per_key(layered):
    table, make_df = layered
    assert not table.exists()
    assert values(table.read()) == []
    table.put(make_df(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.put(make_df(("a", 5), (None, 6)))
    table.put(make_df((None, 7), (None, 7)))
    assert values(table.read()) == [3, 5, 7, 7]
    assert values(table.read(as_of=1)) == [3, 5, 6]
    assert values(table.read(only=make_df(("b", 0), (None, 0)).select("k"))) == [
        3,
        7,
        7,
    ]


def test_uncommitted_layer_is_ignored_then_overwritten(layered, tmp_path):
    table, make_df = layered
    table.put(make_df(("a", 1)))
    (tmp_path / "00000001-changes").mkdir()
    (tmp_path / "00000001-changes" / "part-0.parquet").write_text("PAR1")
    assert values(table.read()) == [1]
    table.put(make_df(("a", 2)))
    assert values(table.read()) == [2]


def test_updates_are_compacted_into_one_layer(layered):
    table, make_df = layered
    for version in range(5):
        for _ in range(2):
            table.put(make_df(("a", version), (f"k{version}", 10 + version)), version)
    assert values(table.read()) == [4, 10, 11, 12, 13, 14]
    assert values(table.read(as_of=2)) == [2, 10, 11, 12]
    folders = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert folders == {"00000003-full", "00000004-changes"}


def test_deleting_superseded_folders_does_not_break_replay(layered, tmp_path):
    table, make_df = layered
    for version in range(8):
        table.put(make_df(("a", version), (f"k{version}", 10 + version)), version)
        for folder in table.superseded():
            shutil.rmtree(folder)
        previous_values = [version - 1, *range(10, 10 + version)] if version else []
        assert values(table.read(as_of=version - 1)) == previous_values
    assert values(table.read()) == [7, *range(10, 18)]
    assert {int(folder.name[:8]) for folder in tmp_path.iterdir()} == {6, 7}


def test_bucketing_is_preserved_when_shuffle_partitions_change(spark, tmp_path):
    def open_table():
        return LayeredTable(spark, str(tmp_path), ["k", "v"], bucket_by=["k"])

    df = spark.range(100).selectExpr("id % 50 AS k", "id AS v")
    open_table().put(df.filter("v < 50"))
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        open_table().put(df.filter("v >= 50"))
        assert values(open_table().read(only=df.filter("k < 3").select("k"))) == [
            0,
            1,
            2,
            50,
            51,
            52,
        ]


@pytest.mark.parametrize(
    "name", ["metadata_revision_upsert", "upload_merge", "scorecard_refresh"]
)
def test_out_of_order_and_replayed_batches_match_full_recompute(spark, tmp_path, name):
    survey = make_messy_survey(seed=2)
    job = JOBS[name]
    batch_by_id = random.Random(0).choices(range(3), k=1000)
    id_cols = {
        "revisions": "revision_id",
        "count_uploads": "upload_id",
        "length_uploads": "upload_id",
    }
    for run, batch in enumerate([2, 0, 1, 0]):
        changes = {
            table_name: [
                row for row in survey[table_name] if batch_by_id[row[id_col]] == batch
            ]
            for table_name, id_col in id_cols.items()
        }
        data_dir = write_survey_tables(tmp_path / f"in{run}", **(survey | changes))
        result = job(spark, data_dir, output_dir=str(tmp_path / "store"))
    assert_same_rows(
        result,
        run_sql(
            get_reference_sql(job), write_survey_tables(tmp_path / "all", **survey)
        ),
    )


def test_uploaded_rows_inherit_synthesis_id_from_replaced_rows(spark, tmp_path):
    for run in range(2):
        uploads = [uploaded(count(url, "a", 5), run, run) for url in ("known", "new")]
        archived = [count("known", "a", 1, synthesis_id="7")]
        data_dir = write_survey_tables(
            tmp_path / f"in{run}", counts=archived, count_uploads=uploads
        )
        updates.upload_merge(spark, data_dir, output_dir=str(tmp_path))
    stored_df = FactStore(spark, str(tmp_path / "current_counts"), COUNTS).rows()
    actual = stored_df.select("sample_url", "synthesis_id", "upload_id").collect()
    assert sorted(actual) == [("known", "7", 1), ("new", None, 1)]


def test_refresh_recovers_from_interruption_and_skips_applied_revisions(
    spark, tmp_path, monkeypatch
):
    metadata = [sample("u1"), sample("u2"), sample("u3", campaignid="B")]
    invalid_revisions = [
        make_revision("", i, 1) | row | {"status": None}
        for i, row in enumerate(metadata)
    ]

    def refresh(run, revisions):
        data_dir = write_survey_tables(
            tmp_path / f"in{run}", metadata=metadata, revisions=revisions
        )
        scorecard = updates.scorecard_refresh(spark, data_dir, output_dir=str(tmp_path))
        return dict(scorecard.select("campaignid", "metadata_format").collect())

    def raise_interrupted(*args):
        raise InterruptedError

    assert refresh(0, invalid_revisions[:1]) == {"A": 50, "B": 100}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(evidence, "of_survey", raise_interrupted)
        refresh(1, invalid_revisions[2:])
    assert (
        refresh(2, invalid_revisions[1:2])
        == refresh(3, invalid_revisions)
        == {"A": 0, "B": 0}
    )
    assert pq.read_table(max((tmp_path / "scorecard_evidence").iterdir())).num_rows == 0


def test_catalogue_update_rescores_unchanged_campaigns(spark, tmp_path):
    survey = {
        "metadata": [sample("u1"), sample("u2", campaignid="B")],
        "counts": [count(url, name, 1) for url in ("u1", "u2") for name in "ab"],
    }

    def refresh(names, revisions):
        tables = survey | {"catalogue": map(catalogued, names), "revisions": revisions}
        data_dir = write_survey_tables(tmp_path / names, **tables)
        scorecard = updates.scorecard_refresh(spark, data_dir, output_dir=str(tmp_path))
        return dict(scorecard.select("campaignid", "count_matches_schema").collect())

    assert refresh("a", []) == {"A": 50, "B": 50}
    assert (
        refresh("ab", [make_revision("u1", 1, 1)])
        == refresh("ba", [])
        == {"A": 100, "B": 100}
    )
    assert pq.read_table(max((tmp_path / "scorecard_evidence").iterdir())).num_rows == 0


def test_late_arriving_revision_does_not_undo_withdrawal(spark, tmp_path):
    revisions = [
        make_revision("u1", 1, 5, withdrawn=True),
        make_revision("u1", 9, 4),
        make_revision("u1", 2, 5),
    ]
    revision_ids_by_run = []
    for run, revision in enumerate(revisions):
        data_dir = write_survey_tables(
            tmp_path / f"in{run}", metadata=[sample("u1")], revisions=[revision]
        )
        stored_df = updates.metadata_revision_upsert(
            spark, data_dir, output_dir=str(tmp_path)
        )
        revision_ids_by_run.append([row.revision_id for row in stored_df.collect()])
    assert revision_ids_by_run == [[], [], [2]]


def test_refresh_recomputes_evidence_only_for_changed_campaigns_but_rescores_all(
    spark, tmp_path
):
    campaigns = {"u1": "untouched", "u2": "uploaded", "u3": "withdrawn"}
    data_dir = write_survey_tables(
        tmp_path / "in",
        metadata=[
            sample(url, campaignid=campaign) for url, campaign in campaigns.items()
        ],
        counts=[
            count("u1", "a", 7),
            count("u2", "a", 1),
            count("u3", "a", 1),
            count("u4", "a", 2),
        ],
        lengths=[length("u1", "a", 100.0, 1)],
        length_uploads=[uploaded(length("u2", "a", 100.0, 7), 1, 1)],
        revisions=[
            make_revision("u3", 1, 1, withdrawn=True, campaignid="withdrawn"),
            make_revision("u4", 2, 1, campaignid="new"),
        ],
    )
    for _ in range(2):
        assert_matches_sql(
            spark, "scorecard_refresh", data_dir, output_dir=str(tmp_path)
        )

    scorecard = {
        r["campaignid"]: r
        for r in pq.read_table(tmp_path / "scorecard.parquet").to_pylist()
    }
    assert set(scorecard) == {"untouched", "uploaded", "new"}
    assert scorecard["untouched"]["count_vs_length"] == 100
    updated_evidence = pq.read_table(
        tmp_path / "scorecard_evidence" / "00000001-changes"
    )
    assert "untouched" not in updated_evidence["campaignid"].to_pylist()


def test_single_sample_refresh_prunes_fact_table_scan(spark, tmp_path):
    urls = [f"u{i}" for i in range(500)]
    survey = {
        "metadata": [
            sample(url, campaignid=f"c{i % 100}") for i, url in enumerate(urls)
        ],
        "lengths": [length(url, "a", 100.0 + i) for i in range(100) for url in urls],
    }
    options = {"output_dir": str(tmp_path / "out")}
    updates.scorecard_refresh(
        spark, write_survey_tables(tmp_path / "first", **survey), **options
    )
    uploads = [uploaded(length("u7", "a", 90.0), 1, 1)]
    data_dir, pushed_filters = (
        write_survey_tables(tmp_path / "later", **survey, length_uploads=uploads),
        [],
    )
    with executed_plans() as plans, settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        assert_matches_sql(spark, "scorecard_refresh", data_dir, **options)
    for plan in plans:
        pushed_filters += re.findall(
            r"scorecard_inputs/lengths/0{8}-.*PushedFilters: (.*)", plan
        )
    assert pushed_filters and all(
        "EqualTo(home," in filters for filters in pushed_filters
    )

    home_id = re.search(r"EqualTo\(home,(\d+)", pushed_filters[0])[1]
    stored_df = spark.read.parquet(
        str(tmp_path / "out/scorecard_inputs/lengths/00000000-changes")
    )
    assert (
        500
        <= count_scanned_rows(stored_df.filter(f"home = {home_id}"))
        < len(survey["lengths"]) / 20
    )


def test_change_log_follows_version_order_and_is_idempotent(spark, tmp_path):
    versions = {
        (9, 1): [
            ("kept", nan, 1),
            ("kept", 5.0, 1),
            ("resized", 2.0, 2),
            ("new", 1.0, None),
        ],
        (3, 2): [
            ("kept", 5.0, 1),
            ("kept", None, 1),
            ("resized", 2.0, 2),
            ("resized", 2.0, 2),
        ],
    }
    archived = [
        ("kept", None, 1),
        ("kept", 5.0, 1),
        ("resized", 2.0, 1),
        ("resized", 2.0, 1),
    ]
    uploads = [
        uploaded(length("u", *row), *version)
        for version, rows in versions.items()
        for row in rows
    ]
    lengths = [length("u", *row) for row in archived]
    data_dir = write_survey_tables(
        tmp_path / "in", lengths=lengths, length_uploads=uploads[::-1]
    )
    for _ in range(2):
        change_log = updates.upload_change_log(
            spark, data_dir, output_dir=str(tmp_path)
        )
    assert sorted((row.upload_id, *row[6:]) for row in change_log.collect()) == [
        (3, "new", 9, "removed", 0, None),
        (3, "resized", 9, "recounted", 2, 4),
        (9, "new", None, "added", None, 0),
        (9, "resized", None, "remeasured", 2, 2),
    ]
