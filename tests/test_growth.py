"""Scaling tests: as input grows, jobs run more same-sized tasks and shuffle only narrow rows."""

import re

import pytest

from shoalmark import session
from shoalmark.operators import misplacement
from shoalmark.operators.samples import with_row_weights
from tests.builders import make_df, sample
from tests.support import (
    JOBS,
    assert_same_rows,
    executed_plans,
    run_sql,
    settings,
    get_reference_sql,
)

INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def run_as_large(spark, messy_dir, monkeypatch):
    """Run a job as if its input were too large for one task, check its rows and return its plans."""
    monkeypatch.setattr(session, "_SCAN_BYTES", 2**13)
    monkeypatch.setattr(session, "_STORED_BYTES_PER_PARTITION", 2**13)

    def run_job(name):
        with executed_plans() as plans:
            result = JOBS[name](spark, messy_dir)
            assert_same_rows(result, run_sql(get_reference_sql(JOBS[name]), messy_dir))
        assert int(result.sparkSession.conf.get(INITIAL_PARTITIONS_CONF, "1")) > 4
        assert INITIAL_PARTITIONS_CONF not in spark.conf.getAll
        return "\n".join(plans)

    return run_job


def get_shuffle_keys(plans):
    """Return the set of partitioning column names for each shuffle."""
    keys = re.findall(r"Exchange \w+partitioning\((.*)", plans)
    return [set(re.findall(r"(\w+)#", key)) for key in keys]


def assert_sightings_shuffle_on_surrogate_keys(plans):
    keys = get_shuffle_keys(plans)
    assert any("_taxon" in key for key in keys)
    assert not [
        key for key in keys if "species" in key and key & {"sample_url", "campaignid"}
    ]


def test_tuned_session_preserves_caller_config(spark, messy_dir, monkeypatch):
    assert session.tune_session_for_input(spark, messy_dir) is spark
    monkeypatch.setattr(session, "_SCAN_BYTES", 2**13)
    overrides = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    caller_session = spark.newSession()
    with settings(caller_session, overrides):
        tuned_session = session.tune_session_for_input(caller_session, messy_dir)
    assert {name: tuned_session.conf.get(name) for name in overrides} == overrides


def test_refresh_writes_facts_without_second_shuffle(run_as_large):
    plans = run_as_large("scorecard_refresh")
    assert {"home"} not in get_shuffle_keys(plans)
    assert_sightings_shuffle_on_surrogate_keys(plans)


def test_correctly_located_samples_skip_repairs_and_empty_cells(spark, monkeypatch):
    original_weigh = misplacement._weigh
    query_counts = []

    def weigh_spy(queries_df, *args):
        query_counts.append(queries_df.count())
        return original_weigh(queries_df, *args)

    monkeypatch.setattr(misplacement, "_weigh", weigh_spy)
    rows = [sample(f"u{i}", latitude_dd=f"-32.00{i:02d}") for i in range(100)]
    metadata = make_df(spark, "metadata", [*rows, sample("north", latitude_dd="32.0")])
    misplaced_df = misplacement.misplaced_samples(metadata).select(
        "sample_url", "repair"
    )
    assert misplaced_df.collect() == [("north", "negate_latitude")]
    assert sum(query_counts) < 3 * len(rows)


def test_syntheses_are_archived_and_scored_with_taxon_ids(run_as_large):
    plans = run_as_large("synthesis_to_scorecard")
    rebalance_inputs = re.findall(r"REBALANCE_PARTITIONS_BY_COL.*\n(.*)", plans)
    assert sum("_taxon#" in columns for columns in rebalance_inputs) == 2
    assert not any("species#" in columns for columns in rebalance_inputs)
    assert_sightings_shuffle_on_surrogate_keys(plans)


def assert_sample_joins_use_surrogate_keys(plans):
    shuffle_inputs = re.findall(
        r"isnull\(sample_url#\d+\), \d+\), ENSURE_REQUIREMENTS.*\n(.*)", plans
    )
    assert sum("_taxon#" in columns for columns in shuffle_inputs) >= 2
    assert not any("species#" in columns for columns in shuffle_inputs)


def test_release_validates_facts_with_taxon_ids(spark, run_as_large):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_sample_joins_use_surrogate_keys(run_as_large("analysis_ready_release"))


def test_merged_uploads_are_aggregated_with_taxon_ids(run_as_large):
    assert_sightings_shuffle_on_surrogate_keys(run_as_large("upload_merge"))


def test_duplicates_are_collapsed_only_when_they_could_cause_skew(spark):
    small_df, large_df = (
        spark.range(n).selectExpr("'u' AS sample_url", "1 AS count")
        for n in (2, 200_000)
    )
    assert with_row_weights(small_df).collect() == [("u", 1, 1)] * 2
    assert with_row_weights(large_df).collect() == [("u", 1, 200_000)]


def test_scorecard_matches_counts_to_lengths_in_one_shuffle(run_as_large):
    plans = run_as_large("campaign_scorecard")
    assert sum({"sample", "_taxon"} <= key for key in get_shuffle_keys(plans)) == 1
    assert_sightings_shuffle_on_surrogate_keys(plans)


def test_biomass_shuffles_once_on_sample_and_taxon(run_as_large):
    plans = run_as_large("sample_biomass")
    assert get_shuffle_keys(plans).count({"sample_url", "_taxon"}) == 1
    assert_sightings_shuffle_on_surrogate_keys(plans)


def test_unmatched_sightings_need_no_full_outer_join(run_as_large):
    plans = run_as_large("length_gaps_with_unmatched")
    assert "FullOuter" not in plans
    assert_sightings_shuffle_on_surrogate_keys(plans)


def test_keyed_fact_tables_shuffle_taxon_ids(spark, run_as_large):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_sample_joins_use_surrogate_keys(run_as_large("keyed_fact_tables"))


def test_dense_synthesis_shuffle_partitions_scale_with_input(run_as_large):
    plans = run_as_large("synthesis_extract_with_zeros")
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(family.*, (\d+)\), ENSURE", plans
    )
    assert partition_counts and min(map(int, partition_counts)) > 4


def test_counts_are_reconciled_with_taxon_ids(run_as_large):
    assert_sightings_shuffle_on_surrogate_keys(
        run_as_large("count_length_reconciliation")
    )
