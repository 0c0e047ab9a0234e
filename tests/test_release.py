"""Test what a release stages and that the fast path for unique rows preserves verdicts."""

from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from shoalmark.cluster import scratch
from shoalmark.operators import release
from shoalmark.sources.tables import SurveyFolder
from shoalmark.survey import TAXON_KEY


@pytest.fixture(scope="module")
def folder(spark, small_dir):
    return SurveyFolder(spark, small_dir)


def judged_counts(folder):
    counts_df = release.assign_verdicts(
        folder.survey, folder.catalogue, min_score=0
    ).counts
    return counts_df.select("sample_url", *TAXON_KEY, "count", "verdict").collect()


def test_only_candidate_duplicate_counts_are_staged_twice(folder, monkeypatch):
    staged_row_counts = []

    def stage_and_record_count(df):
        staged_df = scratch.stage(df)
        if "count" in staged_df.columns:
            staged_row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(release, "stage", stage_and_record_count)
    verdicts = Counter(row.verdict for row in judged_counts(folder))
    total_count, candidate_count = staged_row_counts
    assert total_count == verdicts.total() == folder.counts.count()
    assert 0 < verdicts["repeat"] < candidate_count < total_count / 5


def test_hash_collisions_do_not_change_verdicts(folder, monkeypatch):
    def select_all_key_hashes(df, keys):
        return df.select(xxhash64(*keys).alias("_key"))

    expected = Counter(judged_counts(folder))
    monkeypatch.setattr(release, "_recurring", select_all_key_hashes)
    assert Counter(judged_counts(folder)) == expected
