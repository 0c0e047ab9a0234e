"""Test jobs against hand-computed results on synthetic samples, independently of the jobs' SQL."""

from math import log

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    TREVALLY,
    make_arrow_table,
    catalogued,
    count,
    length,
    sample,
    uploaded,
    write_survey_tables,
)
from tests.support import JOBS, assert_same_rows

A = ("F", "G", "a")
B = ("F", "G", "b")
T = TREVALLY

# MaxN of the four counted samples at one location:  u1: T 4, a 4;  u2: T 2;  u3: a 1, b 3;  u4: none.
# Only u2 fails metadata validation, because its observer is unknown.
SURVEY = {
    "metadata": [
        sample("u1", status="No-Take"),
        sample("u1", status="No-Take"),
        sample(
            "u2", status="No-Take", date_time="2023-01-01", observer_length="Unknown"
        ),
        sample("u3", latitude_dd="-32.1"),
        sample("u4", sample="u3"),
        sample("u5", successful_count="FALSE", campaignid="B"),
    ],
    "counts": [
        count("u1", T, 4),
        count("u1", T, 1),
        count("u1", A, 4),
        count("u2", T, 2),
        count("u3", A, 1),
        count("u3", B, 3),
        count("u4", B, 0),
        count("u5", T, 99),
    ],
    "lengths": [
        length("u1", T, 200.0, 3),
        length("u1", T, 600.0, 1),
        length("u1", A, None, 6),
        length("u2", A, 1000.0, 1, code=2),
        length("u3", A, 100.0, 1),
        length("u5", T, 700.0, 2),
    ],
    "catalogue": [
        catalogued(T, max_cm=50.0),
        catalogued(T, max_cm=45.0),
        catalogued(A, max_cm=30.0),
    ],
    "covariates": [
        {"sample_url": url, "sst_c": sst_c}
        for url, sst_c in (("u1", 0.0), ("u2", -2.0), ("u3", 20.0))
    ],
    "count_uploads": [
        uploaded(count("u2", T, 50), 1, 1),
        uploaded(count("u2", T, 2), 2, 2),
        uploaded(count("u2", A, 5), 2, 2),
        uploaded(count("u3", B, 3), 2, 2, sample="typo"),
    ],
    "length_uploads": [
        uploaded(length("u2", T, 480.0, 3), 2, 2),
        uploaded(length("u2", A, 100.0, 2), 2, 2),
    ],
}

NO_NAME = (None, None)
NO_TAXON = (None, None, None)

EXPECTED = {
    "upload_scorecard": [
        ("A", 80, 50, 100, 200 / 3, 200 / 3, 10, 30, 50, 0, 60),
        ("B", 100, *[None] * 9),
    ],
    "abundance_by_status": [
        ("No-Take", *T, 2, 2, 3, 1),
        ("No-Take", *A, 2, 1, 2, 2),
        ("No-Take", *B, 2, 0, 0, 0),
        ("Fished", *T, 2, 0, 0, 0),
        ("Fished", *A, 2, 1, 0.5, 0.5),
        ("Fished", *B, 2, 1, 1.5, 1.5),
    ],
    "abundance_grid": [(-128, 460, 3, 2, 2, 4, 0.2), (-129, 460, 1, 0, 0, 0, 0)],
    "yearly_abundance": [
        ("Bay", 2020, 3, 4 / 3, None, None),
        ("Bay", 2023, 1, 2, 2020, 1.5),
    ],
    "top_taxa_per_campaign": [
        ("A", 1, *T, 6, 2, 600 / 14),
        ("A", 2, *A, 5, 2, 500 / 14),
        ("A", 3, *B, 3, 1, 300 / 14),
    ],
    "sample_diversity": [
        ("u1", "A", "No-Take", 8, 2, log(2)),
        ("u2", "A", "No-Take", 2, 1, 0),
        ("u3", "A", "Fished", 4, 2, log(4) / 4 + log(4 / 3) * 3 / 4),
        ("u4", "A", "Fished", 0, 0, 0),
    ],
    # The six sample pairs contain 2, 3, 2, 3, 1 and 2 distinct taxa.
    "species_accumulation": [("A", 1, 4, 3, 5 / 4), ("A", 2, 4, 3, 13 / 6)],
    "protection_dissimilarity": [("Bay", 2, 2, 1, (3 + 1.5 + 1.5) / (3 + 2.5 + 1.5))],
    "taxon_cooccurrence": [
        ("G a", "G b", 1, 2, 1, 1 / 2, 2),
        ("G a", "Pseudocaranx spp", 1, 2, 2, 1 / 3, 1),
    ],
    "carnivore_maturity": [("A", "No-Take", 4, 25, 300), ("B", "Fished", 2, 100, 700)],
    "observer_agreement": [("o2", 2, 4, 50, 2, 3), (None, 1, 1, 0, 0, 2)],
    "one_sided_records": [
        ("u2", *T, "A", "count_only", 1, 2),
        ("u2", *A, "A", "length_only", 1, 1),
        ("u3", *B, "A", "count_only", 1, 3),
        ("u4", *B, "A", "count_only", 1, 0),
    ],
    "oversize_by_taxon": [(*T, 500, 6, 3, 50, 700, 2), (*A, 300, 2, 1, 50, 1000, 1)],
    "taxon_code_mismatches": [(*A, 2, 1, 1, 1)],
    "duplicate_key_audit": [
        ("metadata_url", "u1", *NO_NAME, *NO_TAXON, 2, 1),
        ("metadata_name", None, "A", "u1", *NO_TAXON, 2, 1),
        ("metadata_name", None, "A", "u3", *NO_TAXON, 2, 2),
        ("count_taxon", "u1", *NO_NAME, *T, 2, 2),
        ("catalogue_taxon", None, *NO_NAME, *T, 2, 2),
    ],
    # Fish with plausible lengths weigh 80 g (T) or 10 g (a; 10 kg for the code with no length limit).
    "sample_biomass": [
        ("u1", "A", "No-Take", 4 * 0.08 + 4 * 5.005, 0.32, 4, 0),
        ("u2", "A", "No-Take", 0.16, 0.16, 2, 0),
        ("u3", "A", "Fished", 0.01, 0, 0, 3),
        ("u4", "A", "Fished", 0, 0, 0, 0),
    ],
    # The thermal midpoints are -1 (T) and 10 (a); b is below the min_samples threshold.
    "community_temperature_index": [
        ("Bay", 2020, 2, (4.5 + 10) / 2, 10),
        ("Bay", 2023, 1, -1, -2),
    ],
}

OPTIONS = {"community_temperature_index": {"min_samples": 2}}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_survey_tables(tmp_path_factory.mktemp("worked"), **SURVEY)


def assert_rows(df, expected):
    rows = [tuple(row) for row in df.collect()]
    for row in expected:
        assert pytest.approx(row) in rows
    assert len(rows) == len(expected)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(spark, worked_dir, name):
    assert_rows(JOBS[name](spark, worked_dir, **OPTIONS.get(name, {})), EXPECTED[name])


def test_release_accounts_for_every_row_and_overwrites_previous_release(
    spark, worked_dir, tmp_path
):
    def run_release(min_score):
        options = {"output_dir": str(tmp_path), "min_score": min_score}
        return JOBS["analysis_ready_release"](spark, worked_dir, **options)

    campaign_b_rows = [
        ("metadata", "B", "released", 1, 0),
        ("count", "B", "unsuccessful", 1, 99),
        ("length", "B", "oversize", 1, 2),
    ]
    # Only two of campaign A's three taxa are catalogued.
    source_totals = {"metadata": (5, 0), "count": (7, 15), "length": (5, 12)}
    campaign_a_rejected = [
        (source, "A", "campaign_rejected", *totals)
        for source, totals in source_totals.items()
    ]
    assert_rows(run_release(75), campaign_b_rows + campaign_a_rejected)
    campaign_a_accepted = [
        ("metadata", "A", "released", 3, 0),
        ("metadata", "A", "metadata_failed", 1, 0),
        ("metadata", "A", "repeat", 1, 0),
        ("count", "A", "released", 3, 9),
        ("count", "A", "metadata_failed", 1, 2),
        ("count", "A", "repeat", 1, 1),
        ("count", "A", "unknown_taxon", 2, 3),
        ("length", "A", "released", 3, 10),
        ("length", "A", "metadata_failed", 1, 1),
        ("length", "A", "oversize", 1, 1),
    ]
    assert_rows(run_release(60), campaign_b_rows + campaign_a_accepted)

    counts = SURVEY["counts"]
    released = pq.read_table(tmp_path / "survey_counts.parquet")
    withheld = pq.read_table(tmp_path / "withheld_survey_counts.parquet").drop_columns(
        "verdict"
    )
    assert_same_rows(released, make_arrow_table("counts", counts[0:5:2]))
    assert_same_rows(withheld, make_arrow_table("counts", counts[1:5:2] + counts[5:]))
    assert (tmp_path / "release.txt").read_text() == "complete"
