"""Test the scorecard against hand-calculated values for a small synthetic survey."""

import pytest
from pyspark.sql.functions import lit, rand, translate

from shoalmark.operators import scores
from shoalmark.standard import SurveyStandard
from tests.builders import TREVALLY, catalogued, count, make_df, length, sample
from tests.support import assert_same_rows, collect_by_key

UNKNOWN_TAXON = ("F9", "G9", None)


def make_example_survey():
    return {
        "metadata": [
            sample("u1"),
            sample("u2", latitude_dd="-90", longitude_dd="180", status="No-Take"),
            sample(
                "u3", status="No-take", successful_length="FALSE", observer_length=None
            ),
            sample("u4", status="II", depth_m=0.0),
            sample("u5", campaignid="B", latitude_dd="abc"),
            sample("u6", campaignid="B", date_time="soon", successful_count="FALSE"),
            sample("u7", campaignid="B", status=None),
            sample("u8", campaignid="C", successful_length="No"),
            sample(
                "u9", campaignid="D", successful_length="FALSE", observer_length=None
            ),
            sample("u10", campaignid="E", observer_length="Unknown"),
        ],
        "counts": [
            count("u1", TREVALLY, 5),
            count("u1", "small", 2),
            count("u2", TREVALLY, 3),
            count("u2", "noorder", 4),
            count("u3", TREVALLY, 6),
            count("u5", TREVALLY, 2),
            count("u5", UNKNOWN_TAXON, 1, code=None),
            count("u6", "eel", 7),
            count("u7", "noorder", 1),
            count("u8", TREVALLY, 9),
            count("u9", "small", 8),
            count("u99", TREVALLY, 10),
        ],
        "lengths": [
            length("u1", TREVALLY, 300.0, 2),
            length("u1", TREVALLY, 950.0),
            length("u1", TREVALLY, None, 2),
            length("u1", "small", 400.0, 3),
            length("u2", TREVALLY, 350.0, 4),
            length("u2", "eel", 1600.0, 7),
            length("u5", TREVALLY, 280.0),
            length("u5", UNKNOWN_TAXON, 100.0, 2, code=None),
            length("u6", "eel", 700.0),
            length("u7", "noorder", 650.0, 3, code=999),
            length("u98", TREVALLY, 310.0),
        ],
        "catalogue": [
            catalogued(TREVALLY),
            catalogued("small", max_cm=40.0),
            catalogued("eel", max_cm=150.0, order="Anguilliformes"),
            catalogued("noorder", max_cm=60.0, order=None),
        ],
    }


def make_survey_dfs(spark, survey):
    return [make_df(spark, kind, rows) for kind, rows in survey.items()]


def approx_percentages(*ratios):
    return pytest.approx([None if ratio is None else ratio * 100 for ratio in ratios])


def scores_by_campaign(spark, survey):
    scorecard = collect_by_key(
        scores.scorecard(*make_survey_dfs(spark, survey)), "campaignid"
    )
    return {campaign: list(row[1:]) for campaign, row in scorecard.items()}


def test_scorecard_matches_hand_calculated_values(spark):
    assert scores_by_campaign(spark, make_example_survey()) == {
        "A": approx_percentages(
            2 / 4, 1, 1, 1, 1, 2 / 20, 2 / 20, 1 / 18, 2 / 18, 8 / 19
        ),
        "B": approx_percentages(
            1 / 3, 1, 1, 3 / 4, 3 / 4, 3 / 11, 1 / 11, 2 / 3, 1 / 3, 0
        ),
        "C": approx_percentages(0, 1, None, 1, *[None] * 6),
        "D": approx_percentages(1, 1, None, 1, 1, 0, 0, None, None, None),
        "E": approx_percentages(0, *[None] * 9),
    }


def test_null_number_propagates_to_totals(spark):
    survey = make_example_survey()
    survey["lengths"][0]["number"] = None
    expected = approx_percentages(4 / 5, 2 / 20, 0, 1 / 18, 0, None)
    assert scores_by_campaign(spark, survey)["A"][4:] == expected


def test_null_or_zero_denominator_gives_null_score(spark):
    survey = make_example_survey()
    survey["counts"][4]["count"] = None
    survey["counts"][10]["count"] = 0
    scorecard = scores_by_campaign(spark, survey)
    assert scorecard["A"][5:9] == scorecard["D"][5:9] == [None] * 4


def test_duplicate_catalogue_row_double_counts_oversize_fish_in_numerator_only(spark):
    survey = make_example_survey()
    survey["catalogue"].append(survey["catalogue"][2])
    metadata_df, _, lengths_df, catalogue_df = make_survey_dfs(spark, survey)
    result = collect_by_key(
        scores.length_greater_maximum_size(metadata_df, lengths_df, catalogue_df),
        "campaignid",
    )
    assert [result["A"][1]] == approx_percentages(15 / 19)


def test_scorecard_applies_custom_survey_standard(spark):
    statuses = ("Fished", "No-Take", "No-take")
    standard = SurveyStandard(
        statuses=statuses, not_uploaded_flag="FALSE", large_body_cm=30
    )
    scorecard = collect_by_key(
        scores.scorecard(
            *make_survey_dfs(spark, make_example_survey()), standard=standard
        ),
        "campaignid",
    )
    assert scorecard["A"].metadata_format == 75
    assert [
        scorecard["A"].count_less_length_large_bodied_carnivores
    ] == approx_percentages(2 / 20)
    assert (scorecard["C"].count_vs_length, scorecard["D"].count_vs_length) == (
        100,
        None,
    )


def test_strict_variants(spark):
    dfs = make_survey_dfs(spark, make_example_survey())[:3]
    by_row = collect_by_key(scores.count_vs_length_by_row(*dfs), "campaignid")
    assert [by_row["A"].score, by_row["B"].score] == approx_percentages(2 / 5, 0)
    gaps = collect_by_key(
        scores.length_gaps(*dfs, include_unmatched=True), "campaignid"
    )
    assert [*gaps["A"][1:], *gaps["B"][1:]] == approx_percentages(
        9 / 20, 6 / 20, 3 / 11, 1 / 11
    )


def test_scorecard_is_independent_of_row_order_and_partitioning(spark):
    dfs = make_survey_dfs(spark, make_example_survey())
    shuffled_dfs = [df.orderBy(rand(7)).repartition(5) for df in dfs]
    assert_same_rows(scores.scorecard(*shuffled_dfs), scores.scorecard(*dfs))


def test_scorecard_handles_sample_name_columns_in_counts_but_not_lengths(spark):
    metadata_df = make_df(spark, "metadata", [sample("u1"), sample("u2")])
    counts_df = make_df(spark, "counts", [count("u1", "a", 1), count("u2", "a", 1)])
    misspelled_sample = translate("sample_url", "2", "z")
    named_counts_df = counts_df.withColumns(
        {"campaignid": lit("A"), "sample": misspelled_sample}
    )
    lengths_df = make_df(
        spark, "lengths", [length("u1", "a", 100.0, 2), length("u2", "a", 100.0, 5)]
    )
    scorecard = scores.scorecard(
        metadata_df, named_counts_df, lengths_df, make_df(spark, "catalogue", [])
    ).first()
    assert (scorecard.metadata_matches_count, scorecard.metadata_matches_length) == (
        50,
        100,
    )
    assert scorecard.count_less_length == 50
