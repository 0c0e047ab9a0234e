"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from math import inf, nan, pi

import pytest
from pyspark.sql.functions import col, lit, struct, unix_seconds

from shoalmark.functions import dates, geo, missing, names, numbers
from tests.support import settings


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("any_ansi_mode")
def test_parse_decimal(spark):
    valid_cases = {" -1.5e1 ": -15.0, "+2.": 2.0, ".5": 0.5, "007": 7.0}
    invalid_inputs = [None, "", " ", ".", "1,5", "−1", "1\n", "1e"]
    invalid_inputs += ["NaN", "Infinity", "12d", "1f", "0x1p3"]
    assert_maps(
        spark, numbers.parse_decimal("v"), valid_cases | dict.fromkeys(invalid_inputs)
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_parse_code(spark):
    cases = {
        "081": 81,
        " 81.9 ": 81,
        "-1.9": -1,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
    }
    assert_maps(spark, numbers.parse_code("v"), cases | {"81?": None, "1e999": None})


def test_percentage_is_null_for_zero_or_null_denominator(spark):
    percentage = numbers.percentage(lit(1), "v")
    assert evaluate(spark, percentage, [4, 0, None], "long") == [25, None, None]


def test_nan_is_missing_and_not_finite(spark):
    values = [1.0, 0.0, nan, inf, -inf, None]
    assert evaluate(spark, missing.is_present("v"), values, "double") == [
        1,
        1,
        0,
        1,
        1,
        0,
    ]
    assert evaluate(spark, missing.is_finite("v"), values, "double") == [
        1,
        1,
        0,
        0,
        0,
        None,
    ]
    is_positive = missing.is_finite_positive("v")
    assert evaluate(spark, is_positive, values, "double") == [1, 0, 0, 0, 0, None]


def test_is_one_of_is_false_for_null(spark):
    assert_maps(
        spark, ~missing.is_one_of("v", ["a"]), {"a": False, "A": True, None: True}
    )


def test_strict_sum_propagates_nulls_only_from_selected_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (None, "b")], "v long, kind string")
    sums = [missing.strict_sum("v", col("kind") == kind) for kind in "abc"]
    assert list(df.agg(missing.strict_sum("v"), *sums).first()) == [None, 3, None, None]


def test_scientific_name_matches_any_genus_species_split(spark):
    parts = [
        ("a b", "c"),
        ("a", "b c"),
        ("a", "b"),
        (None, "x"),
        ("NA", "x"),
        ("q", None),
    ]
    df = spark.createDataFrame(parts, "genus string, species string")
    matched_df = df.filter(
        names.has_scientific_name(["a b c", "NA x", "q NA", "single"])
    )
    assert [tuple(row) for row in matched_df.collect()] == [
        part for part in parts if part != ("a", "b")
    ]
    assert df.filter(names.has_scientific_name("a b")).count() == 1


def test_classify_date_time(spark):
    cases = {
        None: "missing",
        "": "malformed",
        "2020-02-01 08:00:00Z": "malformed",
        "2020-02-01T08:00:00z": "malformed",
        "2020-02-01T08:00:00+0800": "malformed",
        "２020-02-01T08:00:00Z": "malformed",
        "1900-02-29T08:00:00Z": "impossible",
        "2020-13-01T08:00:00Z": "impossible",
        "2020-02-01T08:00:00-14:30": "impossible",
        "2000-02-29T23:59:59+14:00": "valid",
        "0001-01-01T00:00:00Z": "valid",
    }
    assert_maps(spark, dates.classify_date_time("v"), cases)


@pytest.mark.parametrize("zone", ["Australia/Lord_Howe", "America/Los_Angeles"])
def test_timestamp_parsing_ignores_session_time_zone(spark, zone):
    timestamp = dates.parse_timestamp("v")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        epoch_and_date = struct(unix_seconds(timestamp), dates.utc_date(timestamp))
        ((seconds, utc_date),) = evaluate(
            spark, epoch_and_date, ["2021-03-14T02:30:00+09:30"]
        )
    assert seconds == datetime(2021, 3, 13, 17, tzinfo=UTC).timestamp()
    assert utc_date == date(2021, 3, 13)


@pytest.mark.parametrize(
    ("positions", "degrees"),
    [((0, 179.5, 0, -179.5), 1), ((90, 0, 90, 77), 0), ((10, 20, -10, -160), 180)],
)
def test_great_circle_distance(spark, positions, degrees):
    (metres,) = evaluate(spark, geo.great_circle_m(*map(lit, positions)), [""])
    assert metres == pytest.approx(degrees / 180 * pi * geo.EARTH_RADIUS_M, abs=0.5)
