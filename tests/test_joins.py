"""Tests for null-safe joins and their behaviour on skewed join keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    crc32,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from shoalmark.operators import joins, scores
from shoalmark.operators.numbering import maxn_matrix
from shoalmark.operators.reconcile import counts_with_totals, reconcile_counts
from shoalmark.operators.samples import attach_sample_keys, weigh_facts
from shoalmark.survey import TAXON_KEY
from tests.builders import count, make_df, length, sample
from tests.support import get_physical_plan, settings


@pytest.fixture
def sides(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("", 3)], "k string, x int")
    right = spark.createDataFrame([(None, 7), (None, 7), ("z", 9)], "k string, y int")
    return left, right


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def test_null_key_matches_null_but_not_empty_string(sides):
    matched = {(None, 2, 7): 2}
    unmatched = {("a", 1, None): 1, ("", 3, None): 1}
    assert collect_multiset(joins.natural_join(*sides, "inner")) == matched
    assert collect_multiset(joins.natural_join(*sides, "left")) == matched | unmatched
    assert collect_multiset(
        joins.natural_join(*sides, "full")
    ) == matched | unmatched | {("z", None, 9): 1}


def test_lookups_do_not_duplicate_rows(sides):
    assert collect_multiset(joins.with_match(*sides, ["k"])) == {(None, 2): 1}
    assert collect_multiset(joins.without_match(*sides, ["k"])) == {
        ("a", 1): 1,
        ("", 3): 1,
    }
    flagged_df = joins.mark_match(*sides, ["k"], "found")
    assert collect_multiset(flagged_df) == {
        ("a", 1, False): 1,
        (None, 2, True): 1,
        ("", 3, False): 1,
    }


def test_natural_join_raises_without_common_columns(sides):
    with pytest.raises(ValueError, match="at least one key"):
        joins.natural_join(sides[0], sides[1].drop("k"), "inner")


def test_repeat_rows_produces_exact_row_counts(spark):
    repeat_counts = [0, 1, 1023, 1024, 1025, 2048, 5000]
    df = spark.createDataFrame([(n,) for n in repeat_counts], "n long")
    assert collect_multiset(joins.repeat_rows(df, col("n"))) == {
        (n,): n for n in repeat_counts if n
    }


def replicate_rows(df, num_copies):
    return df.withColumn("copy", explode(sequence(lit(1), lit(num_copies)))).drop(
        "copy"
    )


def test_join_fan_out_is_spread_across_partitions(spark):
    metadata = replicate_rows(make_df(spark, "metadata", [sample("u1")]), 100_000)
    keyed_df = attach_sample_keys(
        make_df(spark, "counts", [count("u1", "a", 1)]), metadata
    )
    partition_sizes = [
        row["count"] for row in keyed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 30_000


@pytest.mark.parametrize("include_unmatched", [False, True])
def test_scores_weight_duplicates_to_avoid_join_fan_out(spark, include_unmatched):
    num_copies = 3_000_000
    metadata = replicate_rows(
        replicate_rows(make_df(spark, "metadata", [sample("u1")]), 3000), 1000
    )
    counts = replicate_rows(
        replicate_rows(
            make_df(spark, "counts", [count("u1", "a", num_copies + 1)]), 3000
        ),
        1000,
    )
    lengths = make_df(spark, "lengths", [length("u1", "a", 100.0)])
    gaps = scores.length_gaps(metadata, counts, lengths, include_unmatched).first()
    assert gaps.shortfall_pct == pytest.approx(num_copies / (num_copies + 1) * 100)


@pytest.mark.parametrize("forced", ["true", "false"])
@pytest.mark.parametrize(
    ("operator", "hot_joins"),
    [
        (lambda metadata, counts, _: weigh_facts(counts, metadata), 1),
        (lambda metadata, counts, _: maxn_matrix(metadata, counts).entries, 2),
        (reconcile_counts, 2),
        (counts_with_totals, 1),
    ],
    ids=["weigh_facts", "maxn_matrix", "reconcile_counts", "counts_with_totals"],
)
def test_aqe_splits_skewed_sample_and_taxon_partitions(
    spark, operator, hot_joins, forced
):
    def make_key(number):
        return concat(lit("u"), number)

    row_id = col("id")
    skewed_key = make_key(when(row_id % 3 == 0, 0).otherwise(row_id % 5000))
    facts = spark.range(90_000, numPartitions=12).select(
        *(skewed_key.alias(key) for key in ("sample_url", *TAXON_KEY)),
        crc32(make_key(row_id)).alias("count"),
    )
    lengths = facts.withColumnRenamed("count", "number").withColumn(
        "length_mm", lit(1.0)
    )
    metadata_columns = (
        "sample_url",
        "campaignid",
        "sample",
        "successful_count",
        "successful_length",
    )
    metadata = spark.range(5000).select(
        *(make_key(row_id).alias(column) for column in metadata_columns)
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": forced,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        result = operator(metadata, facts, lengths)
        assert result.toArrow().num_rows >= 5000
        assert get_physical_plan(result).count("skew=true") >= hot_joins


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, NULL, id % 7) AS k")
    lookup_df = spark.range(5).selectExpr("nullif(id, 0) AS k", "id AS v")
    salted_df = joins.salted_join(df, lookup_df, ["k"], how, df.id % 8)
    assert sorted(salted_df.collect()) == sorted(
        joins.join_on(df, lookup_df, ["k"], how).collect()
    )
