"""Test predicate pushdown, column pruning, partitioning and correctness without broadcast joins."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number, spark_partition_id

from shoalmark.cluster.scratch import checkpoint, stage
from shoalmark.operators.cooccurrence import partition_by_tile
from shoalmark.operators.ranking import with_row_numbers
from tests.support import (
    JOBS,
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    get_physical_plan,
    settings,
)


def get_table_scans(spark, name, data_dir, table_name):
    """Return the pushed filters and columns read for each scan of a table in a job's plan."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(JOBS[name](spark, data_dir))
    pattern = (
        rf"{table_name}\.parquet.*PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>"
    )
    scans = [
        (filters, re.findall(r"(\w+):", schema))
        for filters, schema in re.findall(pattern, plan)
    ]
    assert scans
    return scans


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        ("species_abundance_map", "survey_counts", "EqualTo(genus,Pseudocaranx)"),
        ("species_length_records", "survey_lengths", "EqualTo(genus,Pseudocaranx)"),
        ("abundance_grid", "survey_counts", "EqualTo(species,spp)"),
        ("sample_diversity", "survey_metadata", "EqualNullSafe(successful_count,TRUE)"),
        ("length_size_classes", "survey_lengths", "GreaterThan(length_mm,0.0)"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, name, table, pushed):
    assert all(
        pushed in filters
        for filters, _ in get_table_scans(spark, name, small_dir, table)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("metadata_matches_length", ["sample_url"]),
        ("success_flag_conflicts", ["sample_url"]),
        ("campaign_totals", ["sample_url", "number"]),
        (
            "count_less_length",
            ["sample_url", "family", "genus", "species", "length_mm", "number"],
        ),
    ],
)
def test_lengths_table_is_scanned_once_with_column_pruning(
    spark, small_dir, name, columns
):
    assert [
        read_columns
        for _, read_columns in get_table_scans(spark, name, small_dir, "survey_lengths")
    ] == [columns]


@pytest.mark.parametrize(
    "name",
    ["campaign_scorecard", "taxon_cooccurrence", "site_clusters", "zero_filled_counts"],
)
def test_results_match_sql_without_auto_broadcast_or_partition_coalescing(
    spark, messy_dir, name
):
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, large_input_conf):
        assert_matches_sql(spark, name, messy_dir)


@pytest.mark.parametrize("store", [stage, checkpoint])
def test_executed_plans_captures_staged_and_checkpointed_dataframes(spark, store):
    with executed_plans() as plans:
        store(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert any("NestedLoop" in plan for plan in plans)


def test_tiles_of_skewed_sample_are_spread_across_all_partitions(spark):
    entries_df = spark.range(1000).selectExpr("0 AS row", "id AS column")
    tiles_df = partition_by_tile(entries_df, sample_count=1, block_size=100)
    partition_sizes = tiles_df.groupBy(spark_partition_id()).count().toPandas()["count"]
    assert (partition_sizes.sum(), len(partition_sizes)) == (55, 4)
    assert partition_sizes.max() < 25


def test_row_numbering_matches_window_and_splits_large_group_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 4 = 0, id % 7, NULL) group", "hash(id) merit"
    )
    window = Window.partitionBy("group").orderBy(desc("merit"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_numbers(df, ["group"], [desc("merit")], "n")
    assert_same_rows(
        numbered_df, df.withColumn("n", row_number().over(window).cast("long"))
    )
    assert all(
        spark.read.parquet(path).count() < 1200 for path in numbered_df.inputFiles()
    )
