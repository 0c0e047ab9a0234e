"""Join the fact tables (counts and lengths) to their sample metadata.

A metadata record that occurs twice doubles the weight of its facts in the quality scores.
Duplicates are aggregated into a weight before any join, so even a record with millions of copies
takes a single row. They are expanded again only for row-level outputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from shoalmark.functions.geo import is_latitude, is_longitude
from shoalmark.functions.missing import sum_or_zero
from shoalmark.functions.numbers import parse_decimal
from shoalmark.operators.joins import join_on, repeat_rows, union_tables
from shoalmark.operators.numbering import TaxonEncoder
from shoalmark.operators.validation import was_counted, was_measured
from shoalmark.survey import SAMPLE_NAME_KEY, TAXON_KEY

POSITION = ("latitude_dd", "longitude_dd")

_MAX_UNCOLLAPSED_ROWS = 100_000


def metadata_join_keys(facts: DataFrame, extra_keys: Sequence[str] = ()) -> list[str]:
    """Return the keys for joining facts to their metadata.

    Archived facts have only the sample URL. Uploaded facts also carry the sample name as entered,
    which must match too. ``extra_keys`` lists additional columns to join on.
    """
    return [
        *extra_keys,
        "sample_url",
        *(name for name in SAMPLE_NAME_KEY if name in facts.columns),
    ]


def with_row_weights(facts: DataFrame) -> DataFrame:
    """Add ``repeats``, the number of input rows that each output row represents.

    Aggregating duplicates requires a shuffle, so it is done only if a sample could overload a task.
    """
    row_counts = facts.groupBy("sample_url").agg(count("*").alias("n_rows"))
    if row_counts.filter(col("n_rows") > _MAX_UNCOLLAPSED_ROWS).isEmpty():
        return facts.withColumn("repeats", lit(1))
    return facts.groupBy(*facts.columns).agg(count("*").alias("repeats"))


def sample_records(metadata: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per sample with its name, record count (``copies``) and success counts."""
    return metadata.groupBy(*extra_keys, "sample_url", *SAMPLE_NAME_KEY).agg(
        count("*").alias("copies"),
        count_if(was_measured()).alias("measured_copies"),
        count_if(was_measured() & was_counted()).alias("complete_copies"),
    )


def _join_sample_records(
    facts: DataFrame, records: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    joined_df = join_on(facts, records, metadata_join_keys(facts, extra_keys), "left")
    return joined_df.withColumn("copies", coalesce("copies", lit(1)))


def weigh_facts(
    facts: DataFrame, metadata: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Left join facts to ``sample_records``. Unmatched facts get a ``copies`` value of 1."""
    return _join_sample_records(facts, sample_records(metadata, extra_keys), extra_keys)


def enrich_facts(
    facts: DataFrame, metadata: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the given metadata columns to each fact, and the record's ``copies`` as a weight."""
    group_cols = dict.fromkeys([*metadata_join_keys(facts), *columns])
    return _join_sample_records(
        facts, metadata.groupBy(*group_cols).agg(count("*").alias("copies"))
    )


def attach_metadata(
    facts: DataFrame, metadata: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per fact and matching metadata row. Unmatched facts appear once, with nulls.

    By default, every metadata column not already in the facts is added.
    """
    if columns is None:
        columns = [name for name in metadata.columns if name not in facts.columns]
    return repeat_rows(enrich_facts(facts, metadata, columns), col("copies")).drop(
        "copies"
    )


def attach_sample_keys(facts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the campaign and sample names via ``attach_metadata``, encoding taxa for the join."""
    attach = partial(attach_metadata, metadata=metadata, columns=SAMPLE_NAME_KEY)
    if not set(TAXON_KEY) <= set(facts.columns):
        return attach(facts)
    return TaxonEncoder.of_labels(facts).through(facts, attach)


def distinct_samples(metadata: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns once per sample, assuming records that share a URL are duplicates."""
    return metadata.select("sample_url", *columns).distinct()


def counted_samples(metadata: DataFrame, *columns: str) -> DataFrame:
    """Return the samples whose video was counted, for which a missing taxon is a true absence."""
    return distinct_samples(metadata.filter(was_counted()), *columns)


def filter_valid_coordinates(metadata: DataFrame) -> DataFrame:
    """Parse the coordinates as numbers and keep the rows with a valid latitude and longitude."""
    parsed_df = metadata.withColumns({name: parse_decimal(name) for name in POSITION})
    return parsed_df.filter(is_latitude("latitude_dd") & is_longitude("longitude_dd"))


def rows_per_sample(
    counts: DataFrame, lengths: DataFrame, metadata: DataFrame | None = None
) -> DataFrame:
    """Return each given table's row count and each fact table's fish total per sample URL."""
    one = lit(1)
    projections = [
        counts.select(
            "sample_url", one.alias("count_rows"), col("count").alias("total_count")
        ),
        lengths.select(
            "sample_url", one.alias("length_rows"), col("number").alias("total_number")
        ),
    ]
    total_cols = ["count_rows", "length_rows", "total_count", "total_number"]
    if metadata is not None:
        projections.append(metadata.select("sample_url", one.alias("metadata_rows")))
        total_cols.insert(0, "metadata_rows")
    agg_exprs = [sum_or_zero(name).alias(name) for name in total_cols]
    return union_tables(*projections).groupBy("sample_url").agg(*agg_exprs)
