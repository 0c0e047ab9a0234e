"""Reconcile the number of fish counted with the number measured.

A sighting has many length rows, so lengths are pre-aggregated by sample URL before the metadata
join. Counts already have about one row per sighting, and adaptive query execution splits skewed
samples. Taxa are encoded as integer IDs for shuffles, and rows are range-partitioned by sample name
and taxon. This co-locates a sample's rows so that its name compresses well, while still splitting
a very large campaign or a frequently used name across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    map_from_entries,
    struct,
    when,
)

from shoalmark.functions.missing import is_present, strict_sum, sum_or_zero
from shoalmark.functions.numbers import percentage, positive_part
from shoalmark.operators.joins import (
    join_on,
    repeat_rows,
    union_tables,
    union_with_label,
)
from shoalmark.operators.numbering import TAXON_ID, TaxonEncoder
from shoalmark.operators.samples import (
    enrich_facts,
    distinct_samples,
    metadata_join_keys,
    weigh_facts,
    with_row_weights,
)
from shoalmark.operators.validation import (
    clean_metadata,
    lengths_not_uploaded,
    was_counted,
    was_measured,
)
from shoalmark.survey import SAMPLE_NAME_KEY, SIGHTING_KEY, TAXON_KEY

_ENCODED_SIGHTING_KEYS = (*SAMPLE_NAME_KEY, TAXON_ID)
_TAXA_PER_LIST = 512


def _weighted_lengths(
    metadata: DataFrame, lengths: DataFrame, within: Sequence[str]
) -> DataFrame:
    is_measured = is_present("length_mm")
    totals_by_url = lengths.groupBy(*metadata_join_keys(lengths, within), TAXON_ID).agg(
        strict_sum("number").alias("fish"),
        strict_sum("number", where=is_measured).alias("measured"),
        bool_or(is_measured).alias("any_measured"),
    )
    weighted_cols = [
        (col(name) * col("copies")).alias(name) for name in ("fish", "measured")
    ]
    joined_df = weigh_facts(totals_by_url, metadata, within)
    return joined_df.select(
        *within, *_ENCODED_SIGHTING_KEYS, *weighted_cols, "any_measured"
    )


def _totals() -> dict[str, Column]:
    any_measured = col("any_measured")
    return {
        "stereo_maxn": strict_sum("fish", where=any_measured.isNotNull()),
        "number_length": strict_sum("measured", where=any_measured),
        "has_measurements": bool_or(any_measured),
    }


def _pooled_lengths(metadata: DataFrame, lengths: DataFrame) -> DataFrame:
    return (
        _weighted_lengths(metadata, lengths, within=())
        .repartitionByRange(*_ENCODED_SIGHTING_KEYS)
        .groupBy(*_ENCODED_SIGHTING_KEYS)
        .agg(*(total.alias(name) for name, total in _totals().items()))
    )


def _align_counts_and_totals(
    metadata: DataFrame,
    counts: DataFrame,
    lengths: DataFrame,
    keep: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Pair each encoded sighting's distinct counts with its totals, keeping unmatched totals."""
    sighting_keys = [*within, *_ENCODED_SIGHTING_KEYS]
    row_weight = col("copies")
    totals = _totals()
    projected_counts = counts.select(
        *metadata_join_keys(counts, within), TAXON_ID, *keep, "count"
    )
    weighted_counts = (
        weigh_facts(with_row_weights(projected_counts), metadata, within)
        .withColumn("copies", row_weight * col("repeats"))
        .select(
            *sighting_keys,
            *keep,
            "count",
            "copies",
            "measured_copies",
            "complete_copies",
        )
    )
    sighting_window = Window.partitionBy(*sighting_keys)
    is_count = col("is_count")
    return (
        union_tables(weighted_counts, _weighted_lengths(metadata, lengths, within))
        .repartitionByRange(*sighting_keys)
        .groupBy(
            *sighting_keys, *keep, "count", row_weight.isNotNull().alias("is_count")
        )
        .agg(
            F.sum(row_weight).alias("count_rows"),
            sum_or_zero(row_weight * col("measured_copies")).alias("checks"),
            # Use a double: this weight times a total is cubic in the copies and can overflow a long.
            sum_or_zero(row_weight.cast("double") * col("complete_copies")).alias(
                "comparisons"
            ),
            *(total.alias(name) for name, total in totals.items()),
        )
        .withColumns(
            {name: F.max(name).over(sighting_window) for name in totals}
            | {"is_counted": F.max(is_count).over(sighting_window)}
        )
        .filter(is_count | ~col("is_counted"))
        .withColumns(
            {name: when(is_count, col(name)) for name in ("checks", "comparisons")}
        )
        .drop("is_count", "is_counted")
    )


def length_totals(metadata: DataFrame, lengths: DataFrame) -> DataFrame:
    """Sum the fish in the length data by sample name and taxon.

    ``stereo_maxn`` includes 3D points (fish that were located but not measured), while
    ``number_length`` excludes them. A total is null if it has no input rows or any row is missing
    ``number``; ``has_measurements`` distinguishes these cases. Samples that share a name are
    aggregated together.
    """
    encoder = TaxonEncoder(lengths)
    totals_df = _pooled_lengths(metadata, encoder.numbered(lengths))
    return encoder.named(totals_df).select(*SIGHTING_KEY, *_totals())


def counts_with_totals(
    metadata: DataFrame,
    counts: DataFrame,
    lengths: DataFrame,
    keep: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each distinct ``count`` per sample name and taxon, with ``length_totals`` and weights.

    ``count_rows`` is the number of rows with that count. A row is checked against its total once
    per metadata row that reports a successful measurement (``checks``), and compared with its
    measured fish once per metadata row that also reports a successful count (``comparisons``).

    Sighting columns are dropped, except for the campaign and those in ``keep`` and ``within``.
    """
    encoder = TaxonEncoder(counts)
    extra_cols = [name for name in keep if name not in TAXON_KEY]
    aligned_df = _align_counts_and_totals(
        metadata, *map(encoder.numbered, (counts, lengths)), extra_cols, within
    )
    weight_cols = ("count_rows", "checks", "comparisons")
    counted_df = encoder.named(aligned_df.filter(col("count_rows").isNotNull()))
    return counted_df.select(
        *within, "campaignid", *keep, "count", *weight_cols, *_totals()
    )


def all_sightings(
    metadata: DataFrame, counts: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Like ``counts_with_totals``, but keep the sighting key and the totals that have no count."""
    encoder = TaxonEncoder(counts, lengths)
    aligned_df = _align_counts_and_totals(
        metadata, encoder.numbered(counts), encoder.numbered(lengths)
    )
    return encoder.named(aligned_df).select(
        *SIGHTING_KEY, *aligned_df.drop(*_ENCODED_SIGHTING_KEYS).columns
    )


def reconcile_counts(
    metadata: DataFrame, counts: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Join every count row to its length totals and success flags.

    Each count row is repeated to match its weight in the scores: m * m times if its metadata record
    occurs m times, since the record is matched once for the names and again for the flags.
    """
    flag_cols = ("successful_count", "successful_length")
    encoder = TaxonEncoder(counts)
    taxon_id = col(TAXON_ID)
    enriched_df = enrich_facts(
        encoder.numbered(counts), metadata, [*SAMPLE_NAME_KEY, *flag_cols]
    )
    # Join totals in small buckets of taxa so that a sample's rows stay co-located and compress well.
    taxon_bucket = floor(taxon_id / _TAXA_PER_LIST).alias("_list")
    map_entry = struct(taxon_id, struct("stereo_maxn", "number_length"))
    totals_df = (
        _pooled_lengths(metadata, encoder.numbered(lengths))
        .groupBy(*SAMPLE_NAME_KEY, taxon_bucket)
        .agg(map_from_entries(collect_list(map_entry)).alias("_totals"))
    )
    taxon_totals = {
        name: col("_totals")[taxon_id][name]
        for name in ("stereo_maxn", "number_length")
    }
    joined_df = join_on(
        enriched_df.select("*", taxon_bucket),
        totals_df,
        [*SAMPLE_NAME_KEY, "_list"],
        "left",
    )
    aligned_df = joined_df.withColumns(taxon_totals).drop("_totals")
    return encoder.named(repeat_rows(aligned_df, col("copies") * col("copies"))).select(
        "sample_url",
        *SIGHTING_KEY,
        "count",
        "stereo_maxn",
        "number_length",
        (col("number_length") - col("count")).alias("difference"),
        *flag_cols,
    )


def campaigns_without_lengths(metadata: DataFrame) -> DataFrame:
    """Count each campaign's metadata rows and flag whether all report lengths as not uploaded."""
    return metadata.groupBy("campaignid").agg(
        count("*").alias("metadata_rows"),
        bool_and(lengths_not_uploaded()).alias("length_not_uploaded"),
    )


def campaign_totals(
    metadata: DataFrame, counts: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Return each campaign's row and fish totals per table, the denominators of its scores."""

    def aggregate_by_sample(
        facts: DataFrame, value_col: str, row_count_col: str
    ) -> DataFrame:
        sample_totals = facts.groupBy(*metadata_join_keys(facts)).agg(
            count("*").alias(row_count_col), strict_sum(value_col).alias(value_col)
        )
        weighted_cols = [
            (col(name) * col("copies")).alias(name)
            for name in (row_count_col, value_col)
        ]
        return weigh_facts(sample_totals, metadata).select("campaignid", *weighted_cols)

    partial_totals = union_tables(
        campaigns_without_lengths(metadata),
        aggregate_by_sample(counts, "count", "count_rows"),
        aggregate_by_sample(lengths, "number", "length_rows"),
    )
    return partial_totals.groupBy("campaignid").agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("metadata_rows", "count_rows", "length_rows")
        ),
        strict_sum("count", where=col("count_rows") > 0).alias("total_count"),
        strict_sum("number", where=col("length_rows") > 0).alias("total_number"),
        F.max("length_not_uploaded").alias("length_not_uploaded"),
    )


def compare_counts_and_lengths(
    counts: DataFrame, lengths: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each table's row count, the MaxN and the sums of ``count`` and ``number`` per key.

    Nulls are treated as 0. Both inputs may be streaming DataFrames.
    """
    facts = union_with_label(
        "source",
        {
            "count": counts.select(*keys, coalesce("count", lit(0)).alias("count")),
            "length": lengths.select(*keys, "number"),
        },
    )
    return facts.groupBy(*keys).agg(
        count_if(col("source") == "count").alias("count_rows"),
        count_if(col("source") == "length").alias("length_rows"),
        F.max("count").alias("maxn"),
        sum_or_zero("count").alias("total_count"),
        sum_or_zero("number").alias("total_number"),
    )


def _complete_sightings(
    metadata: DataFrame, counts: DataFrame, lengths: DataFrame, metadata_col: str
) -> DataFrame:
    """Run ``compare_counts_and_lengths`` by sample and taxon for samples counted and measured."""
    samples = distinct_samples(
        metadata.filter(was_counted() & was_measured()), metadata_col
    )
    sightings = compare_counts_and_lengths(counts, lengths, ["sample_url", *TAXON_KEY])
    return join_on(sightings, samples, ["sample_url"], "inner")


def one_sided_records(
    metadata: DataFrame, counts: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Return the taxa found in only the counts or only the lengths of a fully successful sample."""
    has_counts = col("count_rows") > 0
    has_lengths = col("length_rows") > 0
    return (
        _complete_sightings(metadata, counts, lengths, "campaignid")
        .filter(has_counts != has_lengths)
        .select(
            "sample_url",
            *TAXON_KEY,
            "campaignid",
            when(has_counts, "count_only").otherwise("length_only").alias("side"),
            (col("count_rows") + col("length_rows")).alias("n_rows"),
            (col("total_count") + col("total_number")).alias("individuals"),
        )
    )


def observer_agreement(
    metadata: DataFrame, counts: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Summarise how often and by how much each length observer's totals differ from the MaxN."""
    difference = col("total_number") - col("maxn")
    return (
        _complete_sightings(
            clean_metadata(metadata), counts, lengths, "observer_length"
        )
        .filter(col("maxn") > 0)
        .groupBy("observer_length")
        .agg(
            count_distinct("sample_url").alias("samples"),
            count("*").alias("records"),
            percentage(count_if(difference == 0), count("*")).alias("agreeing_pct"),
            F.sum(positive_part(difference)).alias("surplus"),
            F.sum(positive_part(-difference)).alias("shortfall"),
        )
    )
