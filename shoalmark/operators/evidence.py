"""Evidence for the quality scores: additive metrics keyed by campaign.

Each function checks one aspect of the survey and returns rows with a ``campaignid`` and metric
columns. Because the metrics are additive, the results of all checks can be unioned and scored in
a single aggregation, large campaigns are partially aggregated before the shuffle, and each
campaign's evidence can be replaced independently.

``within`` lists extra grouping columns, such as ``synthesis_id``; each group is scored separately.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shoalmark.cluster.parallel import run_concurrently
from shoalmark.cluster.scratch import stage
from shoalmark.functions.numbers import positive_part
from shoalmark.operators.catalogue import count_exceeded_limits, large_bodied_carnivores
from shoalmark.operators.joins import join_on, mark_match, union_tables
from shoalmark.operators.numbering import TAXON_ID, TaxonEncoder
from shoalmark.operators.reconcile import all_sightings, counts_with_totals
from shoalmark.operators.samples import (
    metadata_join_keys,
    sample_records,
    weigh_facts,
    with_row_weights,
)
from shoalmark.operators.validation import (
    lengths_not_uploaded,
    meets_standard,
    was_counted,
    was_measured,
)
from shoalmark.standard import STANDARD, SurveyStandard
from shoalmark.survey import SAMPLE_NAME_KEY, TAXON_KEY

# Dimension columns, which are used as grouping keys rather than summed.
_QUALIFIERS = ("count", "stereo_maxn", "is_carnivore")


def _select_terms(
    df: DataFrame, within: Sequence[str], *dimensions: str, **metrics: Column
) -> DataFrame:
    metric_cols = [expr.alias(name) for name, expr in metrics.items()]
    return df.select(*within, "campaignid", *dimensions, *metric_cols)


def of_metadata(
    metadata: DataFrame, within: Sequence[str] = (), standard: SurveyStandard = STANDARD
) -> DataFrame:
    """Return metadata row metrics: total, meeting the standard, and missing length uploads."""
    return _select_terms(
        metadata,
        within,
        metadata_rows=lit(1),
        passing_rows=meets_standard(standard).cast("int"),
        not_uploaded_rows=lengths_not_uploaded(standard).cast("int"),
    )


def of_sample_names(
    metadata: DataFrame, facts: Mapping[str, DataFrame], within: Sequence[str] = ()
) -> DataFrame:
    """Return sample name metrics for each table in ``facts``, keyed by 'count' or 'length'.

    ``<source>_names`` counts the names used and ``known_<source>_names`` those in the metadata.
    ``measured_without_<source>`` counts successfully measured samples with no rows in that table.
    """
    join_keys = metadata_join_keys(next(iter(facts.values())), within)
    if any(metadata_join_keys(df, within) != join_keys for df in facts.values()):
        return union_tables(
            *(of_sample_names(metadata, {key: facts[key]}, within) for key in facts)
        )

    flagged = (
        df.select(*join_keys, lit(True).alias(source)) for source, df in facts.items()
    )
    source_flags = (
        union_tables(*flagged)
        .groupBy(*join_keys)
        .agg(*(F.max(source).alias(source) for source in facts))
    )
    is_known = count("copies") > 0
    metrics = {}
    for source in facts:
        is_used = count(source) > 0
        metrics[f"{source}_names"] = is_used
        metrics[f"known_{source}_names"] = is_used & is_known
        metrics[f"measured_without_{source}"] = count_if(
            (col("measured_copies") > 0) & col(source).isNull()
        )
    return (
        join_on(source_flags, sample_records(metadata, within), join_keys, "full")
        .groupBy(*within, *SAMPLE_NAME_KEY)
        .agg(*(expr.cast("long").alias(name) for name, expr in metrics.items()))
        .drop("sample")
    )


def counted_taxa(
    metadata: DataFrame, counts: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct taxa counted in each campaign."""
    encoder = TaxonEncoder(counts)
    keys = [*within, "campaignid", TAXON_ID]
    encoded = with_row_weights(
        encoder.numbered(counts.select(*metadata_join_keys(counts, within), *TAXON_KEY))
    )
    # Range partitioning keeps a sample's rows together, so the repeated campaign id compresses well.
    partitioned = (
        weigh_facts(encoded, metadata, within).select(*keys).repartitionByRange(*keys)
    )
    return encoder.named(partitioned.distinct()).select(
        *within, "campaignid", *TAXON_KEY
    )


def of_taxa(
    metadata: DataFrame,
    counts: DataFrame,
    catalogue: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return metrics for each campaign's distinct counted taxa: total and found in the catalogue."""
    flagged = mark_match(
        counted_taxa(metadata, counts, within), catalogue, TAXON_KEY, "is_known"
    )
    return _select_terms(
        flagged, within, taxa=lit(1), known_taxa=col("is_known").cast("int")
    )


def of_counts(
    metadata: DataFrame,
    counts: DataFrame,
    lengths: DataFrame,
    carnivores: DataFrame | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return row counts and measurement surplus and shortfall by ``count`` and ``stereo_maxn``.

    A count without measured fish adds no shortfall. If ``carnivores`` is given, ``is_carnivore`` is
    added as a dimension, so five scores can share one reconciliation of counts and lengths.
    """
    extra_cols = []
    if carnivores is not None:
        counts = mark_match(counts, carnivores, TAXON_KEY, "is_carnivore")
        extra_cols = ["is_carnivore"]
    difference = (col("number_length") - col("count")) * col("comparisons")
    return _select_terms(
        counts_with_totals(metadata, counts, lengths, extra_cols, within),
        within,
        "count",
        "stereo_maxn",
        *extra_cols,
        count_rows=col("count_rows"),
        checks=col("checks"),
        surplus=positive_part(difference),
        shortfall=positive_part(-difference),
    )


def of_all_sightings(
    metadata: DataFrame, counts: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Like ``of_counts``, but also treat taxa only counted or only measured as discrepancies.

    Length totals have no sample URL, so success flags are joined on sample name.
    """
    successes = (
        metadata.filter(was_counted() & was_measured())
        .groupBy(*SAMPLE_NAME_KEY)
        .agg(count("*").cast("double").alias("successes"))
    )
    num_measured = when(col("has_measurements"), col("number_length")).otherwise(0)
    count_rows = col("count_rows")
    difference = when(count_rows.isNull(), num_measured).otherwise(
        num_measured - col("count")
    )
    difference = difference * col("successes") * coalesce(count_rows, lit(1))
    return _select_terms(
        join_on(
            all_sightings(metadata, counts, lengths), successes, SAMPLE_NAME_KEY, "left"
        ),
        (),
        "count",
        count_rows=count_rows,
        surplus=positive_part(difference),
        shortfall=positive_part(-difference),
    )


def of_sizes(
    metadata: DataFrame,
    lengths: DataFrame,
    catalogue: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return length metrics: total rows, rows with a null ``number``, fish and oversize fish."""
    number = col("number")
    metrics = {
        "length_rows": count("*"),
        "unnumbered_rows": count_if(number.isNull()),
        "fish": F.sum(number),
        "oversize_fish": F.sum(number * col("limits_exceeded")),
    }
    per_sample = (
        count_exceeded_limits(lengths, catalogue)
        .groupBy(*metadata_join_keys(lengths, within))
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    weighted = {name: col(name) * col("copies") for name in metrics}
    return _select_terms(weigh_facts(per_sample, metadata, within), within, **weighted)


def compact_evidence(evidence: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum the metrics by their grouping keys to minimise the number of rows stored."""
    keys = [
        *within,
        "campaignid",
        *(name for name in _QUALIFIERS if name in evidence.columns),
    ]
    sums = [F.sum(name).alias(name) for name in evidence.columns if name not in keys]
    return evidence.groupBy(*keys).agg(*sums)


def of_survey(
    metadata: DataFrame,
    counts: DataFrame,
    lengths: DataFrame,
    catalogue: DataFrame,
    within: Sequence[str] = (),
    standard: SurveyStandard = STANDARD,
) -> DataFrame:
    """Compute and stage the evidence for all ten scores. The five checks run as concurrent jobs."""
    checks = [
        partial(
            of_counts,
            metadata,
            counts,
            lengths,
            large_bodied_carnivores(catalogue, standard),
        ),
        partial(of_sizes, metadata, lengths, catalogue),
        partial(of_taxa, metadata, counts, catalogue),
        partial(of_sample_names, metadata, {"count": counts, "length": lengths}),
        partial(of_metadata, metadata, standard=standard),
    ]

    def run_check(check: Callable[[Sequence[str]], DataFrame]) -> DataFrame:
        return stage(compact_evidence(check(within), within))

    return union_tables(
        *run_concurrently(
            metadata.sparkSession, [partial(run_check, check) for check in checks]
        )
    )
