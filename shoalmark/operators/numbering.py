"""Integer surrogate keys that replace sample and taxon names in numeric computations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, monotonically_increasing_id

from shoalmark.cluster.scratch import stage, stage_all
from shoalmark.operators.joins import join_on, union_tables, union_with_label
from shoalmark.survey import TAXON_KEY

TAXON_ID = "_taxon"

_TAXON_LABELS = (*TAXON_KEY, "caab_code", "scientific_name")


def with_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ID that is consecutive within each partition.

    The input must be sorted within partitions so that IDs are deterministic across task retries,
    and the result must be materialised before it is used more than once.
    """
    return df.withColumn(name, monotonically_increasing_id())


def _label_columns(facts: DataFrame) -> list[str]:
    return [name for name in _TAXON_LABELS if name in facts.columns]


class TaxonEncoder:
    """Dictionary-encode the taxa in fact tables as integer IDs to reduce shuffle size.

    Taxon names make up most of a shuffled fact row, as sample names repeat across rows and compress
    well. There are few taxa, so Spark broadcasts the lookup unless its measured size is large.
    """

    def __init__(self, *facts: DataFrame, by: Sequence[str] = TAXON_KEY):
        self.by = list(by)
        taxa = union_tables(*(df.select(*by) for df in facts)).distinct()
        self.table = stage(with_ids(taxa.sortWithinPartitions(*by), TAXON_ID))

    @classmethod
    def of_labels(cls, facts: DataFrame) -> TaxonEncoder:
        """Build an encoder that also encodes the code and display name columns, if present."""
        return cls(facts, by=_label_columns(facts))

    @classmethod
    def of_each(cls, *facts: DataFrame) -> list[TaxonEncoder]:
        """Build an ``of_labels`` encoder for each table in a single job."""
        labels_by_source = {
            str(i): df.select(*_label_columns(df)) for i, df in enumerate(facts)
        }
        unioned = union_with_label("_source", labels_by_source)
        shared_encoder = cls(unioned, by=unioned.columns)
        encoders = [copy(shared_encoder) for _ in facts]
        for encoder, (source, df) in zip(encoders, labels_by_source.items()):
            source_taxa = shared_encoder.table.filter(col("_source") == source)
            encoder.by, encoder.table = df.columns, source_taxa.select(
                *df.columns, TAXON_ID
            )
        return encoders

    def numbered(self, facts: DataFrame) -> DataFrame:
        """Replace taxon names with ``TAXON_ID``, dropping rows whose taxon has no ID."""
        return join_on(facts, self.table, self.by, "inner").drop(*self.by)

    def named(self, df: DataFrame) -> DataFrame:
        """Decode ``TAXON_ID`` back to taxon names."""
        return df.join(self.table, TAXON_ID, "left").drop(TAXON_ID)

    def through(
        self, facts: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Encode the facts, apply ``transform`` and decode the result.

        ``transform`` must preserve its input columns and must not depend on taxon names.
        """
        result = self.named(transform(self.numbered(facts)))
        column_order = dict.fromkeys([*facts.columns, *result.columns])
        return result.select(*(f"`{name.replace('`', '``')}`" for name in column_order))


class MaxnMatrix(NamedTuple):
    """MaxN as a sparse matrix: ``entries`` has ``row``, ``column`` and a positive ``maxn``."""

    samples: DataFrame
    taxa: DataFrame
    entries: DataFrame


def maxn_matrix(
    samples: DataFrame, counts: DataFrame, by: Sequence[str] = TAXON_KEY
) -> MaxnMatrix:
    """Build a sparse MaxN matrix with a ``row`` per sample and a ``column`` per taxon.

    ``samples`` must be distinct. Taxa are ordered by descending frequency.
    """
    positive_counts = counts.filter(col("count") > 0)
    taxa = (
        positive_counts.groupBy(*by).count().orderBy(desc("count"), *by).drop("count")
    )
    samples, taxa = stage_all(
        with_ids(samples.sortWithinPartitions("sample_url"), "row"),
        with_ids(taxa, "column"),
    )
    encoded = join_on(positive_counts, taxa, by, "inner").select(
        "sample_url", "column", "count"
    )
    entries = (
        join_on(encoded, samples.select("sample_url", "row"), ["sample_url"], "inner")
        .groupBy("row", "column")
        .agg(F.max("count").alias("maxn"))
    )
    return MaxnMatrix(samples, taxa, entries)
