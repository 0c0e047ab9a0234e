"""Species composition profiles as a distributed sparse matrix.

A sample's profile holds the square root of each taxon's relative abundance (the Hellinger
transform), so it has unit norm and is not dominated by one large school. Only the non-zero entries
of the profile matrix are stored. Vectors indexed by sample or by taxon are also DataFrames, so
neither dimension has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt

from shoalmark.cluster.tiles import get_shuffle_partitions
from shoalmark.operators.numbering import maxn_matrix
from shoalmark.operators.samples import counted_samples

# Dot products with unit vectors are summed in fixed-point arithmetic at this scale, so sums are
# independent of row order and identical profiles get identical results.
_FIXED_POINT_SCALE = 2**60


def array_of(template: str, length: int) -> Column:
    """Build an array column from a SQL template, substituting each index for ``{at}``."""
    return expr(f"array({', '.join(template.format(at=i) for i in range(length))})")


@dataclass(frozen=True)
class ProfileMatrix:
    """Sparse profile matrix. ``row`` indexes samples and ``column`` taxa, most common first."""

    samples: DataFrame
    entries: DataFrame
    size: int

    def project(self, vectors: DataFrame, n_vectors: int) -> DataFrame:
        """Return the dot products of each ``row`` with the vectors as a ``scores`` array.

        ``vectors`` holds one ``weights`` array per ``column``; missing columns count as zeros.
        Each vector must have a norm of at most 1.
        """
        term = f"bigint(value * weights[{{at}}] * {_FIXED_POINT_SCALE})"
        scores = array_of(f"coalesce(sum({term}), 0) / {_FIXED_POINT_SCALE}", n_vectors)
        weighted = self.entries.join(
            vectors.select("column", "weights"), "column", "left"
        )
        return weighted.groupBy("row").agg(scores.alias("scores"))

    def accumulate(self, row_scores: DataFrame, n_vectors: int) -> DataFrame:
        """Sum the profiles, weighted by ``scores``, into one ``weights`` array per ``column``."""
        scored = self.entries.join(
            row_scores.select("row", "scores").hint("merge"), "row"
        )
        sums = array_of("sum(value * scores[{at}])", n_vectors)
        return scored.groupBy("column").agg(sums.alias("weights"))


@contextmanager
def cached_profiles(metadata: DataFrame, counts: DataFrame) -> Iterator[ProfileMatrix]:
    """Yield the profiles of counted samples with fish, cached until the context exits.

    Entries stay partitioned and sorted by sample, with at most one per sample and taxon. Repeated
    multiplications do not shuffle them as long as the taxon vectors are small enough to broadcast.
    """
    matrix = maxn_matrix(counted_samples(metadata, "status"), counts)
    relative_abundance = col("maxn") / F.sum("maxn").over(Window.partitionBy("row"))
    entries = (
        matrix.entries.repartition(get_shuffle_partitions(counts), "row")
        .select("row", "column", sqrt(relative_abundance).alias("value"))
        .persist()
    )
    try:
        yield ProfileMatrix(
            matrix.samples, entries, size=entries.select("row").distinct().count()
        )
    finally:
        entries.unpersist()
