"""Pairwise species co-occurrence.

Co-occurrence counts are computed as a tiled product of the sparse occupancy matrix with its
transpose. Names are split into blocks by descending frequency, and samples into stripes. A task
multiplies two blocks over one stripe and emits only the non-zero sums, so per-sample pairs are
never materialised as rows and no task holds more than one tile at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, greatest, least, struct

from shoalmark.cluster.scratch import stage
from shoalmark.cluster.tiles import hash_bucket, get_shuffle_partitions
from shoalmark.functions.names import scientific_name
from shoalmark.operators.numbering import maxn_matrix
from shoalmark.operators.samples import counted_samples

_NAMES_PER_BLOCK = 2048
_SAMPLES_PER_STRIPE = 50_000
_TILE_KEYS = ("stripe", "block_a", "block_b")


def _flatten(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy()


def _multiply_tile(tile: pa.Table) -> pa.Table:
    """For each pair of ids, count the rows with one in ``ids_a`` and the other in ``ids_b``."""
    lists_a = tile["ids_a"].combine_chunks()
    lists_b = tile["ids_b"].combine_chunks()
    ids = _flatten(lists_a)
    row_indices = lists_a.value_parent_indices().to_numpy()
    id_order = np.argsort(ids)
    unique_ids, offsets = np.unique(ids[id_order], return_index=True)
    min_id_b = _flatten(lists_b).min()
    results = []
    for id_a, matching_rows in zip(
        unique_ids, np.split(row_indices[id_order], offsets[1:])
    ):
        ids_b = _flatten(lists_b.take(matching_rows))
        pair_counts = np.bincount(ids_b[ids_b > id_a] - min_id_b)
        nonzero = np.flatnonzero(pair_counts)
        results.append(
            np.stack(
                [np.full(len(nonzero), id_a), nonzero + min_id_b, pair_counts[nonzero]]
            )
        )
    return pa.table(dict(zip(("id_a", "id_b", "together"), np.hstack(results))))


def partition_by_tile(
    entries: DataFrame, sample_count: int, block_size: int
) -> DataFrame:
    """Collect each sample's ids for every pair of blocks and repartition by tile.

    This limits skew by distributing a sample with very many names across many tasks.
    """
    num_stripes = max(
        get_shuffle_partitions(entries), math.ceil(sample_count / _SAMPLES_PER_STRIPE)
    )
    id_lists = entries.groupBy("row", expr(f"column div {block_size}")).agg(
        collect_list("column")
    )
    lists_a, lists_b = (
        id_lists.toDF("row", f"block_{side}", f"ids_{side}") for side in "ab"
    )
    return (
        lists_a.join(lists_b.hint("merge"), "row")
        .filter(col("block_a") <= col("block_b"))
        .withColumn("stripe", hash_bucket(num_stripes, "row"))
        .repartition(num_stripes, *_TILE_KEYS)
    )


def _count_shared_samples(
    entries: DataFrame, sample_count: int, block_size: int
) -> DataFrame:
    """Count shared rows as ``together`` for each pair of matrix columns with ``id_a < id_b``."""
    return (
        partition_by_tile(entries, sample_count, block_size)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(_multiply_tile, "id_a long, id_b long, together long")
        .groupBy("id_a", "id_b")
        .agg(F.sum("together").alias("together"))
    )


def name_cooccurrence(
    metadata: DataFrame, counts: DataFrame, names_per_block: int = _NAMES_PER_BLOCK
) -> DataFrame:
    """Compute Jaccard index and lift for each pair of scientific names sharing a counted sample."""
    named_counts = counts.withColumn("name", scientific_name())
    matrix = maxn_matrix(counted_samples(metadata), named_counts, by=["name"])
    sample_count = matrix.samples.count()
    entries = stage(matrix.entries.drop("maxn"))
    name_frequencies = stage(
        entries.groupBy("column").count().join(matrix.taxa, "column")
    )

    pairs = _count_shared_samples(entries, sample_count, names_per_block)
    for side in "ab":
        lookup = name_frequencies.select("column", struct("name", "count")).toDF(
            f"id_{side}", side
        )
        pairs = pairs.join(lookup, f"id_{side}")
    taxon_a = least("a", "b")
    taxon_b = greatest("a", "b")
    shared_samples = col("together")
    samples_a = taxon_a["count"]
    samples_b = taxon_b["count"]
    return pairs.select(
        taxon_a["name"].alias("name_a"),
        taxon_b["name"].alias("name_b"),
        shared_samples,
        samples_a.alias("samples_a"),
        samples_b.alias("samples_b"),
        (shared_samples / (samples_a + samples_b - shared_samples)).alias("jaccard"),
        (
            shared_samples
            * float(sample_count)
            / (samples_a.cast("double") * samples_b)
        ).alias("lift"),
    )
