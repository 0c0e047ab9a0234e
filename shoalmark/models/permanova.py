"""Test the effect of protection on fish community composition with PERMANOVA.

The test (Anderson, Austral Ecology 2001) sums squared Bray-Curtis dissimilarities over all pairs of
a location's samples. Pairs are never materialised as rows: samples are hashed into blocks, and a
task reduces the pairs between two blocks (a tile) to one sum per permutation. Every task derives
the same permutations from a seed, by first drawing the number of protected samples in each block
and then shuffling the labels within the block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoalmark.cluster.scratch import stage
from shoalmark.cluster.tiles import get_shuffle_partitions
from shoalmark.operators.joins import join_on, with_match
from shoalmark.operators.numbering import maxn_matrix
from shoalmark.operators.samples import counted_samples
from shoalmark.standard import FISHED, NO_TAKE

_TILE_KEY = ("location", "low", "high")
_DISPERSION_SCHEMA = pa.schema(
    {"location": pa.string(), "permutation": pa.int64()}
    | dict.fromkeys(("total", "observed", "permuted"), pa.float64())
)

# To allow for rounding, sums of squares within this fraction of the total are treated as equal.
_ROUNDING_TOLERANCE = 1e-10


def _permute_statuses(
    layout: list[dict], block: int, seed: int, permutations: int
) -> np.ndarray:
    """Return a block's permuted protection flags, with shape (samples, permutations)."""
    sizes = [entry["samples"] for entry in layout]
    n_protected = sum(entry["protected"] for entry in layout)
    allocations = np.random.default_rng(seed).multivariate_hypergeometric(
        sizes, n_protected, permutations
    )
    block_index = [entry["block"] for entry in layout].index(block)
    is_protected = np.arange(sizes[block_index])[:, None] < allocations[:, block_index]
    return np.random.default_rng([seed, block + 1]).permuted(is_protected, axis=0)


def _bray_curtis_matrix(
    samples: np.ndarray, taxa: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute Bray-Curtis dissimilarities from non-zero entries with 0-based sample indices."""
    totals = np.bincount(samples, values)
    shared = np.zeros((len(totals), len(totals)))
    taxon_order = np.argsort(taxa)
    for entries in np.split(
        taxon_order, np.flatnonzero(np.diff(taxa[taxon_order])) + 1
    ):
        rows = samples[entries]
        shared[rows[:, None], rows] += np.minimum.outer(
            values[entries], values[entries]
        )
    return 1 - 2 * shared / np.add.outer(totals, totals)


def _tile_sums_of_squares(
    tile: pa.Table, tile_info: pa.Table, permutations: int
) -> pa.Table:
    """Compute one tile's contribution to the total and within-status sums of squares.

    ``tile_info`` has one row with the location's block layout, or no rows if either block is empty.
    """
    if not len(tile_info):
        return _DISPERSION_SCHEMA.empty_table()
    tile = tile.sort_by(
        [(name, "ascending") for name in ("block", "draw", "row", "column")]
    )
    is_new_sample = np.append(True, np.diff(tile["row"].to_numpy()) != 0)
    entries = (
        np.cumsum(is_new_sample) - 1,
        tile["column"].to_numpy(),
        tile["value"].to_numpy(),
    )
    samples = tile.filter(is_new_sample)
    blocks = samples["block"].to_numpy()
    pair_mask = np.not_equal.outer(blocks, blocks) | (blocks[0] == blocks[-1])
    squares = np.triu(_bray_curtis_matrix(*entries) ** 2 * pair_mask, 1)

    layout = tile_info["layout"][0].as_py()
    seed = tile_info["seed"][0].as_py() % 2**64
    permuted = [
        _permute_statuses(layout, int(b), seed, permutations) for b in np.unique(blocks)
    ]
    statuses = np.column_stack(
        [samples["is_protected"].to_numpy(), np.vstack(permuted)]
    )
    n_protected, n_samples = (
        sum(entry[name] for entry in layout) for name in ("protected", "samples")
    )
    ss_within = sum(
        (members * (squares @ members)).sum(axis=0) / size
        for members, size in (
            (statuses, n_protected),
            (~statuses, n_samples - n_protected),
        )
    )
    return pa.table(
        {
            "location": pa.repeat(tile["location"][0], permutations),
            "permutation": np.arange(permutations),
            "total": np.full(permutations, squares.sum() / n_samples),
            "observed": np.full(permutations, ss_within[0]),
            "permuted": ss_within[1:],
        }
    )


def _assign_blocks(samples: DataFrame, block_size: int) -> DataFrame:
    """Keep samples at testable locations and hash each to a ``block`` in ``[0, blocks)``."""
    testable_locations = (
        samples.groupBy("location")
        .agg(count_if("is_protected").alias("protected"), count("*").alias("samples"))
        .filter(col("protected").between(2, col("samples") - 2))
        .select("location", ceil(col("samples") / block_size).alias("blocks"))
    )
    return (
        join_on(samples, testable_locations, ["location"], "inner")
        .withColumn("draw", xxhash64("sample_url"))
        .withColumn("block", pmod("draw", "blocks"))
        .drop("sample_url")
    )


def _tile_layouts(samples: DataFrame, seed: int) -> DataFrame:
    """Return one row per tile with its location's block ``layout`` and ``seed``."""
    layout = sort_array(collect_list(struct("block", "samples", "protected")))
    return (
        samples.groupBy("location", "block")
        .agg(count("*").alias("samples"), count_if("is_protected").alias("protected"))
        .groupBy("location")
        .agg(layout.alias("layout"), xxhash64("location", lit(seed)).alias("seed"))
        .withColumn("low", explode("layout.block"))
        .repartition(get_shuffle_partitions(samples), "location", "low")
        .withColumn("high", explode("layout.block"))
        .filter(col("low") <= col("high"))
    )


def protection_permanova(
    metadata: DataFrame,
    counts: DataFrame,
    permutations: int = 1999,
    seed: int = 0,
    block_size: int = 512,
) -> DataFrame:
    """Test no-take against fished samples at each location with at least two of each.

    Only counted samples with fish are included, using fourth-root transformed MaxN. The spread
    columns are sums of squares: a group's summed squared pairwise dissimilarities divided by its
    size. ``p_value`` is the fraction of status permutations, including the observed one, whose
    ``within_spread`` is no greater than the observed value.
    """
    if permutations < 1:
        raise ValueError("The test needs at least one permutation.")
    eligible = metadata.filter(col("status").isin(NO_TAKE, FISHED)).dropna(
        subset="location"
    )
    eligible = eligible.withColumn("is_protected", col("status") == NO_TAKE)
    with_fish = with_match(eligible, counts.filter(col("count") > 0), ["sample_url"])
    matrix = maxn_matrix(counted_samples(with_fish, "location", "is_protected"), counts)
    samples = stage(_assign_blocks(matrix.samples, block_size))

    entries = matrix.entries.withColumn("value", F.pow("maxn", 0.25)).drop("maxn")
    tiles = (
        join_on(entries, samples, ["row"], "inner")
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("blocks", "partner")
    )
    tiles, layouts = (
        df.repartition(get_shuffle_partitions(counts), *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (tiles, stage(_tile_layouts(samples, seed)))
    )
    is_as_extreme = col("permuted") <= col("observed") + _ROUNDING_TOLERANCE * col(
        "total"
    )
    results = (
        tiles.cogroup(layouts)
        .applyInArrow(
            lambda tile, tile_info: _tile_sums_of_squares(
                tile, tile_info, permutations
            ),
            from_arrow_schema(_DISPERSION_SCHEMA),
        )
        .groupBy("location", "permutation")
        .agg(*(F.sum(name).alias(name) for name in ("total", "observed", "permuted")))
        .groupBy("location")
        .agg(
            F.min("total").alias("total_spread"),
            F.min("observed").alias("within_spread"),
            ((1 + count_if(is_as_extreme)) / (1 + permutations)).alias("p_value"),
        )
    )
    return (
        samples.groupBy("location")
        .agg(count("*").alias("samples"))
        .join(results, "location")
    )
