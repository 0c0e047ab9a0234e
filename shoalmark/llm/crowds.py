"""Exact similarity join within dense clusters (``crowd``) of texts that LSH banding cannot separate.

These are typically pages generated from one template. Three steps avoid an all-pairs comparison.

1. Shingles found in only one group cannot produce an edge and are dropped. Shingles that occur in
   the same set of nodes are merged into one weighted token, so a whole template becomes one token.
2. Tokens are sorted rarest first. Similar nodes can differ by only a bounded weight, so their first
   shared token lies in a prefix of both token lists. This prefix filter (Chaudhuri, Ganti and
   Kaushik, ICDE 2006) partitions a cell of nodes into one child cell per prefix token. The same
   holds for the next shared token, so cells are split repeatedly while that reduces shuffle volume,
   which also separates pages that differ only in common values.
3. The remaining cells are compared in tiles of bounded size. A cell's largest group is compared
   only with the other groups.

No step loses an edge. Only cells that no token can split, such as two large groups just below the
similarity threshold, cost the product of their sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoalmark.cluster.scratch import stage
from shoalmark.cluster.tiles import get_shuffle_partitions
from shoalmark.llm.documents import apply_text_udf
from shoalmark.llm.similarity import EDGE_SCHEMA, SimilarityConfig
from shoalmark.operators.joins import join_on, with_match, without_match

# Splitting needs an extra pass, so it must reduce a cell's cost below this fraction of the original.
_WORTHWHILE = 0.75


def _build_token_profiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each node's ``tokens``, rarest first, and their cumulative weights as ``bounds``."""
    shingles = apply_text_udf(similarity.shingles, "array<long>")
    node_shingles = members.select(
        "crowd", "node", "label", explode(shingles).alias("shingle")
    )
    node_shingles = node_shingles.withColumn("shingle", xxhash64("crowd", "shingle"))
    tokens = stage(
        node_shingles.groupBy("shingle")
        .agg(
            bit_xor(xxhash64("node")).alias("token"),
            count("*").alias("holders"),
            (F.min("label") != F.max("label")).alias("is_shared"),
        )
        .filter("is_shared")
        .groupBy("token", "holders")
        .agg(F.min("shingle").alias("shingle"), count("*").alias("weight"))
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy("holders", "token")
    )
    return (
        join_on(node_shingles, tokens, ["shingle"], "inner")
        .select(
            "node",
            struct(cumulative_weight.cast("int").alias("bound"), "token").alias(
                "entry"
            ),
        )
        .groupBy("node")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .selectExpr(
            "node",
            "entries.token AS tokens",
            "array_prepend(entries.bound, 0) AS bounds",
        )
    )


def _build_initial_cells(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one ``cell`` per cluster from the nodes with enough cross-group overlap to form an edge.

    The next token that a node shares with a similar node is at index ``next`` or later, and the
    total weight of the tokens preceding it is at most ``allowance``.
    """
    numerator, denominator = similarity.ratio
    sizes = members.select(col("crowd").alias("cell"), "node", "label", "n_shingles")
    min_sizes = sizes.groupBy("cell").agg(F.min("n_shingles").alias("smallest"))
    min_match_size = greatest(
        "smallest", ceil(col("n_shingles") * float(numerator) / denominator)
    )
    min_overlap = ceil(
        (col("n_shingles") + min_match_size)
        * float(numerator)
        / (numerator + denominator)
    )
    return stage(
        join_on(sizes, min_sizes, ["cell"], "inner")
        .join(_build_token_profiles(members, similarity), "node")
        .withColumns(
            {"allowance": element_at("bounds", -1) - min_overlap, "next": lit(0)}
        )
        .filter(col("allowance") >= 0)
        .withColumn("parent", col("cell"))
        .drop("smallest")
    )


def _split_cells(nodes: DataFrame) -> DataFrame:
    """Explode each node into one child cell per candidate for its next shared token.

    Two nodes may share no further tokens, so the end of the token list also gets a cell.
    """
    prefix_length = size(F.filter("bounds", lambda bound: bound <= col("allowance")))
    token_index = col("chosen")
    next_index = least(token_index + 1, size("tokens"))
    weight = get("bounds", next_index) - get("bounds", token_index)
    return (
        nodes.withColumn("chosen", explode(sequence("next", prefix_length - 1)))
        .withColumns(
            {
                "parent": col("cell"),
                "cell": xxhash64("cell", get("tokens", token_index)),
                "allowance": col("allowance") + weight,
                "next": next_index,
            }
        )
        .drop("chosen")
    )


def _plan_cell_layout(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each multi-group cell's ``main`` group, block counts and ``cost`` in shuffled tokens."""
    main_load = col("largest.load")
    other_load = col("load") - col("largest.load")
    main_blocks, other_blocks = (
        ceil(load / similarity.block_tokens) for load in (main_load, other_load)
    )
    cost = other_load * (
        other_blocks + main_blocks - 1.0
    ) + main_load * other_blocks.cast("double")
    return stage(
        nodes.groupBy("parent", "cell", "label")
        .agg(F.sum(size("bounds")).alias("load"))
        .groupBy("parent", "cell")
        .agg(
            F.max(struct("load", "label")).alias("largest"), F.sum("load").alias("load")
        )
        .filter(other_load > 0)
        .withColumns(
            {"main_blocks": main_blocks, "stray_blocks": other_blocks, "cost": cost}
        )
        .withColumn("main", col("largest.label"))
        .drop("largest", "load")
    )


def _tiles(nodes: DataFrame, layout: DataFrame) -> DataFrame:
    """Build block pairs that compare each node outside a cell's main group with the whole cell.

    The main group has its own blocks, which are never paired with each other.
    """
    is_outside_main = col("label") != col("main")
    node_hash = xxhash64("cell", "node")
    other_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    block = when(is_outside_main, pmod(node_hash, other_blocks)).otherwise(
        other_blocks + pmod(node_hash, main_blocks)
    )
    num_partners = when(is_outside_main, other_blocks + main_blocks).otherwise(
        other_blocks
    )
    return (
        join_on(nodes, layout.drop("parent"), ["cell"], "inner")
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .filter(col("partner") != block)
        .withColumns(
            {"low": least(block, "partner"), "high": greatest(block, "partner")}
        )
        .select(
            "cell", "low", "high", "node", "label", "n_shingles", "tokens", "bounds"
        )
    )


def _iter_tiles(nodes: DataFrame, similarity: SimilarityConfig) -> Iterator[DataFrame]:
    """Yield, for each pass, the tiles of the cells that are not worth splitting further."""
    layout = _plan_cell_layout(nodes, similarity)
    while not (large_cells := layout.filter(col("stray_blocks") > 1)).isEmpty():
        child_nodes = _split_cells(with_match(nodes, large_cells, ["cell"]))
        child_layout = _plan_cell_layout(child_nodes, similarity)
        costs = child_layout.groupBy(col("parent").alias("cell")).agg(
            F.sum("cost").alias("if_split")
        )
        should_split = coalesce("if_split", lit(0)) < _WORTHWHILE * col("cost")
        cells_to_split = stage(
            large_cells.join(costs, "cell", "left").filter(should_split).select("cell")
        )
        if cells_to_split.isEmpty():
            break
        yield _tiles(nodes, without_match(layout, cells_to_split, ["cell"]))
        layout = stage(
            with_match(child_layout, cells_to_split.toDF("parent"), ["parent"])
        )
        nodes = stage(with_match(child_nodes, layout, ["cell"]))
    if not layout.isEmpty():
        yield _tiles(nodes, layout)


def _links_in(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    # Small inputs can be compute-heavy here, so set the partition count instead of sizing by bytes.
    tile_keys = ("cell", "low", "high")
    groups = tiles.repartition(get_shuffle_partitions(tiles), *tile_keys).groupBy(
        *tile_keys
    )
    return stage(
        groups.applyInArrow(lambda tile: similarity.links_by_tokens(tile), EDGE_SCHEMA)
    )


def find_cross_group_edges(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect similar nodes in a ``crowd`` across ``label``s.

    ``members`` must have one row per ``node``, with its ``text`` and ``n_shingles``.
    """
    passes = _iter_tiles(_build_initial_cells(members, similarity), similarity)
    empty_edges = members.select(col("node").alias("a"), col("node").alias("b")).limit(
        0
    )
    return reduce(
        DataFrame.union, (_links_in(tiles, similarity) for tiles in passes), empty_edges
    )
