"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute SetSketch registers for each document's shingle set. Identical sets become one node.
2. Assign nodes to buckets by LSH banding. Buckets with the same minimum node (their pivot) form
   one neighbourhood, so that a pair is not compared again for every band.
3. Send each node's text to the few neighbourhoods whose pivots it shares the most buckets with,
   and to a size-bounded block in each. Within a block, nodes that share a band are filtered by
   their maximum-likelihood similarity estimate, then verified on their full shingle sets.
4. A neighbourhood is resolved if all its members shared one block or ended up in one component.
   The rest are merged into candidate clusters, where ``crowds`` finds the remaining edges exactly.

Only edges that connect two different components are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shoalmark.cluster.scratch import stage, staged
from shoalmark.cluster.tiles import get_shuffle_partitions
from shoalmark.llm.crowds import find_cross_group_edges
from shoalmark.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    apply_text_udf,
    filter_documents_by_key,
)
from shoalmark.llm.similarity import EDGE_SCHEMA, SUMMARY_SCHEMA, SimilarityConfig
from shoalmark.operators.components import connected_components
from shoalmark.operators.joins import join_on, with_match

_VISITS = 4

# If a neighbourhood exceeds one block, its pairs are only sampled, so small blocks work as well.
_SAMPLED_TOGETHER = 64


def _build_nodes(summaries: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, represented by its first document."""
    node = col("row").alias("node")
    first_doc = F.min(
        struct(*DOCUMENT_KEY_COLUMNS, node, "doc_id", "bytes", "n_shingles", "buckets")
    )
    nodes = (
        summaries.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first_doc.alias("first"))
    )
    return stage(nodes.select("digest", "first.*"))


def _assign_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with every ``pivot`` of its shared buckets, ranked in ``choice``."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    pivots = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    by_shared_buckets = Window.partitionBy("node").orderBy(desc("count"), "pivot")
    return stage(
        join_on(node_buckets, pivots.filter(col("size") > 1), ["bucket"], "inner")
        .groupBy("pivot", "node")
        .count()
        .join(
            nodes.select("node", *DOCUMENT_KEY_COLUMNS, "bytes", "n_shingles"), "node"
        )
        .withColumn("choice", row_number().over(by_shared_buckets))
        .drop("count")
    )


def _plan_neighbourhoods(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each neighbourhood's number of ``blocks`` and whether all its members share one."""
    is_assigned = col("choice") <= _VISITS
    blocks_by_count = count_if(is_assigned) / similarity.block_size
    blocks_by_bytes = F.sum(when(is_assigned, col("bytes"))) / similarity.block_bytes
    load_factor = greatest(blocks_by_count, blocks_by_bytes)
    sample_blocks = count_if(is_assigned) / _SAMPLED_TOGETHER
    n_blocks = when(load_factor <= 1, 1).otherwise(
        ceil(greatest(load_factor, sample_blocks))
    )
    all_in_one_block = bool_and(is_assigned) & (n_blocks == 1)
    return members.groupBy("pivot").agg(
        n_blocks.alias("blocks"), all_in_one_block.alias("all_meet")
    )


def _visitors(
    docs: DataFrame, members: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Return one row per member, with its ``text`` and assigned neighbourhoods (``visits``)."""
    assignments = (
        join_on(
            members.filter(col("choice") <= _VISITS), neighbourhoods, ["pivot"], "inner"
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS, "node", "bytes", "n_shingles")
        .agg(collect_list(struct("pivot", "blocks", "choice")).alias("visits"))
    )
    texts = docs.select(*document_key(), make_valid_utf8("text").alias("text"))
    return stage(
        texts.dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .join(assignments, list(DOCUMENT_KEY_COLUMNS))
        .drop(*DOCUMENT_KEY_COLUMNS)
    )


def _find_edges_in_blocks(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # Assign each node twice in its top-ranked neighbourhood to connect the blocks of a large group.
    n_replicas = when(col("choice") == 1, 2).otherwise(1)
    block_ids = transform(
        sequence(lit(1), n_replicas),
        lambda replica: pmod(xxhash64("pivot", "node", replica), "blocks"),
    )
    # Small blocks can still be expensive, so assign a neighbourhood's blocks to tasks round-robin.
    partition_id = pmod(
        F.hash("pivot") + col("block"), lit(get_shuffle_partitions(candidates))
    ).cast("int")
    return stage(
        candidates.select("node", "text", inline("visits"))
        .select(
            "node", "text", "pivot", explode(array_distinct(block_ids)).alias("block")
        )
        .withColumn("task", partition_id)
        .repartitionById(get_shuffle_partitions(candidates), "task")
        .groupBy("task", "pivot", "block")
        .applyInArrow(lambda block: similarity.links(block), EDGE_SCHEMA)
    )


def _add_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("label", coalesce("component", "node")).drop("component")


def _find_unresolved_members(
    members: DataFrame, neighbourhoods: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of neighbourhoods that span multiple components and have uncompared pairs."""
    incomplete = with_match(members, neighbourhoods.filter(~col("all_meet")), ["pivot"])
    incomplete = _add_component_labels(incomplete.select("pivot", "node"), components)
    labels = incomplete.groupBy("pivot").agg(
        (F.min("label") != F.max("label")).alias("differ")
    )
    return stage(join_on(incomplete, labels.filter("differ"), ["pivot"], "semi"))


def _merge_neighbourhoods(unresolved: DataFrame) -> DataFrame:
    """Assign each node one cluster (``crowd``) that covers all its unresolved neighbourhoods."""
    edges = unresolved.select(col("label").alias("a"), col("pivot").alias("b"))
    clusters = connected_components(edges).toDF("label", "crowd")
    return join_on(
        unresolved.select("node", "label").distinct(), clusters, ["label"], "inner"
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = _assign_pivots(nodes)
    neighbourhoods = stage(_plan_neighbourhoods(members, similarity))
    candidates = _visitors(docs, members, neighbourhoods)
    edges = _find_edges_in_blocks(candidates, similarity)
    components = stage(connected_components(edges))
    unresolved = _find_unresolved_members(members, neighbourhoods, components)
    if unresolved.isEmpty():
        return components
    cluster_members = candidates.drop("visits").join(
        _merge_neighbourhoods(unresolved), "node"
    )
    with staged(
        cluster_members.repartition(get_shuffle_partitions(docs), "node")
    ) as clusters:
        extra_edges = find_cross_group_edges(clusters, similarity)
    return (
        components
        if extra_edges.isEmpty()
        else stage(connected_components(edges.union(extra_edges)))
    )


def _group_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    summary = apply_text_udf(similarity.summaries, SUMMARY_SCHEMA)
    text_bytes = octet_length("text").alias("bytes")
    row_id = monotonically_increasing_id().alias("row")
    summaries = docs.select(
        "doc_id", *document_key(), text_bytes, summary.alias("summary")
    )
    summaries = stage(
        summaries.select("doc_id", *DOCUMENT_KEY_COLUMNS, "bytes", "summary.*", row_id)
    )
    nodes = _build_nodes(summaries)
    labelled_nodes = _add_component_labels(
        nodes.drop("buckets"), _find_components(docs, nodes, similarity)
    )
    canonical_docs = labelled_nodes.groupBy("label").agg(
        F.min(struct(*DOCUMENT_KEY_COLUMNS, "node", "doc_id")).alias("leader")
    )
    canonical_by_digest = join_on(
        labelled_nodes, canonical_docs, ["label"], "inner"
    ).select("digest", "leader")
    return join_on(summaries, canonical_by_digest, ["digest"], "left").withColumns(
        {
            "component_id": coalesce("leader.doc_id", "doc_id"),
            "kept": coalesce(col("leader.node") == col("row"), lit(True)),
        }
    )


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle counts as one shingle, and long texts are compared on all their shingles.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Exactly one row with that id is kept per component, even if rows are duplicated. Null
    texts and texts with no words match nothing and are kept. Other columns are ignored regardless
    of name, and empty input returns no rows.
    """
    return _group_duplicates(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents ``near_duplicates`` keeps, with all columns and no duplicate rows."""
    return filter_documents_by_key(
        docs, _group_duplicates(docs, similarity).filter("kept")
    )
