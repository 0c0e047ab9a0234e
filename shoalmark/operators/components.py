"""Connected components of a graph stored as an edge list.

Each node is assigned to the lowest-hash node it is known to be connected to, and the graph is
repeatedly contracted, with a new hash seed each time, until few edges remain. Even if only direct
neighbours were known, each pass would shrink the graph by a constant factor on average (Boegeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020). Here each bounded chunk
of edges is first solved locally within its partition, so co-located edges need only one pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from shoalmark.cluster.scratch import checkpoint, stage
from shoalmark.operators.joins import join_on

# Half a million edges, at Arrow's default batch size.
_BATCHES_PER_CHUNK = 50
_EDGES_PER_CHUNK = 500_000


def _min_connected_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its component."""
    parent = np.arange(num_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _local_representatives(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the lowest-hash node in its local component."""
    chunk = pa.Table.from_batches(batches)
    endpoints = np.concatenate([chunk["a"], chunk["b"]])
    hashes = np.concatenate([chunk["hash_a"], chunk["hash_b"]])
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes[first_indices])
    roots = _min_connected_nodes(
        *np.argsort(hash_order)[inverse_indices].reshape(2, -1), len(nodes)
    )
    return pa.record_batch(
        {"node": nodes[hash_order], "component": nodes[hash_order][roots]}
    )


def _label_chunk_components(
    edges: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    hashes = (
        xxhash64(lit(seed), endpoint).alias(f"hash_{endpoint}") for endpoint in "ab"
    )
    return edges.select("a", "b", *hashes).mapInArrow(
        lambda batches: map(
            _local_representatives, batched(batches, batches_per_chunk)
        ),
        "node long, component long",
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    representative = min_by("component", xxhash64(lit(seed), "component")).alias(
        "component"
    )
    return (
        _label_chunk_components(edges, seed, _BATCHES_PER_CHUNK)
        .groupBy("node")
        .agg(representative)
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = join_on(
            edges,
            representatives.toDF(endpoint, f"leader_{endpoint}"),
            [endpoint],
            "inner",
        )
    endpoints = ("leader_a", "leader_b")
    cross_edges = edges.filter(col("leader_a") != col("leader_b"))
    return cross_edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` of an edge list with long columns ``a`` and ``b``.

    A component is labelled by one of its own nodes.
    """
    mappings = []
    edges = stage(edges.distinct())
    while (num_edges := edges.count()) > _EDGES_PER_CHUNK:
        # Coalesce the small partitions left by contraction, as full chunks merge more nodes per pass.
        chunks = edges.coalesce(math.ceil(num_edges / _EDGES_PER_CHUNK))
        mappings.append(checkpoint(_choose_representatives(chunks, seed=len(mappings))))
        edges = checkpoint(_contract_edges(edges, mappings[-1]))

    # The remaining edges fit in a single chunk, so no further contraction is needed.
    labels = stage(
        _label_chunk_components(
            edges.coalesce(1), len(mappings), batches_per_chunk=num_edges + 1
        )
    )
    for representatives in reversed(mappings):
        relabelled = join_on(
            representatives, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = relabelled.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels
