"""Identify fish community types by k-means clustering of sample profiles.

Initialisation follows k-means|| (Bahmani et al., "Scalable k-means++", VLDB 2012). A few rounds
oversample candidate centres, each favouring profiles far from the earlier candidates. Every sample
is assigned to its nearest candidate, and the resulting clusters are merged using Ward's criterion.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count_if,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
    zip_with,
)

from shoalmark.cluster.scratch import IterationCheckpointer, staged
from shoalmark.models.profiles import ProfileMatrix, array_of, cached_profiles

_SEEDING_ROUNDS = 2
_OVERSAMPLING_FACTOR = 2

_MAX_ITERATIONS = 100
# Squared distances below this are rounding errors.
_EPSILON = 1e-14


def _compute_centroids(
    profiles: ProfileMatrix, labels: DataFrame, sizes: np.ndarray
) -> DataFrame:
    """Compute the per-cluster means of each ``column``, as the array ``weights``."""
    row_weight = lit((1 / np.maximum(sizes, 1)).tolist())[col("cluster")]
    scores = array_of("if(cluster = {at}, share, 0)", len(sizes))
    weighted_labels = labels.withColumn("share", row_weight).withColumn(
        "scores", scores
    )
    return profiles.accumulate(weighted_labels, len(sizes))


def _compute_centroid_distances(
    profiles: ProfileMatrix,
    labels: DataFrame,
    sizes: np.ndarray,
    checkpointer: IterationCheckpointer,
) -> DataFrame:
    """Compute each row's distance to its assigned and nearest centroids.

    ``distance`` is the distance to the centroid of the assigned ``cluster``, and ``gap`` is the
    squared distance to the ``nearest`` centroid.
    """
    num_clusters = len(sizes)
    with staged(_compute_centroids(profiles, labels, sizes)) as centroids:
        (sq_norms,) = centroids.agg(
            array_of("sum(pow(weights[{at}], 2))", num_clusters)
        ).first()
        offsets = lit(np.where(sizes > 0, 1 + np.array(sq_norms), np.inf).tolist())
        sq_distances = zip_with(
            offsets, "scores", lambda offset, score: offset - 2 * score
        )
        assigned_sq_dist = get("squares", col("cluster"))
        min_sq_dist = array_min("squares")
        return checkpointer.stage(
            profiles.project(centroids, num_clusters)
            .select("row", sq_distances.alias("squares"))
            .join(labels, "row", "left")
            .select(
                "row",
                "cluster",
                when(assigned_sq_dist < _EPSILON, 0.0)
                .otherwise(sqrt(assigned_sq_dist))
                .alias("distance"),
                (array_position("squares", min_sq_dist) - 1)
                .cast("int")
                .alias("nearest"),
                min_sq_dist.alias("gap"),
            )
        )


def _sample_candidate_centres(
    profiles: ProfileMatrix,
    draws_per_round: int,
    seed: int,
    checkpointer: IterationCheckpointer,
) -> tuple[DataFrame, np.ndarray]:
    """Sample candidate centres; return each row's nearest as ``cluster``, and the cluster sizes."""
    distances = profiles.entries.select("row").distinct().withColumn("gap", lit(1.0))
    candidate_ids: set[int] = set()
    for round_idx in range(_SEEDING_ROUNDS):
        # Weighted sampling: the minimum exponential variate picks a row in proportion to its rate (gap).
        uniform = f"(shiftrightunsigned(xxhash64(row, {seed}, {round_idx}, {{at}}), 11) + 1) / {2**53}"
        sampled_ids = array_of(f"min_by(row, -ln({uniform}) / gap)", draws_per_round)
        candidate_ids |= set(
            distances.filter(col("gap") > _EPSILON).agg(sampled_ids).first()[0]
        ) - {None}
        indexed_candidates = posexplode(
            lit(sorted(candidate_ids)).cast("array<long>")
        ).alias("cluster", "row")
        labels = distances.sparkSession.range(1, numPartitions=1).select(
            indexed_candidates
        )
        distances = _compute_centroid_distances(
            profiles, labels, np.ones(len(candidate_ids)), checkpointer
        )
    (sizes,) = distances.agg(
        array_of("count_if(nearest = {at})", len(candidate_ids))
    ).first()
    return distances.select("row", col("nearest").alias("cluster")), np.array(sizes)


def _cluster_candidate_centres(
    gram_matrix: np.ndarray, sizes: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Assign each candidate to a cluster by Ward linkage, given the centroids' Gram matrix."""
    membership = np.diag(sizes)[sizes > 0]
    while len(membership) > num_clusters:
        cluster_sizes = membership.sum(axis=1)
        cluster_gram = (
            membership
            @ gram_matrix
            @ membership.T
            / np.outer(cluster_sizes, cluster_sizes.astype(float))
        )
        sq_distances = (
            np.add.outer(cluster_gram.diagonal(), cluster_gram.diagonal())
            - 2 * cluster_gram
        )
        merge_cost = sq_distances / np.add.outer(1 / cluster_sizes, 1 / cluster_sizes)
        np.fill_diagonal(merge_cost, np.inf)
        target, source = np.unravel_index(merge_cost.argmin(), merge_cost.shape)
        membership[target] += membership[source]
        membership = np.delete(membership, source, axis=0)
    return membership.argmax(axis=0)


def _initialise_labels(
    profiles: ProfileMatrix,
    num_clusters: int,
    seed: int,
    checkpointer: IterationCheckpointer,
) -> tuple[DataFrame, np.ndarray]:
    """Return the initial ``cluster`` of every row and the size of each cluster."""
    candidate_labels, sizes = _sample_candidate_centres(
        profiles, _OVERSAMPLING_FACTOR * num_clusters, seed, checkpointer
    )
    gram_rows = (
        _compute_centroids(profiles, candidate_labels, sizes)
        .select("weights", posexplode("weights").alias("cell", "weight"))
        .groupBy("cell")
        .agg(array_of("sum(weight * weights[{at}])", len(sizes)))
    )
    candidate_to_cluster = _cluster_candidate_centres(
        np.array([row for _, row in sorted(gram_rows.collect())]), sizes, num_clusters
    )
    labels = candidate_labels.withColumn(
        "cluster", lit(candidate_to_cluster.tolist())[col("cluster")]
    )
    return labels, np.bincount(candidate_to_cluster, sizes, num_clusters).astype(
        np.int64
    )


def _run_kmeans(
    profiles: ProfileMatrix, num_clusters: int, tolerance: float, seed: int
) -> DataFrame:
    """Run Lloyd's algorithm until it converges within ``tolerance`` and no empty cluster can be filled."""
    checkpointer = IterationCheckpointer()
    labels, sizes = _initialise_labels(profiles, num_clusters, seed, checkpointer)
    assigned_to_nearest = False
    for _ in range(_MAX_ITERATIONS):
        distances = _compute_centroid_distances(profiles, labels, sizes, checkpointer)
        nearest = col("nearest")
        stats = distances.agg(
            count_if(~nearest.eqNullSafe(col("cluster"))).alias("moved"),
            array_of("count_if(nearest = {at})", num_clusters).alias("sizes"),
            F.max(struct("distance", "row", "cluster")).alias("outlier"),
        ).first()
        if not assigned_to_nearest or stats.moved > tolerance * profiles.size:
            labels = distances.select("row", nearest.alias("cluster"))
            sizes = np.array(stats.sizes)
            assigned_to_nearest = True
        elif sizes.all() or stats.outlier.distance == 0:
            return distances
        else:
            empty_cluster = int(sizes.argmin())
            new_label = when(col("row") == stats.outlier.row, empty_cluster).otherwise(
                col("cluster")
            )
            labels = distances.select("row", new_label.alias("cluster"))
            assigned_to_nearest = False
            sizes[[empty_cluster, stats.outlier.cluster]] += (1, -1)
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} passes.")


def cluster_assemblages(
    metadata: DataFrame,
    counts: DataFrame,
    num_clusters: int = 8,
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Return the ``cluster`` and centroid ``distance`` of each counted sample that contains fish.

    At most a ``tolerance`` fraction of the samples are closer to another cluster's centroid.
    """
    if num_clusters < 1:
        raise ValueError("There must be at least one cluster.")
    with cached_profiles(metadata, counts) as profiles:
        if profiles.size > 0:
            assignments = _run_kmeans(profiles, num_clusters, tolerance, seed)
        else:
            assignments = profiles.entries.withColumns(
                {"cluster": lit(0), "distance": lit(0.0)}
            )
        return profiles.samples.join(assignments, "row").select(
            "sample_url", "cluster", "distance"
        )
