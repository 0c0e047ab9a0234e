"""Estimate each taxon's abundance gain in no-take areas, with a bootstrap confidence interval.

Resampling with replacement only changes how often each MaxN value occurs. A replicate is
therefore one multinomial draw over a taxon's frequency table, regardless of the number of samples.
Large tables are split into buckets (the ``lot`` column). Every bucket reproduces the same random
allocation of samples to buckets and then distributes its own allocation among its exact values,
so buckets can be processed independently in any task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shoalmark.cluster.scratch import stage
from shoalmark.cluster.tiles import hash_bucket, get_shuffle_partitions
from shoalmark.functions.missing import sum_or_zero
from shoalmark.operators.abundance import sightings
from shoalmark.operators.joins import join_on
from shoalmark.operators.samples import counted_samples
from shoalmark.standard import FISHED, NO_TAKE
from shoalmark.survey import TAXON_KEY

_CI_QUANTILES = (0.025, 0.975)

# MaxN values up to the threshold share one bucket; larger values are hashed into extra buckets.
_LARGE_MAXN_THRESHOLD = 1000
_LARGE_MAXN_BUCKETS = 255
_DRAWS_PER_BATCH = 1 << 22


def _bootstrap_bucket_sums(bucket: dict, n_samples: int, replicates: int) -> np.ndarray:
    """Return a bucket's MaxN sum for each bootstrap replicate of ``n_samples`` samples."""
    seed = [bucket["seed"] % 2**64, int(bucket["is_inside"])]
    sizes = {
        entry["lot"]: entry["held"]
        for entry in bucket["lots"]
        if entry["is_inside"] == seed[1]
    }
    probabilities = (
        np.array([*sizes.values(), n_samples - sum(sizes.values())]) / n_samples
    )
    allocations = np.random.default_rng(seed).multinomial(
        n_samples, probabilities, size=replicates
    )
    n_draws = allocations[:, list(sizes).index(bucket["lot"])]

    values, frequencies = np.array(
        [(row["maxn"], row["samples"]) for row in bucket["table"]], float
    ).T
    rng = np.random.default_rng([*seed, bucket["lot"] + 1])
    batches = np.array_split(
        n_draws, math.ceil(replicates * len(values) / _DRAWS_PER_BATCH)
    )
    draws = (
        rng.multinomial(batch, frequencies / frequencies.sum()) for batch in batches
    )
    return np.concatenate([draw @ values for draw in draws])


def protection_effect(
    metadata: DataFrame,
    counts: DataFrame,
    min_occupied: int = 20,
    replicates: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute no-take and fished mean MaxN, with a 95% confidence interval for the difference.

    Only taxa seen in at least ``min_occupied`` no-take or fished samples are reported. Each taxon's
    random generator is seeded by its name, so reruns and retried tasks give the same interval.
    """
    samples = counted_samples(
        metadata.filter(col("status").isin(NO_TAKE, FISHED)), "status"
    )
    is_protected = col("status") == NO_TAKE
    n_no_take, n_fished = samples.agg(
        count_if(is_protected), count_if(~is_protected)
    ).first()

    @arrow_udf("array<double>")
    def bootstrap_gains(buckets: pa.Array) -> pa.Array:
        gains = []
        for bucket in map(pa.StructScalar.as_py, buckets):
            n_samples, sign = (n_no_take, 1) if bucket["is_inside"] else (n_fished, -1)
            gains.append(
                sign * _bootstrap_bucket_sums(bucket, n_samples, replicates) / n_samples
            )
        return pa.array(gains, pa.list_(pa.float64()))

    is_inside = col("is_inside")
    maxn = col("maxn")
    fish_count = col("fish")
    bucket_id = when(maxn <= _LARGE_MAXN_THRESHOLD, 0).otherwise(
        1 + hash_bucket(_LARGE_MAXN_BUCKETS, "maxn")
    )
    buckets = stage(
        sightings(samples, counts)
        .groupBy(*TAXON_KEY, is_protected.alias("is_inside"), "maxn")
        .agg(count("*").alias("samples"))
        .groupBy(*TAXON_KEY, "is_inside", bucket_id.alias("lot"))
        .agg(
            F.sum("samples").alias("held"),
            F.sum(maxn * col("samples")).alias("fish"),
            sort_array(collect_list(struct("maxn", "samples"))).alias("table"),
        )
    )
    taxa = (
        buckets.groupBy(*TAXON_KEY)
        .agg(
            F.sum("held").alias("occupied"),
            (sum_or_zero(when(is_inside, fish_count)) / max(n_no_take, 1)).alias(
                "mean_no_take"
            ),
            (sum_or_zero(when(~is_inside, fish_count)) / max(n_fished, 1)).alias(
                "mean_fished"
            ),
            sort_array(collect_list(struct("is_inside", "lot", "held"))).alias("lots"),
        )
        .filter((col("occupied") >= min_occupied) & lit(n_no_take > 0 and n_fished > 0))
        .withColumn("seed", xxhash64(*TAXON_KEY, lit(seed)))
    )
    total_gains = aggregate(
        sort_array(collect_list("gains")),
        array_repeat(lit(0.0), replicates),
        lambda acc, gains: zip_with(acc, gains, lambda a, b: a + b),
    )
    ci_low, ci_high = (
        col("gains")[math.ceil(q * replicates) - 1] for q in _CI_QUANTILES
    )
    return (
        join_on(buckets, taxa, TAXON_KEY, "inner")
        .repartition(get_shuffle_partitions(counts), *TAXON_KEY, "is_inside", "lot")
        .withColumn(
            "gains",
            bootstrap_gains(struct("seed", "is_inside", "lot", "lots", "table")),
        )
        .groupBy(*TAXON_KEY, "mean_no_take", "mean_fished")
        .agg(sort_array(total_gains).alias("gains"))
        .withColumns({"gain_low": ci_low, "gain_high": ci_high})
        .drop("gains")
    )
