"""Zero-fill fact tables by adding a row for every missing (sample, taxon) pair.

The output covers every sample and taxon and is much larger than the input, so it is never
shuffled. Taxa are hashed into small buckets (``list``), and samples are bucketed separately
(``stripe``). Each task processes one pair of buckets (``tile``), along with the taxa already
recorded for each sample, and generates the missing rows in the partition that writes them.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    struct,
    when,
)

from shoalmark.cluster.parallel import run_concurrently
from shoalmark.cluster.scratch import stage
from shoalmark.cluster.tiles import hash_bucket, every, get_shuffle_partitions
from shoalmark.functions.missing import sum_or_zero
from shoalmark.operators.joins import join_on, union_tables, with_match
from shoalmark.operators.numbering import with_ids
from shoalmark.operators.samples import distinct_samples
from shoalmark.survey import TAXON_KEY, Survey

_TAXA_PER_LIST = 2_000
_ROWS_PER_TASK = 20_000_000
_BROADCAST_BYTES = 16 * 2**20
_TAXON_OVERHEAD_BYTES = 64


def _absences(
    samples: DataFrame,
    taxa: DataFrame,
    facts: DataFrame,
    taxa_per_list: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return the (sample, taxon) pairs missing from ``facts``. ``taxa`` must have an ``id``."""
    taxon_bytes = octet_length(concat_ws("", *TAXON_KEY)) + _TAXON_OVERHEAD_BYTES
    num_taxa, total_bytes = taxa.agg(count("*"), sum_or_zero(taxon_bytes)).first()
    num_taxon_buckets = max(1, math.ceil(num_taxa / taxa_per_list))
    num_tasks = max(
        get_shuffle_partitions(samples),
        math.ceil(samples.count() * num_taxa / _ROWS_PER_TASK),
    )
    num_sample_buckets = math.ceil(num_tasks / num_taxon_buckets)

    def repartition_by_buckets(df: DataFrame, sample_bucket: Column) -> DataFrame:
        partition_id = col("list") * num_sample_buckets + col("stripe")
        with_partition_id = df.withColumn("stripe", sample_bucket).withColumn(
            "tile", partition_id
        )
        return with_partition_id.repartitionById(
            num_taxon_buckets * num_sample_buckets, "tile"
        )

    bucketed_taxa = taxa.withColumn("list", hash_bucket(num_taxon_buckets, "id"))
    expected_taxa = bucketed_taxa.groupBy("list").agg(
        collect_list(struct("id", *TAXON_KEY)).alias("wanted")
    )
    recorded_taxa = (
        join_on(
            facts.select("sample_url", *TAXON_KEY), bucketed_taxa, TAXON_KEY, "inner"
        )
        .groupBy("sample_url", "list")
        .agg(collect_set("id").alias("held"))
    )
    candidates = samples.withColumn("list", every(num_taxon_buckets)).join(
        recorded_taxa, ["sample_url", "list"], "left"
    )
    candidates = repartition_by_buckets(
        candidates, hash_bucket(num_sample_buckets, "sample_url")
    )
    if total_bytes <= broadcast_bytes:
        candidates = candidates.join(broadcast(expected_taxa), "list")
    else:
        candidates = candidates.join(
            repartition_by_buckets(expected_taxa, every(num_sample_buckets)).hint(
                "shuffle_hash"
            ),
            "tile",
        )
    return (
        candidates.select(*samples.columns, "held", explode("wanted").alias("taxon"))
        .filter(col("held").isNull() | ~array_contains("held", col("taxon.id")))
        .select(*samples.columns, *(f"taxon.{rank}" for rank in TAXON_KEY))
    )


def zero_fill(
    metadata: DataFrame,
    facts: DataFrame,
    value: str,
    taxa: DataFrame | None = None,
    taxa_per_list: int = _TAXA_PER_LIST,
    broadcast_bytes: int = _BROADCAST_BYTES,
) -> DataFrame:
    """Return facts for known samples, plus a row with ``value`` 0 per missing sample and taxon.

    Uses ``taxa`` if given, otherwise all taxa in ``facts``, including those of orphan rows. New
    rows are flagged ``added``; their sample columns come from the metadata and the rest are null.
    Taxa are broadcast if their estimated size is at most ``broadcast_bytes``, otherwise shuffled.
    """
    if taxa is not None:
        facts = with_match(facts, taxa, TAXON_KEY)
    taxa = (facts if taxa is None else taxa).select(*TAXON_KEY).distinct()
    taxa = stage(with_ids(taxa.sortWithinPartitions(*TAXON_KEY), "id"))
    shared_cols = [
        name for name in metadata.columns if name in facts.drop("sample_url").columns
    ]
    samples = distinct_samples(metadata, *shared_cols)
    absences = _absences(samples, taxa, facts, taxa_per_list, broadcast_bytes)
    return union_tables(
        with_match(facts, metadata, ["sample_url"]).withColumn("added", lit(False)),
        absences.withColumns({value: lit(0).cast("long"), "added": lit(True)}),
    )


def zero_fill_survey(survey: Survey) -> Survey:
    """Zero-fill a survey's counts and lengths, each using the taxa present in that table."""
    metadata, counts, lengths = survey
    fill_jobs = [
        partial(zero_fill, metadata, counts, "count"),
        partial(zero_fill, metadata, lengths, "number"),
    ]
    return Survey(metadata, *run_concurrently(metadata.sparkSession, fill_jobs))


def filled_taxon_summary(filled_facts: DataFrame, value: str) -> DataFrame:
    """Count samples, rows, zero rows and individuals per taxon in a zero-filled table.

    An added row is unique for its sample and taxon, so counting distinct samples only requires
    shuffling the ``sample_url`` values of the original rows.
    """
    is_added = col("added")
    return (
        filled_facts.groupBy(
            *TAXON_KEY, when(~is_added, col("sample_url")).alias("recorded_in")
        )
        .agg(
            count_if(is_added).alias("added_rows"),
            count("*").alias("saved_rows"),
            count_if(col(value) == 0).alias("zero_rows"),
            F.sum(value).alias("individuals"),
        )
        .groupBy(*TAXON_KEY)
        .agg(
            (count("recorded_in") + F.sum("added_rows")).alias("samples"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("saved_rows", "zero_rows", "individuals")
            ),
        )
    )
