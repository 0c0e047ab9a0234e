"""Sort-based exact deduplication using only built-in Spark functions.

The corpus is range-partitioned by content using sampled boundaries, each partition is sorted
externally, and each text is compared in full with the previous row. Hashes only affect partitioning
and sort order; they never determine equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from shoalmark.cluster.scratch import stage
from shoalmark.cluster.tiles import get_shuffle_partitions
from shoalmark.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    filter_documents_by_key,
    text_or_empty,
)

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_WHITE_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

# To keep the sampled range boundaries small, the key is a text prefix plus a hash of the full
# text. The hash also separates the many texts that share a prefix.
_PREFIX_BYTES = 16
_RANGE_KEY = ("lead", "digest")

_SAMPLES_PER_RANGE = 100
_SPLITS_PER_RANGE = 2


def _normalise_text() -> Column:
    return regexp_replace(text_or_empty(), _WHITE_SPACE, " ").cast("binary")


def _find_skewed_digests(docs: DataFrame, num_partitions: int) -> DataFrame:
    """Return the salt bucket count (``pieces``) for each ``digest`` that would overload a partition.

    Each must make up a minimum fraction of the sample, so there are at most a few per partition.
    """
    sample_size = _SAMPLES_PER_RANGE * num_partitions
    sample = docs.sample(min(1.0, sample_size / max(1, docs.count())), seed=0)
    num_buckets = ceil(count("*") * _SPLITS_PER_RANGE / _SAMPLES_PER_RANGE)
    bucket_counts = sample.groupBy(xxhash64(_normalise_text()).alias("digest")).agg(
        num_buckets.alias("pieces")
    )
    return stage(bucket_counts.filter(col("pieces") > 1))


def _aggregate_runs(df: DataFrame, partition_columns: tuple[str, ...]) -> DataFrame:
    """Sort by ``content`` and aggregate each run of consecutive equal values.

    Each row gets its run's ``keep_id`` and total ``group_size``; the first row is marked ``kept``.
    """
    sorted_window = Window.partitionBy(*partition_columns).orderBy(
        "content", *DOCUMENT_KEY_COLUMNS
    )
    cumulative_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy(*partition_columns, "run")
    return (
        df.withColumn(
            "kept", ~lag("content").over(sorted_window).eqNullSafe(col("content"))
        )
        .withColumn("run", count_if("kept").over(cumulative_window))
        .withColumn("content", when(col("kept") & col("is_split"), col("content")))
        .withColumns(
            {
                "keep_id": F.min("doc_id").over(run_window),
                "group_size": F.sum("group_size").over(run_window),
            }
        )
    )


def _group_duplicates(docs: DataFrame) -> DataFrame:
    num_partitions = get_shuffle_partitions(docs)
    docs = docs.select("doc_id", "text")
    salt = pmod(xxhash64("doc_id", spark_partition_id()), col("pieces"))
    partitioned = (
        docs.select("doc_id", *document_key(), _normalise_text().alias("content"))
        .withColumn("lead", substring("content", 1, _PREFIX_BYTES))
        .withColumn("digest", xxhash64("content"))
        .join(broadcast(_find_skewed_digests(docs, num_partitions)), "digest", "left")
        .withColumns(
            {"piece": coalesce(salt, lit(0)), "is_split": col("pieces").isNotNull()}
        )
        .repartitionByRange(num_partitions, *_RANGE_KEY, "piece")
        .withColumns(
            {"text_sha256": sha2("content", 256), "group_size": lit(1).cast("long")}
        )
    )
    runs = stage(_aggregate_runs(partitioned, (*_RANGE_KEY, "piece")))

    # Skewed texts were salted across several buckets. Merge their runs by comparing the first rows.
    run_keys = ["lead", "digest", "piece", "piece_run"]
    runs = runs.withColumnRenamed("run", "piece_run")
    merged_runs = _aggregate_runs(
        runs.filter(col("kept") & col("is_split")), _RANGE_KEY
    ).select(*run_keys, struct("keep_id", "group_size", "kept").alias("whole"))
    return runs.join(broadcast(merged_runs), run_keys, "left").withColumns(
        {
            "keep_id": coalesce("whole.keep_id", "keep_id"),
            "group_size": coalesce("whole.group_size", "group_size"),
            "kept": col("kept") & coalesce("whole.kept", lit(True)),
        }
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space; ``text_sha256`` hashes this normalised form. Null and empty texts are equal. Exactly one
    row per group is kept, even among identical rows: one with the smallest id, the group's
    ``keep_id``. It is null only if all ids in the group are null. Very long texts are compared in
    full. Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    return _group_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all their original columns."""
    return filter_documents_by_key(docs, _group_duplicates(docs).filter("kept"))
