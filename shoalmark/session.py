"""Spark session creation and tuning for the survey jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from shoalmark.cluster import files
from shoalmark.sources import schemas
from shoalmark.sources.tables import SURVEY_TABLES, get_table_path

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Row-level joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches are aggregated per taxon, and a task processes far more taxa than the default of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Streams accept arbitrarily late data, so their state must be able to exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The remaining settings reduce per-query overhead, which adds up in iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

_GROWING_TABLES = (*SURVEY_TABLES, schemas.COUNT_UPLOADS, schemas.LENGTH_UPLOADS)
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_STORED_BYTES_PER_PARTITION = 4 * 2**20
_SCAN_BYTES = 16 * 2**20
_SHUFFLE_BYTES = 8 * 2**20


def build_session(
    app_name: str = "shoalmark",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session: local if ``local_cores`` is set, else on the spark-submit master."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        # Survey tables compress so well that even a few megabytes should be split across tasks.
        builder = builder.config("spark.sql.files.openCostInBytes", "512k")
    return builder.config(map=dict(settings or {})).getOrCreate()


def tune_session_for_input(spark: SparkSession, data_dir: str) -> SparkSession:
    """Return a session based on ``spark`` whose partition count scales with the input size.

    Spark sizes partitions by compressed bytes, and survey rows are about 20 times larger in memory,
    so the default sizes would spill. Explicitly configured sizes take precedence, and ``spark`` is
    not modified. If the whole input fits in one scan partition, ``spark`` itself is returned.
    """
    input_bytes = sum(
        files.size(spark, get_table_path(data_dir, table.name))
        for table in _GROWING_TABLES
    )
    if input_bytes <= _SCAN_BYTES:
        return spark
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partition_settings = {
        _FIRST_PARTITIONS: max(
            min_partitions, input_bytes // _STORED_BYTES_PER_PARTITION
        ),
        "spark.sql.files.maxPartitionBytes": _SCAN_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_BYTES,
    }
    tuned_session = spark.newSession()
    inherited_settings = tuned_session.conf.getAll
    for key, value in (partition_settings | spark.conf.getAll).items():
        if inherited_settings.get(key) != value:
            tuned_session.conf.set(key, value)
    return tuned_session
