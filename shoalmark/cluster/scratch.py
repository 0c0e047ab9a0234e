"""Staging and checkpointing of intermediate results on shared storage, to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoalmark.cluster import files
from shoalmark.cluster.parallel import run_concurrently

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_application_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder, which
    goes when the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if shared_dir is not None:
        if current_dir is None or not current_dir.startswith(
            files.qualify_path(spark, shared_dir)
        ):
            sc.setCheckpointDir(shared_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="shoalmark-")
        sc.setCheckpointDir(temp_dir)
        files.remove_at_exit(spark, temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application directory."""
    return files.child(get_application_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage."""
    get_application_dir(frame.sparkSession)
    return frame.checkpoint()


def _write(
    frame: DataFrame, spark: SparkSession, partition_by: str | None = None
) -> str:
    path = new_scratch_path(spark, "stage")
    frame.write.parquet(path, partitionBy=partition_by)
    files.remove_at_exit(spark, path)
    return path


def stage(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table that lasts until the application exits, and read it back.

    Unlike a checkpoint, a table gives Spark size statistics for join planning. It is broadcast if
    it is under the session's threshold, which avoids shuffling the other side, and is shuffled
    otherwise. ``spark`` is the session used to read it, and defaults to the DataFrame's own.
    """
    spark = spark or frame.sparkSession
    return spark.read.schema(frame.schema).parquet(_write(frame, spark))


@contextmanager
def staged(
    frame: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Stage ``frame`` for one iteration or batch, and delete the table when the block exits.

    Set ``partition_by`` to allow partition pruning on that column.
    """
    spark = spark or frame.sparkSession
    path = _write(frame, spark, partition_by)
    try:
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        files.remove_scratch_table(spark, path)


class IterationCheckpointer:
    """Stages the results of a loop in which each iteration reads only the previous result.

    Only the latest result is retained, so shared storage holds at most two at any time.
    """

    def __init__(self) -> None:
        self._latest: str | None = None

    def stage(self, frame: DataFrame) -> DataFrame:
        """Stage this iteration's result, then delete the previous one."""
        spark = frame.sparkSession
        previous_path, self._latest = self._latest, _write(frame, spark)
        if previous_path is not None:
            files.remove_scratch_table(spark, previous_path)
        return spark.read.schema(frame.schema).parquet(self._latest)


def stage_all(*frames: DataFrame) -> list[DataFrame]:
    """Stage several independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, [partial(stage, frame) for frame in frames]
    )
