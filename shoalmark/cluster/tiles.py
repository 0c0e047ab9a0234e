"""Helpers for evenly partitioning work that is far larger than its input.

Spark sizes tasks by input bytes. A step with high fan-out or heavy computation on a small input
must therefore partition its rows explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(num_buckets: int, *columns: str) -> Column:
    """Hash ``columns`` to a uniformly distributed bucket id in ``[0, num_buckets)``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def every(num_buckets: int) -> Column:
    """Explode the ids in ``[0, num_buckets)`` to replicate a row to every bucket."""
    return explode(sequence(lit(0), lit(num_buckets - 1)))
