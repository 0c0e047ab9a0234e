"""Compact hash fingerprints for wide composite keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

FINGERPRINT = ("fingerprint_high", "fingerprint_low")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes that form a null-safe fingerprint of ``columns``.

    They shuffle and sort several times faster than a key of five string columns. Among a trillion
    keys, the probability of any 128-bit collision is about one in 10 ** 15.
    """
    # xxhash64 skips nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    seeded_aliases = enumerate(FINGERPRINT)
    return [
        expr(f"xxhash64({seed}, {hash_args})").alias(alias)
        for seed, alias in seeded_aliases
    ]
