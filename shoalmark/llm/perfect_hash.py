"""Minimal perfect hashing: map each of n known keys to a unique slot in [0, n) with one probe.

Keys are grouped into small buckets, and each bucket has a seed that hashes its keys to slots with
no collisions (Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress", ESA 2009).
"""

from __future__ import annotations

import numpy as np

from shoalmark.llm.words import GOLDEN_GAMMA, mix64

_KEYS_PER_BUCKET = 2


class PerfectHash:
    """Minimal perfect hash for well-mixed 64-bit keys. An unknown key collides with a known one."""

    def __init__(self, keys: np.ndarray):
        if not 0 < len(keys) == len(np.unique(keys)):
            raise ValueError("A perfect hash needs some keys, all of them different.")
        self.size = len(keys)
        self.seeds = np.zeros(self.size // _KEYS_PER_BUCKET + 1, np.uint64)
        self.shifts = np.zeros(len(self.seeds), np.int64)
        buckets = self._buckets(keys)
        is_free = np.ones(self.size, bool)
        bucket_sizes = np.bincount(buckets)[buckets]
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            self._seat(keys[bucket_sizes == bucket_size], is_free)
        # Single-key buckets skip the seed search and are displaced directly to a free slot.
        is_singleton = bucket_sizes == 1
        self.shifts[buckets[is_singleton]] = np.flatnonzero(is_free) - self.slots(
            keys[is_singleton]
        )

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys % len(self.seeds)).astype(np.int64)

    def _seat(self, keys: np.ndarray, is_free: np.ndarray) -> None:
        """Reseed each bucket until its keys hash to distinct free slots, updating ``is_free``."""
        while len(keys):
            buckets = self._buckets(keys)
            slots = self.slots(keys)
            has_collision = ~is_free[slots] | (np.bincount(slots)[slots] > 1)
            needs_retry = np.isin(buckets, buckets[has_collision])
            is_free[slots[~needs_retry]] = False
            self.seeds[buckets[needs_retry]] += GOLDEN_GAMMA
            keys = keys[needs_retry]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key."""
        buckets = self._buckets(keys)
        base_slots = (mix64(keys + self.seeds[buckets]) % self.size).astype(np.int64)
        return (base_slots + self.shifts[buckets]) % self.size
