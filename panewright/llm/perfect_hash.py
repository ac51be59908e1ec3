"""A vectorized minimal perfect hash function, built with the hash-and-displace algorithm."""

from __future__ import annotations

from itertools import count

import numpy as np

from panewright.llm.arrays import mix64, scale_to_range


class PerfectHash:
    """Maps ``n`` distinct 64-bit ``keys`` to unique slots from 0 to ``n - 1``. Unknown keys map to arbitrary slots.

    Keys are hashed into ``n`` buckets. Each bucket stores a seed that maps all its keys to free slots or, if it has a
    single key, the bitwise complement of that key's slot.
    """

    def __init__(self, keys: np.ndarray):
        self.size = len(keys)
        if not self.size or len(np.unique(keys)) < self.size:
            raise ValueError("a perfect hash needs at least one key, and none twice")
        self._seeds = np.zeros(self.size, np.int32)
        hashes = np.sort(mix64(keys))
        buckets = scale_to_range(hashes, self.size)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_free = np.ones(self.size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            self._place(
                hashes[bucket_sizes == bucket_size].reshape(-1, bucket_size), is_free
            )
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key."""
        hashes = mix64(keys)
        seeds = self._seeds[scale_to_range(hashes, self.size)].astype(np.int64)
        return np.where(
            seeds < 0,
            ~seeds,
            scale_to_range(mix64(hashes + seeds.view(np.uint64)), self.size),
        )

    def _place(self, pending: np.ndarray, is_free: np.ndarray) -> None:
        """Try successive seeds until every ``pending`` bucket (one per row) maps to free slots without collisions."""
        for seed in count(1):
            if not len(pending):
                return
            slots = scale_to_range(mix64(pending + np.uint64(seed)), self.size)
            is_collision_free = np.bincount(slots.ravel(), minlength=self.size) == 1
            can_place = (is_free & is_collision_free)[slots].all(axis=1)
            self._seeds[scale_to_range(pending[can_place, 0], self.size)] = seed
            is_free[slots[can_place]] = False
            pending = pending[~can_place]
