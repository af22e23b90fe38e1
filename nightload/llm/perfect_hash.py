"""A minimal perfect hash function using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from itertools import count

import numpy as np

from nightload.llm.shards import group_by_shard
from nightload.llm.words import combine_hashes

_KEYS_PER_BUCKET = 3
_SEEDS_PER_TRIAL = 128


class PerfectHash:
    """Maps n distinct 64-bit keys to slots 0 to n - 1 without collisions. Unknown keys map to arbitrary slots.

    Keys are hashed into small buckets. In descending order of size, each bucket is assigned a seed that maps its
    keys to free slots. A singleton bucket instead encodes a free slot directly as a negative seed.
    """

    def __init__(self, keys: np.ndarray):
        if not 0 < len(np.unique(keys)) == len(keys):
            raise ValueError("a perfect hash needs keys, and distinct ones")
        self._size = len(keys)
        self._seeds = np.zeros(-(-len(keys) // _KEYS_PER_BUCKET), np.int64)
        is_free = np.ones(len(keys), bool)
        singleton_buckets = []
        for bucket, key_indices in sorted(
            group_by_shard(keys % len(self._seeds)), key=lambda group: -len(group[1])
        ):
            if len(key_indices) == 1:
                singleton_buckets.append(bucket)
            else:
                self._seeds[bucket] = self._place(keys[key_indices], is_free)
        self._seeds[singleton_buckets] = -1 - np.flatnonzero(is_free)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key."""
        seeds = self._seeds[keys % len(self._seeds)]
        return np.where(seeds < 0, -1 - seeds, self._displaced(keys, seeds))

    def _displaced(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return combine_hashes([keys + seeds]) % self._size

    def _place(self, keys: np.ndarray, is_free: np.ndarray) -> int:
        for first_seed in count(0, _SEEDS_PER_TRIAL):
            seeds = np.arange(first_seed, first_seed + _SEEDS_PER_TRIAL)
            slots = self._displaced(keys, seeds[:, None])
            for seed_index in np.flatnonzero(is_free[slots].all(axis=1)):
                if len(set(slots[seed_index])) == len(keys):
                    is_free[slots[seed_index]] = False
                    return seeds[seed_index]
