"""A minimal perfect hash function for 64-bit keys, using hash-and-displace (Belazzougui et al. 2009).

Keys are hashed into buckets with an average size of two. A bucket's *displacement* is the seed of a second hash that
maps its keys to free slots or, if negative, encodes the slot of its only key. So n keys fill slots 0 to n - 1, and a
lookup reads a single displacement.
"""

import numpy as np

from hostweave.llm.hashing import splitmix64


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def compute_buckets(keys: np.ndarray, num_slots: int) -> np.ndarray:
    """Return the bucket of each key for a hash function with ``num_slots`` slots."""
    return (splitmix64(keys) % bucket_count(num_slots)).astype(np.int64)


def compute_slots(
    keys: np.ndarray, displacements: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return the slot of each key, given its bucket's displacement. Unknown keys map to arbitrary slots."""
    return np.where(
        displacements < 0,
        -1 - displacements,
        (splitmix64(keys, displacements) % num_slots).astype(np.int64),
    )


def find_displacements(keys: np.ndarray) -> np.ndarray:
    """Find a displacement per bucket for distinct keys, placing the largest buckets first while most slots are free."""
    num_keys = len(keys)
    if len(np.unique(keys)) < num_keys:
        raise ValueError("The keys of a perfect hash function must be distinct")
    buckets = compute_buckets(keys, num_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    by_bucket = np.argsort(buckets, kind="stable")
    displacements = np.zeros(len(bucket_sizes), "<i4")
    is_free = np.ones(num_keys, bool)
    slot_owners = np.empty(num_keys, np.int64)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = by_bucket[bucket_sizes[buckets[by_bucket]] == bucket_size].reshape(
            -1, bucket_size
        )
        seed = 0
        while len(pending):
            seed += 1
            slots = compute_slots(keys[pending], np.array(seed), num_keys)
            slot_owners[slots] = pending
            can_place = (is_free[slots] & (slot_owners[slots] == pending)).all(axis=1)
            is_free[slots[can_place]] = False
            displacements[buckets[pending[can_place, 0]]] = seed
            pending = pending[~can_place]
    displacements[bucket_sizes == 1] = -1 - np.flatnonzero(is_free)
    return displacements
