"""A minimal perfect hash function that maps n distinct 64-bit keys to slots 0 to n - 1 without collisions.

Construction uses hash and displace. Keys are hashed into buckets with an average size of two. Largest
first, each bucket is assigned a pilot: a hash salt that maps its keys to free slots. Single-key
buckets need no search, and their pilot encodes a free slot directly as ``-1 - slot``.
"""

import numpy as np

from tallyline.llm.hashing import hash_int64

PILOT_DTYPE = np.dtype("<i4")

_BUCKET_SALT = -1


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot table."""
    return (hash_int64(keys, _BUCKET_SALT) % bucket_count(n_keys)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. Keys outside the original key set map to arbitrary slots."""
    return np.where(
        pilots < 0, -1 - pilots, (hash_int64(keys, pilots) % n_keys).astype(np.int64)
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Build the perfect hash function for distinct keys and return the pilot of every bucket."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = compute_buckets(keys, n_keys)
    order = buckets.argsort()
    keys, buckets = keys[order], buckets[order]
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_occupied = np.zeros(n_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        bucket_keys = keys[sizes[buckets] == size].reshape(-1, size)
        pilot = np.zeros(1, PILOT_DTYPE)
        while len(pending):
            slots = compute_slots(bucket_keys, pilot, n_keys)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~is_occupied[slots]
            ).all(axis=1)
            (
                pilots[pending[is_collision_free]],
                is_occupied[slots[is_collision_free]],
            ) = (pilot, True)
            pending = pending[~is_collision_free]
            bucket_keys = bucket_keys[~is_collision_free]
            pilot = pilot + 1
    pilots[sizes == 1] = -1 - np.flatnonzero(~is_occupied)
    return pilots
