"""Vectorized hashing of 64-bit integers on executors."""

import numpy as np

# Matches the seed of Spark's ``xxhash64``, so Python and Spark can compute the same hashes.
SEED = 42

# The SplitMix64 increment, and the shifts and multipliers of its finalizer.
_INCREMENT = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def hash_int64(values: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. Each salt selects a different collision-free hash function."""
    hashes = (
        values.astype(np.uint64, copy=False)
        + np.atleast_1d(salt).astype(np.uint64, copy=False) * _INCREMENT
    )
    for shift, multiplier in _MIXING_STEPS:
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes
