"""Hash-based sampling on row keys, so results are deterministic across task retries and reruns."""

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

TRAIN = "train"
TEST = "test"

RESOLUTION = 1 << 30

# The five XXH64 primes and Spark's default hash seed.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_HASH_SEED = 42


def hash_uniform(*keys: Column | str, seed: int) -> Column:
    """Hash the keys and seed to a uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(lit(seed), *keys), lit(RESOLUTION)) / RESOLUTION


def hash_uniform_numpy(*keys: ArrayLike, seed: int) -> np.ndarray:
    """Compute `hash_uniform` on NumPy arrays of 32- or 64-bit keys, for use inside a task."""
    state = np.full(1, _HASH_SEED, np.uint64)
    seed_type = np.int32 if -(2**31) <= seed < 2**31 else np.int64
    for key in (seed_type(seed), *keys):
        state = _xxh64(np.atleast_1d(key), state)
    return state % RESOLUTION / RESOLUTION


def assign_split(*keys: Column | str, test_share: float, seed: int) -> Column:
    """Assign a pseudorandom `test_share` fraction of keys to 'test' and the rest to 'train'."""
    return when(hash_uniform(*keys, seed=seed) < test_share, TEST).otherwise(TRAIN)


def _xxh64(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> (64 - shift)

    bits = keys.astype(f"u{keys.itemsize}").astype(np.uint64)
    state = seeds + _P5 + keys.itemsize
    if keys.itemsize == 4:
        state = rotate_left(state ^ bits * _P1, 23) * _P2 + _P3
    else:
        state = rotate_left(state ^ rotate_left(bits * _P2, 31) * _P1, 27) * _P1 + _P4
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32
