"""Portable seeded hashing.

``h(salt, key)`` is the first 15 hex digits of ``md5(salt || ':' || key)``
read as a base-16 integer.  It depends only on the key, never on row order or
partitioning, and any SQL engine with ``md5`` can reproduce it, so splits,
folds, shuffles and augmentation draws repeat exactly across engines and
cluster layouts.  Salt by purpose and seed (``split75``, ``fold75``) so that
draws for different purposes are independent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(salt: str | Column, key: Column | str) -> Column:
    """Return ``h(salt, key)`` as a non-negative bigint below 2**60."""
    if isinstance(key, str):
        key = F.col(key)
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    text = F.concat(salt_col, F.lit(":"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def seeded_unit(salt: str | Column, key: Column | str, resolution: int = 1_000_000) -> Column:
    """A uniform draw in [0, 1) on a grid of ``resolution`` steps, from ``h``."""
    return (seeded_hash(salt, key) % resolution).cast("double") / resolution


def hash_longs(values: np.ndarray, seed: int) -> np.ndarray:
    """Spark's ``xxhash64`` of longs after columns whose hash is ``seed``, for use inside tasks."""
    first, second, third, fourth, fifth = (np.array([p], np.uint64) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(v: np.ndarray, by: int) -> np.ndarray:
        return (v << np.uint64(by)) | (v >> np.uint64(64 - by))

    mixed = turned(values.astype(np.int64).view(np.uint64) * second, 31) * first
    mixed = turned((np.array([int(seed) % (1 << 64)], np.uint64) + fifth + np.uint64(8)) ^ mixed, 27) * first + fourth
    mixed = (mixed ^ (mixed >> np.uint64(33))) * second
    mixed = (mixed ^ (mixed >> np.uint64(29))) * third
    return mixed ^ (mixed >> np.uint64(32))
