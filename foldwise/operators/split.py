"""Seeded train/test splits, exact-size splits and k-fold assignment.

Membership is a pure function of the row key through ``h(salt, key)``, so a
split needs no shuffle and repeats whatever the partitioning.  Exact-size
variants rank rows by the hash with ``global_rank``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.hashing import seeded_hash
from foldwise.operators.rank import global_rank


def with_split(
    df: DataFrame, key: str, test_size: float = 0.3, seed: int = 75, col: str = "split"
) -> DataFrame:
    """Add ``col``: 'test' when ``h('split<seed>', key) % 10000 < 10000 * test_size``."""
    cut = int(round(10000 * test_size))
    h = seeded_hash(f"split{seed}", F.col(key))
    return df.withColumn(col, F.when(h % 10000 < cut, F.lit("test")).otherwise(F.lit("train")))


def with_exact_split(
    df: DataFrame, key: str, test_size: float = 0.3, seed: int = 75, col: str = "split"
) -> DataFrame:
    """Exactly ``ceil(test_size * n)`` test rows: the smallest hashes, ties by key.

    Adds ``rank``, the row's one-based place in hash order.
    """
    n = df.count()
    n_test = math.ceil(test_size * n - 1e-9)
    hashed = df.withColumn("_h", seeded_hash(f"split{seed}", F.col(key)))
    ranked = global_rank(hashed, ["_h", key])
    return ranked.withColumn(
        col, F.when(F.col("rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h")


def with_folds(df: DataFrame, key: str, k: int, seed: int = 75, col: str = "fold") -> DataFrame:
    """Add ``col`` = ``h('fold<seed>', key) % k``, a shuffled k-fold assignment."""
    return df.withColumn(col, (seeded_hash(f"fold{seed}", F.col(key)) % k).cast("int"))
