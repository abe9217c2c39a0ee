"""Row-level cleaning: one row per key, complete rows, a first look."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numbers import all_present


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key where rows equal in the key are copies.

    A hash aggregate with map-side combining: a key repeated many times is
    reduced inside each map task before anything is shuffled, so a hot key
    costs one row per task, not one task for all its copies.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols``."""
    return df.filter(all_present(list(cols)))


def clean_rows(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Complete rows, one per key: what the studies fit on.

    The filter runs first so Catalyst pushes it into the scan and the
    de-duplicating shuffle carries only complete rows.
    """
    return one_per_key(complete_rows(df, cols), key)


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The rows of the ``n`` smallest distinct keys, in key order, unchanged.

    Only the key column is de-duplicated and ranked (a top-k over distinct
    keys); the ``n`` winning keys, a table of proven size, are broadcast into a
    semi join with the full rows, so copies of a hot key never meet in one task.
    """
    first_keys = df.select(key).distinct().orderBy(key).limit(n)
    rows = df.join(F.broadcast(first_keys), key, "left_semi")
    return one_per_key(rows, key).orderBy(key)
