"""Global ranks and running totals without a single-task window.

An unpartitioned ``row_number()`` window sends every row to one task.  Here
rows are cut into contiguous ranges of the first sort key (boundaries from an
approximate quantile sketch), ranked inside each range, and shifted by the
number of rows in all earlier ranges.  The per-range counts form a table of at
most ``groups * buckets`` rows, broadcast back with a proven size bound.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRIDE = 64


def _default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return max(2, 2 * parts)


def range_bucket(col: Column, bounds: list[float]) -> Column:
    """Monotone bucket number: how many boundaries lie at or below the value.

    Looks first among every ``STRIDE``-th boundary, then at those in between, so
    thousands of ranges cost a few dozen comparisons and a small plan.
    """
    if not bounds:
        return F.lit(0)
    every = F.lit(np.array(bounds, dtype=float))
    heads = F.lit(np.array(bounds[::STRIDE], dtype=float))
    passed = F.size(F.filter(heads, lambda b: b <= col))
    first = F.greatest(passed - 1, F.lit(0)) * STRIDE
    return first + F.size(F.filter(F.slice(every, first + 1, F.lit(STRIDE)), lambda b: b <= col))


def global_rank(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add a one-based ``rank_col``: the row number in ``order_by`` order.

    ``order_by`` must break all ties (end it with a unique key) and its first
    column must be numeric.  Within each ``partition_by`` group the numbering
    restarts at 1.  Equal values of the first sort key always share a range,
    so ranges never split a tie.
    """
    order_by = list(order_by)
    partition_by = list(partition_by)
    first = order_by[0]
    buckets = buckets or _default_buckets(df)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(first, probs, 0.001))) if buckets > 1 else []
    bounds = [b for b in bounds if b is not None]

    bucketed = df.withColumn("_range", range_bucket(F.col(first), bounds))
    group = partition_by + ["_range"]
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    counts = bucketed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*partition_by).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = offsets.select(*group, "_offset")
    ranked = local.join(F.broadcast(offsets), group, "inner")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_range", "_local", "_offset"
    )


def running_totals(df: DataFrame, value: str, sums: Sequence[str], group: Sequence[str]) -> DataFrame:
    """Add running sums over rising ``value`` and the ``next`` larger value, within each ``group``.

    ``df`` has one row per group and value.  The running sum of a column ``c`` is
    ``upto_c`` and includes the row itself; ``next`` is null at the largest value.  Ranges
    of values sum up locally; a group then has one row per range to carry totals over.
    """
    buckets = _default_buckets(df)
    found = df.approxQuantile(value, [i / buckets for i in range(1, buckets)], 0.001)
    ranged = df.withColumn("_range", range_bucket(F.col(value), sorted(set(found))))
    key = [*group, "_range"]
    inside = Window.partitionBy(*key).orderBy(value)
    local = ranged.select("*", F.lead(value).over(inside).alias("_next"), *[
        F.sum(c).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_upto_{c}") for c in sums])
    across = Window.partitionBy(*group).orderBy("_range")
    carried = ranged.groupBy(*key).agg(F.min(value).alias("_first"), *[F.sum(c).alias(f"_all_{c}") for c in sums]).select(
        *key, F.lead("_first").over(across).alias("_first_after"), *[
            F.coalesce(F.sum(f"_all_{c}").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_before_{c}") for c in sums])
    return local.join(carried, key).select(
        *df.columns, F.coalesce("_next", "_first_after").alias("next"),
        *[(F.col(f"_upto_{c}") + F.col(f"_before_{c}")).alias(f"upto_{c}") for c in sums])
