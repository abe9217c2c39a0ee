"""Min-max scaling fitted on chosen rows.

``fit`` is one aggregation whose result has two numbers per column, the only
thing that reaches the driver; ``transform`` is a projection with those
numbers as literals, fused into the scan's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _scaled(x: Column, lo, hi) -> Column:
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


@dataclass
class MinMaxModel:
    """Fitted ranges: ``(x - min) / (max - min)``, 0 for a constant column."""

    cols: list[str]
    mins: dict[str, float]
    maxs: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for c in self.cols:
            out = out.withColumn(c, _scaled(F.col(c), self.mins[c], self.maxs[c]))
        return out

    def inverse(self, col: str, scaled: Column) -> Column:
        lo, hi = self.mins[col], self.maxs[col]
        return scaled * F.lit(hi - lo) + F.lit(lo)


class MinMaxScaler:
    """Fit ranges over the rows matching ``where`` (all rows when None).

    Unlike MLlib's scaler it maps a constant column to 0, never clips values
    outside the fitted range, and keeps columns under their own names.
    """

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)

    def fit(self, df: DataFrame, where: Column | None = None) -> MinMaxModel:
        rows = df if where is None else df.filter(where)
        aggs = []
        for c in self.cols:
            aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
        r = rows.agg(*aggs).first()
        return MinMaxModel(
            self.cols,
            {c: r[f"min_{c}"] for c in self.cols},
            {c: r[f"max_{c}"] for c in self.cols},
        )


def scale_each_side(df: DataFrame, cols: Sequence[str], side: str = "split") -> DataFrame:
    """Scale each side of a split with its own ranges (ranges fitted per side).

    The per-side ranges are a grouped aggregate joined back by the side value;
    the range table has one row per side, so the join is a broadcast of a
    table of proven size.
    """
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    ranges = df.groupBy(side).agg(*aggs)
    joined = df.join(F.broadcast(ranges), side, "inner")
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        joined = joined.withColumn(
            c, F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
        )
    return joined.drop(*[f"_min_{c}" for c in cols], *[f"_max_{c}" for c in cols])
