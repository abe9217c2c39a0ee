"""The exact best single split of a regression tree.

Aggregates ``(count, sum y, sum y^2)`` per distinct value of each feature, turns
them into running totals over ranges of values, and scores every midpoint threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.rank import running_totals


def best_stump(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """The best single split by total squared error (ties: earlier feature, then
    smaller threshold).  One row, or none when every feature is constant."""
    pos = {f: i for i, f in enumerate(features)}
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("fpos"),
                               F.col(f).cast("double").alias("v")) for f, i in pos.items()])
    long = df.select(F.col(target).cast("double").alias("y"), F.explode(pairs).alias("p")).select(
        "p.*", "y"
    )
    per_value = long.groupBy("feature", "fpos", "v").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("ss")
    )
    totals = per_value.groupBy("feature").agg(
        F.sum("n").alias("tn"), F.sum("s").alias("ts"), F.sum("ss").alias("tss")
    )
    running = running_totals(per_value, "v", ["n", "s", "ss"], ["feature"])
    cand = running.where("next is not null").join(F.broadcast(totals), "feature")
    nl, sl, ssl = F.col("upto_n"), F.col("upto_s"), F.col("upto_ss")
    nr, sr, ssr = F.col("tn") - nl, F.col("ts") - sl, F.col("tss") - ssl
    sse = (ssl - sl * sl / nl) + (ssr - sr * sr / nr)
    scored = cand.select(
        "feature", "fpos", ((F.col("v") + F.col("next")) / 2).alias("threshold"),
        nl.alias("n_left"), nr.alias("n_right"), (sl / nl).alias("left_mean"),
        (sr / nr).alias("right_mean"), sse.alias("sse"),
    )
    return scored.orderBy(F.bround("sse", 12), "fpos", "threshold").limit(1).drop("fpos")

