"""Mixing document sources to target shares by repeating and leaving out documents.

A source's target over its size is the number of times each of its documents
should be taken.  The whole part is taken as it is; the rest is a probability,
settled by pivotal rounding: two documents trade probability until one is
certainly in or out, and the other goes on to the next.  Trades keep the words
of the two together, so a source's mix misses its target by less than one
document.  Small groups round on their own, and what each leaves open meets in
the next level of a tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.text import words_of
from foldwise.session import ship_package
from foldwise.sources.sinks import write_table

GROUP_ROWS = 4096  # rows that one group of the tree rounds, on average
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weight: Column, most_copies: int = MOST_COPIES) -> DataFrame:
    """Split the size of all sources among them by weight.

    ``sizes`` has ``source`` and ``source_size``, one row per source; ``weight``
    may use ``place``, the source's place in code point order from 0, null last.
    No target exceeds ``most_copies`` times its source; the excess is shared
    again by weight.  The windows run over one row per source.
    """
    ordered = sizes.withColumn(
        "place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1).withColumn("weight", weight)
    full = F.col("source_size") * most_copies
    # The sources that fill up first are the ones with the least room for their weight.
    by_room = Window.orderBy(full / F.col("weight"), "place")
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(rest)
    shares = ordered.withColumn("share", share)
    level = F.max(F.when(F.col("share") * F.col("weight") <= full, F.col("share"))).over(everything)
    return shares.withColumn("target", F.least(full.cast("double"), level * F.col("weight"))).select(
        "source", "source_size", "target")


def _made_up(p: list[float], words: list[int], row: int, end: float) -> tuple[float, list[float]]:
    """End the last open row at ``end`` and let other documents make up for it, longest first.

    Returns the words that are still missing or over, and the new probabilities.
    """
    p, missing = [*p[:row], end, *p[row + 1:]], (p[row] - end) * words[row]
    for k in range(len(p)):
        if k != row and p[k] == 0 and 0 < words[k] <= missing:
            p[k], missing = 1.0, missing - words[k]
        elif k != row and p[k] == 1 and 0 < words[k] <= -missing:
            p[k], missing = 0.0, missing + words[k]
    return abs(missing), p


def _round_group(level: int, last: bool):
    """Round one group's probabilities ``p``; at most one stays open unless ``last``."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: the short ones after them settle what they leave open.
        rows = rows.sort_values(["words", "draw", "doc_id"], ascending=[False, True, True], ignore_index=True)
        p, words = rows["p"].tolist(), rows["words"].tolist()
        seed = f"{level} {rows['source'][0]} {rows['node'][0]}"
        draws = np.random.default_rng(xxhash.xxh64_intdigest(seed)).random(len(p)).tolist()
        open_row = None
        for k in range(len(p)):
            if not 0 < p[k] < 1:
                continue
            if open_row is None:
                open_row = k
                continue
            i, j = open_row, k
            to_i = min((1 - p[i]) * words[i], p[j] * words[j])  # words that can move from j to i
            to_j = min(p[i] * words[i], (1 - p[j]) * words[j])
            up, moved = (i, to_i) if draws[k] * (to_i + to_j) < to_j else (j, to_j)
            down = i + j - up
            room, stock = (1 - p[up]) * words[up], p[down] * words[down]
            p[up] = 1.0 if moved >= room else p[up] + moved / words[up]
            p[down] = 0.0 if moved >= stock else p[down] - moved / words[down]
            open_row = next((x for x in (i, j) if 0 < p[x] < 1), None)
        if last and open_row is not None:
            p = min((_made_up(p, words, open_row, end) for end in (0.0, 1.0)), key=lambda way: way[0])[1]
        return rows.assign(p=p)

    return settle


def plan_mix(docs: DataFrame, weight: Column, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """How often the mix takes each document.

    Sizes are in words.  Returns one row per row of ``docs`` with ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` and ``copies``, 0 to 3.
    ``weight`` is as for ``source_targets``.  A null source is a source of its
    own.  Rows that agree in id, source and size are taken or left together.  A
    document without words is taken as often as the whole part of its rate.
    The result depends on the rows alone, not on their order or partitions.
    """
    ship_package(docs.sparkSession)
    _, sizes = write_table(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.size(words_of(F.col(text))).cast("long").alias("size")), "document-sizes")
    _, targets = write_table(source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), weight)
        .join(sizes.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("n")), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source"), "source-targets")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    groups = F.ceil(F.col("n") / GROUP_ROWS)
    items = (
        sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).withColumnRenamed("source", "_source")
        .join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
        .withColumn("draw", F.xxhash64("doc_id", "size"))
        .select("doc_id", "source", "size", (F.col("size") * F.col("rows")).alias("words"), "draw",
                F.pmod("draw", groups).alias("node"), F.floor(rate).alias("whole"),
                F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(F.lit(0.0)).alias("p")))
    most_groups = targets.agg(F.max(groups)).first()[0] or 1
    settled, level = None, 0
    while True:
        last = most_groups == 1
        _, rounded = write_table(
            items.groupBy("source", "node").applyInPandas(_round_group(level, last), items.schema), "mix-levels")
        still_open = (F.col("p") > 0) & (F.col("p") < 1)
        done = rounded.where(~still_open)
        settled = done if settled is None else settled.union(done)
        if last:
            break
        items = rounded.where(still_open).withColumn("node", F.floor(F.col("node") / GROUP_ROWS))
        most_groups, level = -(-most_groups // GROUP_ROWS), level + 1
    copies = settled.select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        (F.col("whole") + F.col("p")).cast("int").alias("copies"))
    return (
        sizes.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
                   & (F.col("size") == F.col("_size"))).drop("_id", "_source", "_size")
        .join(targets.select(F.col("source").alias("_source"), "source_size", "target"), F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix_sources(docs: DataFrame, weight: Column, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as ``plan_mix`` says."""
    plan = plan_mix(docs, weight, text, source, doc_id).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.col("copies").alias("_copies")).distinct()
    # The user's columns travel in one, so that no name can clash.
    row = docs.select(F.struct("*").alias("row"))
    matches = (F.col("row")[doc_id].eqNullSafe(F.col("_id")) & F.col("row")[source].eqNullSafe(F.col("_source"))
               & (F.size(words_of(F.col("row")[text])) == F.col("_size")))
    return row.join(plan, matches).select("row", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*")
