"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.sources.sinks import write_table


def _attach_to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them.

    With ``both_ways`` only larger neighbours move, else only smaller ones and
    the node itself.  Either keeps the components as they are.
    """
    near = links.select("node", "to")
    if both_ways:
        near = near.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    lowest = near.groupBy("node").agg(F.min("to").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    moved = near.join(lowest, "node")
    if both_ways:
        moved = moved.where(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("low").alias("to"))
    else:
        moved = (moved.where(F.col("to") != F.col("low")).select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .union(lowest.select("node", F.col("low").alias("to"))))
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node``, ``component``.

    ``links`` has two columns of node ids, in any direction and with repeats.
    Nodes without links, and the smallest node of each component, do not
    appear.  Links are turned, round by round, into stars around the smallest
    nodes; each round's links are written to the shared work folder.
    """
    a, b = links.columns
    _, stars = write_table(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select("node", F.col("to").alias("component"))
        seen = state
        _, stars = write_table(_attach_to_smallest(_attach_to_smallest(stars, True), False), "links")
