"""Approximate nearest neighbours: an index of cells around learned centres.

All reference rows are dealt to the cell of their nearest centre, and each query looks
into its nearest cells only.  Crowded cells are cut into blocks of bounded size, each of
which the cell's queries meet, so no row is left out and no task grows with a cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.kernels import matrix
from foldwise.session import ship_package
from foldwise.sources.sinks import write_table

BLOCK_ROWS = 4096
PROBED_CELLS = 4


def _with_cells(rows: DataFrame, names: Sequence[str], centres: np.ndarray, n: int) -> DataFrame:
    """Each row once per cell of its ``n`` nearest centres, with the column ``cell``."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b, names)
            far = (centres ** 2).sum(axis=1) - 2 * x @ centres.T
            cells = np.argsort(far, axis=1, kind="stable")[:, :n]
            at = np.repeat(np.arange(len(x)), cells.shape[1])
            yield b.take(pa.array(at)).append_column("cell", pa.array(cells.ravel(), pa.int32()))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(assign, f"{kinds}, cell int")


def nearest_in_cells(
    queries: DataFrame, reference: DataFrame, features: Sequence[str], k: int, query_key: str, ref_key: str,
    carry: Sequence[str] = (), cells: int | None = None, probes: int = PROBED_CELLS, seed: int = 75,
) -> DataFrame:
    """Up to ``k`` reference rows believed nearest to each query: ``q``, ``r``, ``dist``, ``rank`` and ``carry``.

    ``cells`` is the number of centres, by default the square root of the reference rows.
    Every query looks into ``probes`` cells that hold rows, so it has a neighbour whenever there are any.
    """
    ship_package(queries.sparkSession)
    names = [f"x{i}" for i in range(len(features))]
    inputs = [F.col(f).cast("double").alias(n) for f, n in zip(features, names)]
    _, known = write_table(reference.select(F.col(ref_key).alias("r"), *inputs, *carry), "cell-reference")
    asked = queries.select(F.col(query_key).alias("q"), *inputs)
    n = known.count()
    if n == 0:
        return asked.join(known.drop(*names), F.lit(False)).select("q", "r", F.lit(0.0).alias("dist"), F.lit(0).alias("rank"), *carry)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(known).select("features")
    centres = np.array(KMeans(k=cells or math.ceil(n ** 0.5), maxIter=10, seed=seed).fit(vectors).clusterCenters()) if n > 1 else np.zeros((1, len(names)))
    _, placed = write_table(_with_cells(known, names, centres, 1), "cells")
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))  # a row per centre
    filled = sorted(r["cell"] for r in blocks.select("cell").collect())
    sent = _with_cells(asked, names, centres[filled], probes).withColumn("cell", F.lit(filled)[F.col("cell")])
    own_block = F.pmod(F.xxhash64("r"), F.col("blocks")).cast("int").alias("block")
    left = sent.join(F.broadcast(blocks), "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    # Many queries may share a cell: they are cut as well, and meet every block of it.
    crowds = left.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("crowds"))
    left = left.join(F.broadcast(crowds), "cell").withColumn("crowd", F.pmod(F.xxhash64("q"), F.col("crowds")).cast("int")).drop("crowds")
    right = placed.join(F.broadcast(blocks), "cell").join(F.broadcast(crowds), "cell").select(
        "cell", own_block, F.explode(F.sequence(F.lit(0), F.col("crowds") - 1)).alias("crowd"), "r", *names, *carry)

    def meet(asked_rows: pa.Table, known_rows: pa.Table) -> pa.Table:
        x, y = (np.column_stack([t[n].to_numpy() for n in names]) if len(t) else np.empty((0, len(names))) for t in (asked_rows, known_rows))
        if not len(x) or not len(y):
            x = x[:0]
        found = min(k, len(y))
        far = np.zeros((len(x), len(y)))
        for column in range(len(names)):
            far += (x[:, column, None] - y[None, :, column]) ** 2
        near = np.argpartition(far, found - 1, axis=1)[:, :found] if len(x) else np.empty((0, 0), int)
        at = np.repeat(np.arange(len(x)), found if len(x) else 0)
        kept = known_rows.take(pa.array(near.ravel()))
        return pa.table([asked_rows["q"].take(pa.array(at)), kept["r"], pa.array(np.sqrt(far[at, near.ravel()])), *(kept[c] for c in carry)],
                        names=["q", "r", "dist", *carry])

    kinds = {f.name: f.dataType.simpleString() for f in [*known.schema.fields, *asked.schema.fields]}
    schema = ", ".join([f"q {kinds['q']}", f"r {kinds['r']}", "dist double", *(f"{c} {kinds[c]}" for c in carry)])
    key = ["cell", "block", "crowd"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(meet, schema)
    best = Window.partitionBy("q").orderBy("dist", "r")  # a few rows per probed block
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("q", "r", "dist", "rank", *carry)
