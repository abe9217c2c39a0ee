"""A classifier head: dropout, one dense ReLU layer and a softmax, trained on all rows at once.

Every pass sums gradients over Arrow batches where the rows lie, adds the sums up
on a few tasks, and moves the weights by one Adam step.  Memory depends on the
model alone, and the result doesn't depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.networks import init_params
from foldwise.session import ship_package

SUMMING_TASKS = 4
DROPOUT_MASKS = 32  # drawn for each pass; a row's id picks one
BLOCK_ROWS = 1024  # that a task computes with at once, however large the batches are
MEASURES = 3  # loss, hits and rows, for train and validation rows each


@dataclass
class Head:
    """Weights and biases of both layers, and train and validation metrics of each pass."""

    params: list[np.ndarray]
    history: list[dict[str, float]]


def probabilities(params: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer's output and the class probabilities."""
    hidden = np.maximum(x @ params[0] + params[1], 0.0)
    scores = hidden @ params[2] + params[3]
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return hidden, e / e.sum(axis=1, keepdims=True)


def in_blocks(rows: pa.RecordBatch | pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """The rows in slices of ``BLOCK_ROWS`` at most."""
    for start in range(0, len(rows), BLOCK_ROWS):
        yield rows.slice(start, BLOCK_ROWS)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _measured(p: np.ndarray, y: np.ndarray) -> list[float]:
    return [-np.log(np.maximum(p[np.arange(len(y)), y], 1e-7)).sum(), (p.argmax(axis=1) == y).sum(), len(y)]


def _pass_sums(params: list[np.ndarray], masks: np.ndarray, ids, x, y, learned) -> np.ndarray:
    """Gradient sums over the train rows, then the measures of train and validation rows."""
    p = probabilities(params, x)[1]
    measures = _measured(p[learned], y[learned]) + _measured(p[~learned], y[~learned])
    x, y = x[learned] * masks[ids[learned] % DROPOUT_MASKS], y[learned]
    hidden, slope = probabilities(params, x)
    slope[np.arange(len(y)), y] -= 1.0
    below = (slope @ params[2].T) * (hidden > 0)
    return np.concatenate([(x.T @ below).ravel(), below.sum(0), (hidden.T @ slope).ravel(), slope.sum(0), measures])


def train_head(
    rows: DataFrame, n_inputs: int, n_classes: int, hidden: int = 256, dropout: float = 0.6, passes: int = 100,
    rate: float = 3e-3, seed: int = 75,
) -> Head:
    """Train on rows with ``id``, ``inputs`` (``array<double>``), ``place`` (class from 0) and ``role``.

    Rows with the role ``train`` are learned from, those with ``val`` only
    measured, others passed over.  ``history`` holds loss, acc, val_loss and
    val_acc before each step; a side without rows measures NaN.
    """
    ship_package(rows.sparkSession)
    params = init_params([n_inputs, hidden, n_classes], seed)
    sizes = np.cumsum([p.size for p in params])
    first, second, history = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], []
    used = rows.where(F.col("role").isin("train", "val")).select("id", "inputs", "place", (F.col("role") == "train").alias("learned"))

    def added_up(batches):
        total = 0.0
        for b in batches:
            if b.num_rows:
                total = total + _rows(b.column(0), sizes[-1] + 2 * MEASURES).sum(axis=0)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])

    for turn in range(1, passes + 1):
        masks = (np.random.default_rng([seed, turn]).random((DROPOUT_MASKS, n_inputs)) >= dropout) / (1 - dropout)

        def sums_of(batches, params=params, masks=masks):
            total = 0.0
            for b in batches:
                for block in in_blocks(b):
                    ids, y, learned = (block.column(i).to_numpy(zero_copy_only=False) for i in (0, 2, 3))
                    total = total + _pass_sums(params, masks, ids, _rows(block.column(1), n_inputs), y, learned.astype(bool))
            if not np.isscalar(total):
                yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])

        parts = used.mapInArrow(sums_of, "sums array<double>").repartition(SUMMING_TASKS).mapInArrow(added_up, "sums array<double>").collect()
        if not parts:
            break
        total = np.sum([r["sums"] for r in parts], axis=0)
        loss, hits, n, val_loss, val_hits, n_val = total[sizes[-1]:]
        history.append({"loss": loss / n if n else np.nan, "acc": hits / n if n else np.nan,
                        "val_loss": val_loss / n_val if n_val else np.nan, "val_acc": val_hits / n_val if n_val else np.nan})
        if not n:
            break
        moved = []
        for k, part in enumerate(np.split(total[:sizes[-1]] / n, sizes[:-1])):
            slope = part.reshape(params[k].shape)
            first[k], second[k] = 0.9 * first[k] + 0.1 * slope, 0.999 * second[k] + 0.001 * slope ** 2
            moved.append(params[k] - rate * (first[k] / (1 - 0.9 ** turn)) / (np.sqrt(second[k] / (1 - 0.999 ** turn)) + 1e-8))
        params = moved
    return Head(params, history)


def class_probabilities(inputs: Column, head: Head) -> Column:
    """The probability of every class for each row of ``inputs``."""
    params = head.params

    @F.arrow_udf("array<double>")
    def score(batch: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, len(params[3]))), *(probabilities(params, _rows(block, len(params[0])))[1] for block in in_blocks(batch))])
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    return score(inputs)
