"""Image-table operators: validation, copies, resampling, augmentation, batching.

Images are rows ``(image_id, split, height, width, channels, pixels, label)``
with flat channel-last ``pixels``.  Per-image work is narrow (no shuffle);
orderings (validation tails, shuffles, positions) use ``global_rank``, and
per-pass draws come from the seeded hash, so results do not depend on the
partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.hashing import seeded_hash, seeded_unit
from foldwise.functions.pixels import range_ok, resize_array, shape_ok
from foldwise.operators.rank import global_rank
from foldwise.session import ship_package

IMAGE_SCHEMA = "image_id bigint, height int, width int, channels int, pixels array<double>"

OUTPUT_VALUES = 4_000_000  # 32 MB of doubles


def validation_report(images: DataFrame, num_labels: int = 100) -> DataFrame:
    """Every image with ``valid`` and the first failing check: shape, range, label."""
    label_bad = F.col("label").isNull() | (F.col("label") < 0) | (F.col("label") >= num_labels)
    reason = (
        F.when(~shape_ok(), F.lit("shape"))
        .when(~range_ok(), F.lit("range"))
        .when(label_bad, F.lit("label"))
    )
    return images.withColumn("n_pixels", F.size("pixels")).withColumn("reason", reason).withColumn(
        "valid", F.col("reason").isNull()
    )


def valid_pixels(images: DataFrame) -> DataFrame:
    """Images whose pixel count matches their shape and whose codes lie in 0-255."""
    return images.filter(shape_ok() & range_ok())


def without_reuploads(images: DataFrame) -> DataFrame:
    """Re-uploads (equal pixels, label and split) counted once, as the smallest id."""
    return images.groupBy("pixels", "label", "split").agg(
        F.min(F.struct("image_id", "height", "width", "channels")).alias("k")
    ).select("k.image_id", "split", "k.height", "k.width", "k.channels", "pixels", "label")


def tail_validation(train: DataFrame, pct: float = 0.15, order_by: str = "image_id") -> DataFrame:
    """Mark the last ``round_half_even(pct * n)`` rows in ``order_by`` order as 'val'.

    With no validation rows (a small ``n``) validation is empty, not everything.
    """
    n = train.count()
    v = round(pct * n)
    ranked = global_rank(train, [order_by])
    return ranked.withColumn(
        "role", F.when(F.col("rank") > n - v, F.lit("val")).otherwise(F.lit("train"))
    ).drop("rank")


def shuffled_passes(rows: DataFrame, passes: int, seed: int = 75, key: str = "image_id") -> DataFrame:
    """A fresh seeded permutation per pass: ``(epoch, pos, key)`` rows, pos from 0."""
    exploded = rows.select(key, F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("epoch"))
    salt = F.concat(F.lit(f"shuffle{seed}:"), F.col("epoch").cast("string"))
    hashed = exploded.withColumn("_h", seeded_hash(salt, F.col(key)))
    ranked = global_rank(hashed, ["_h", key], partition_by=["epoch"])
    return ranked.select(
        F.col("epoch").cast("int"), (F.col("rank") - 1).cast("long").alias("pos"), key
    )


def batches(passes: DataFrame, n: int, batch_size: int = 32, steps: int | None = None) -> DataFrame:
    """Full batches running across pass boundaries; a trailing partial batch is dropped."""
    g = F.col("epoch").cast("long") * n + F.col("pos")
    n_passes = passes.select("epoch").distinct().count()
    full = (n * n_passes) // batch_size
    if steps is not None:
        full = min(full, steps)
    return passes.select(
        (g / batch_size).cast("long").alias("batch_id"),
        (g % batch_size).cast("int").alias("pos_in_batch"),
        "epoch", "pos", "image_id",
    ).filter(F.col("batch_id") < full)


def _output_bounded(batch):
    """Slices of an Arrow batch whose resized pixels hold about ``OUTPUT_VALUES`` numbers each."""
    values = np.ones(batch.num_rows, dtype=np.int64)
    for name in ("_th", "_tw", "channels"):
        values *= batch.column(name).to_numpy(zero_copy_only=False)
    part = np.cumsum(values) // OUTPUT_VALUES
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def resize(
    images: DataFrame,
    out_h: int | Column | None = None,
    out_w: int | Column | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Bilinear resample to ``out_h x out_w`` (per-row target columns allowed).

    Runs as ``mapInArrow``: images are resampled with NumPy gathers whose index
    tables are cached per shape, and returned in Arrow batches of bounded size.
    """
    import pyarrow as pa

    ship_package(images.sparkSession)
    th = F.lit(out_h) if isinstance(out_h, int) else (out_h if out_h is not None else F.col("height"))
    tw = F.lit(out_w) if isinstance(out_w, int) else (out_w if out_w is not None else F.col("width"))
    extra = list(extra)
    sel = images.select(
        "image_id", "height", "width", "channels", "pixels",
        th.cast("int").alias("_th"), tw.cast("int").alias("_tw"), *extra,
    )
    extra_fields = [f for f in sel.schema.fields if f.name in extra]
    simple = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(),
              "double": pa.float64(), "boolean": pa.bool_()}
    arrow_types = {f.name: simple[f.dataType.simpleString()] for f in extra_fields}
    schema = IMAGE_SCHEMA + "".join(f", {f.name} {f.dataType.simpleString()}" for f in extra_fields)

    def run(batches_iter):
        for b in (part for whole in batches_iter for part in _output_bounded(whole)):
            n = b.num_rows
            pix = b.column("pixels")
            offsets = pix.offsets.to_numpy()
            flat = pix.values.to_numpy(zero_copy_only=False)
            hs = b.column("height").to_numpy(zero_copy_only=False)
            ws = b.column("width").to_numpy(zero_copy_only=False)
            cs = b.column("channels").to_numpy(zero_copy_only=False)
            ths = b.column("_th").to_numpy(zero_copy_only=False)
            tws = b.column("_tw").to_numpy(zero_copy_only=False)
            outs = [
                resize_array(flat[offsets[i]:offsets[i + 1]], int(hs[i]), int(ws[i]), int(cs[i]),
                             int(ths[i]), int(tws[i]))
                for i in range(n)
            ]
            sizes = np.array([len(o) for o in outs], dtype=np.int32)
            out_offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            values = np.concatenate(outs) if outs else np.zeros(0)
            cols = {
                "image_id": b.column("image_id"),
                "height": pa.array(ths, pa.int32()),
                "width": pa.array(tws, pa.int32()),
                "channels": b.column("channels"),
                "pixels": pa.ListArray.from_arrays(pa.array(out_offsets), pa.array(values, pa.float64())),
            }
            for f in extra:
                cols[f] = b.column(f).cast(arrow_types[f])
            yield pa.RecordBatch.from_pydict(cols)

    return sel.mapInArrow(run, schema)


def stretched_size(size: Column, salt: str, key: Column, factor: float = 3 / 32) -> Column:
    """``trunc(size * (1 - f + 2 f u))`` with ``u`` a seeded uniform draw per key."""
    u = seeded_unit(salt, key)
    return F.floor(size * (1 - factor + 2 * factor * u)).cast("int")


def flip_draw(seed: int, epoch: Column | int, key: Column) -> Column:
    """True for about half of the images: ``h('flip<seed>:<epoch>', id) % 2 = 1``."""
    e = F.lit(epoch) if isinstance(epoch, int) else epoch
    salt = F.concat(F.lit(f"flip{seed}:"), e.cast("string"))
    return seeded_hash(salt, key) % 2 == 1
