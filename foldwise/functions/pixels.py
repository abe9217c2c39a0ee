"""Pixel arithmetic on flat, row-major, channel-last image arrays.

Flips, pooling and rescaling are Spark higher-order functions evaluated in the
JVM.  Bilinear resampling (half-pixel centres, clamped neighbours, no
antialiasing) gathers four neighbours per output value; it runs on Arrow
batches with NumPy index tables computed once per source and target shape.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def shape_ok(pixels="pixels", height="height", width="width", channels="channels") -> Column:
    return (
        (F.col(height) > 0) & (F.col(width) > 0) & (F.col(channels) > 0)
        & (F.size(pixels) == F.col(height) * F.col(width) * F.col(channels))
    )


def range_ok(pixels="pixels") -> Column:
    bad = F.exists(F.col(pixels), lambda p: (p < 0) | (p > 255) | p.isNull())
    return ~F.coalesce(bad, F.lit(False))


def rescaled(pixels: Column, scale: float = 1.0 / 255.0) -> Column:
    return F.transform(pixels, lambda p: p.cast("double") * F.lit(scale))


def flipped(pixels="pixels", width="width", channels="channels") -> Column:
    """Mirror left to right: reverse columns within each row, channels kept in order."""
    return F.expr(
        f"transform({pixels}, (p, o) -> {pixels}["
        f"(o div ({width} * {channels})) * {width} * {channels}"
        f" + ({width} - 1 - (o div {channels}) % {width}) * {channels} + o % {channels}])"
    )


def channel_pool(pixels="pixels", channels="channels", mode: str = "avg") -> Column:
    """One value per channel: the mean (``avg``) or the maximum (``max``)."""
    if mode == "avg":
        body = (
            f"aggregate(sequence(c, size({pixels}) - 1, {channels}), 0L, "
            f"(acc, k) -> acc + {pixels}[k]) / (size({pixels}) div {channels})"
        )
    else:
        body = (
            f"aggregate(sequence(c, size({pixels}) - 1, {channels}), -1, "
            f"(acc, k) -> greatest(acc, {pixels}[k]))"
        )
    return F.expr(f"transform(sequence(0, {channels} - 1), c -> {body})")


@lru_cache(maxsize=256)
def _axis_table(src: int, dst: int):
    """Neighbour indexes and weights along one axis for half-pixel bilinear."""
    pos = (np.arange(dst) + 0.5) * src / dst - 0.5
    lo = np.floor(pos)
    w = pos - lo
    i0 = np.clip(lo, 0, src - 1).astype(np.int64)
    i1 = np.clip(lo + 1, 0, src - 1).astype(np.int64)
    return i0, i1, w


def resize_array(pixels: np.ndarray, h: int, w: int, c: int, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resample of one flat image to ``out_h x out_w``; float64, no rounding."""
    img = np.asarray(pixels, dtype=np.float64).reshape(h, w, c)
    y0, y1, wy = _axis_table(h, out_h)
    x0, x1, wx = _axis_table(w, out_w)
    wy = wy[:, None, None]
    wx = wx[None, :, None]
    top = (1 - wx) * img[y0][:, x0] + wx * img[y0][:, x1]
    bottom = (1 - wx) * img[y1][:, x0] + wx * img[y1][:, x1]
    return ((1 - wy) * top + wy * bottom).reshape(-1)
