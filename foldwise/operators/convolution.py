"""Features of images from a frozen convolution network without its top.

The layers are 3 x 3 convolutions with ReLU, applied in pairs; each pair but the last is
followed by 2 x 2 maximum pooling.  Each convolution is one matrix product per block of images.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import ship_package

BLOCK_VALUES = 1 << 22  # numbers in the widest matrix of one block of images


@dataclass(frozen=True)
class FrozenNetwork:
    """Weights ``[9 * channels in, channels out]`` and biases of each layer."""

    layers: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def read(filters: DataFrame) -> FrozenNetwork:
        """From rows of ``layer``, ``channel``, ``bias`` and ``weights``; repeated rows count once."""
        rows = {(r["layer"], r["channel"]): r for r in filters.select("layer", "channel", "bias", "weights").collect()}
        layers = []
        for layer in sorted({layer for layer, _ in rows}):
            own = [rows[at] for at in sorted(rows) if at[0] == layer]
            layers.append((np.array([r["weights"] for r in own], np.float32).T, np.array([r["bias"] for r in own], np.float32)))
        return FrozenNetwork(layers)

    def feature_maps(self, images: np.ndarray) -> np.ndarray:
        """Maps ``[image, row, column, channel]`` of images in the same form; borders are padded with zeros."""
        maps = images.astype(np.float32)
        for n, (weights, bias) in enumerate(self.layers):
            padded = np.pad(maps, ((0, 0), (1, 1), (1, 1), (0, 0)))
            windows = np.lib.stride_tricks.sliding_window_view(padded, (3, 3), axis=(1, 2)).transpose(0, 1, 2, 4, 5, 3)
            maps = np.maximum(windows.reshape(-1, len(weights)) @ weights + bias, 0).reshape(*maps.shape[:3], -1)
            if n % 2 == 1 and n + 1 < len(self.layers):
                height, width = maps.shape[1] // 2 * 2, maps.shape[2] // 2 * 2
                maps = maps[:, :height, :width].reshape(len(maps), height // 2, 2, width // 2, 2, -1).max(axis=(2, 4))
        return maps


def feature_maps(images: DataFrame, network: FrozenNetwork, size: int, extra: Sequence[str] = ()) -> DataFrame:
    """``image_id``, the map's ``height``, ``width`` and ``channels``, its values ``features``, and the ``extra`` columns.

    ``images`` are ``size`` pixels high and wide, with three channels on the 0-1 scale.
    """
    ship_package(images.sparkSession)
    kept = images.select("image_id", *extra)
    names = kept.columns
    at_once = max(1, BLOCK_VALUES // (size * size * max(len(w) for w, _ in network.layers)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, at_once):
                b = whole.slice(start, at_once)
                flat = b["pixels"].flatten().to_numpy(zero_copy_only=False)
                maps = network.feature_maps(flat.reshape(b.num_rows, size, size, 3))
                shape = [pa.array(np.full(b.num_rows, n), pa.int32()) for n in maps.shape[1:]]
                ends = np.arange(b.num_rows + 1, dtype=np.int32) * maps[0].size
                yield pa.RecordBatch.from_arrays([*(b[n] for n in names), *shape, pa.ListArray.from_arrays(pa.array(ends), pa.array(maps.ravel()))],
                                                 [*names, "height", "width", "channels", "features"])

    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in kept.schema.fields)
    return images.select(*names, "pixels").mapInArrow(run, kinds + "height int, width int, channels int, features array<float>")


def mean_per_channel(features: Column, channels: Column) -> Column:
    """A feature map's mean for each channel."""
    places = F.size(features) / channels
    return F.transform(F.sequence(F.lit(0), channels - 1), lambda c: F.aggregate(
        F.sequence(c, F.size(features) - 1, channels), F.lit(0.0), lambda total, at: total + features[at]) / places)
