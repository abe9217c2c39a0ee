"""Frozen features against a plain loop, and the report of each class's errors."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators.convolution import FrozenNetwork, feature_maps, mean_per_channel
from foldwise.plans import images
from tests.conftest import data_root


def _plain_layer(image, weights, bias):
    """One convolution with ReLU, pixel by pixel."""
    height, width, channels = image.shape
    out = np.zeros((height, width, len(bias)))
    for y in range(height):
        for x in range(width):
            for k in range(len(bias)):
                total = bias[k]
                for dy in range(3):
                    for dx in range(3):
                        for c in range(channels):
                            if 0 <= y + dy - 1 < height and 0 <= x + dx - 1 < width:
                                total += image[y + dy - 1, x + dx - 1, c] * weights[k][(dy * 3 + dx) * channels + c]
                out[y, x, k] = max(total, 0)
    return out


def _plain_pool(image):
    height, width = image.shape[0] // 2, image.shape[1] // 2
    return np.array([[image[2 * y:2 * y + 2, 2 * x:2 * x + 2].max(axis=(0, 1)) for x in range(width)] for y in range(height)])


def test_maps_equal_a_plain_loop(spark):
    rng = np.random.default_rng(2)
    shapes = [(3, 2), (2, 3), (3, 4)]
    filters = [(layer, k, float(rng.normal()), rng.normal(size=9 * c).tolist()) for layer, (c, n) in enumerate(shapes, 1) for k in range(n)]
    table = spark.createDataFrame(filters + filters[:3], "layer long, channel long, bias double, weights array<double>")
    pixels = rng.random((5, 7, 7, 3))
    frame = spark.createDataFrame([(i, p.ravel().tolist(), "x") for i, p in enumerate(pixels)], "image_id long, pixels array<double>, role string")
    rows = feature_maps(frame, FrozenNetwork.read(table), 7, ["role"]).withColumn("means", mean_per_channel(F.col("features"), F.col("channels"))).collect()
    assert sorted(r["image_id"] for r in rows) == list(range(5))
    for r in rows:
        want = pixels[r["image_id"]]
        for layer in (1, 2, 3):
            own = [f for f in filters if f[0] == layer]
            want = _plain_layer(want, [f[3] for f in own], [f[2] for f in own])
            want = _plain_pool(want) if layer == 2 else want
        assert (r["height"], r["width"], r["channels"], r["role"]) == (*want.shape, "x")
        assert r["features"] == pytest.approx(want.ravel().tolist(), abs=1e-4)
        assert r["means"] == pytest.approx(want.mean(axis=(0, 1)).tolist(), abs=1e-4)


def test_head_on_frozen_features_recognises_test_images(spark):
    table = images.image_class_errors(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    assert len(table) == len(set(table["label"])) == 20
    assert table["n_test"].sum() == table["n_predicted"].sum() >= 75
    assert table["n_correct"].sum() >= 0.7 * table["n_test"].sum()
