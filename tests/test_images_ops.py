"""Image operators on small made-up images, and batch structure on real rows."""

import numpy as np
from pyspark.sql import functions as F

from foldwise.functions import pixels as px
from foldwise.functions.pixels import resize_array
from foldwise.operators import images as ops
from foldwise.plans import images


def test_resize_edge_example():
    assert resize_array(np.array([0, 100]), 1, 2, 1, 1, 4).tolist() == [0.0, 25.0, 75.0, 100.0]


def test_resize_operator_and_flip(spark):
    df = spark.createDataFrame(
        [(1, 1, 2, 1, [0, 100]), (2, 1, 2, 3, [1, 2, 3, 4, 5, 6])],
        "image_id bigint, height int, width int, channels int, pixels array<int>",
    )
    got = {r["image_id"]: r for r in ops.resize(df.filter("image_id = 1"), 1, 4).collect()}
    assert got[1]["pixels"] == [0.0, 25.0, 75.0, 100.0]
    flipped = {r["image_id"]: r["p"] for r in df.select("image_id", px.flipped().alias("p")).collect()}
    assert flipped[2] == [4, 5, 6, 1, 2, 3]
    twice = df.select("image_id", "pixels", "width", "channels", px.flipped().alias("f")).select(
        "image_id", "pixels", F.col("f").alias("pixels2"), "width", "channels"
    ).withColumnRenamed("pixels", "orig").withColumnRenamed("pixels2", "pixels").select(
        "orig", px.flipped().alias("back")
    )
    assert all(r["orig"] == r["back"] for r in twice.collect())


def test_validation_tail_rounding(spark):
    thirty = spark.range(30).withColumnRenamed("id", "image_id")
    assert ops.tail_validation(thirty).filter("role = 'val'").count() == 4
    three = spark.range(3).withColumnRenamed("id", "image_id")
    assert ops.tail_validation(three).filter("role = 'val'").count() == 0


def test_batches_run_across_passes(spark):
    passes = spark.createDataFrame(
        [(e, p, 100 + p) for e in range(2) for p in range(5)], "epoch int, pos bigint, image_id bigint"
    )
    got = ops.batches(passes, 5, 2).orderBy("batch_id", "pos_in_batch").collect()
    assert len(got) == 10 and max(r["batch_id"] for r in got) == 4
    third = [(r["epoch"], r["pos"]) for r in got if r["batch_id"] == 2]
    assert third == [(0, 4), (1, 0)]


def test_shuffle_is_a_permutation_per_pass(spark, sf01):
    sh = images.images_shuffle(spark, sf01)
    n = images.study_dataset(spark, sf01).filter("role = 'train'").count()
    for e in (0, 1):
        rows = sh.filter(F.col("epoch") == e).collect()
        assert sorted(r["pos"] for r in rows) == list(range(n))
        assert len({r["image_id"] for r in rows}) == n


def test_global_pool_and_channel_stats(spark, sf01):
    pooled = images.images_global_pool(spark, sf01).first()
    raw = images._images(spark, sf01).filter(F.col("image_id") == pooled["image_id"]).first()
    arr = np.array(raw["pixels"]).reshape(-1, raw["channels"])
    assert np.allclose(pooled["avg_pool"], arr.mean(0))
    assert pooled["max_pool"] == arr.max(0).tolist()
    stats = {r["channel"]: r for r in images.images_channel_stats(spark, sf01).collect()}
    assert set(stats) == {0, 1, 2}
