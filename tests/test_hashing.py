"""Hashes made inside tasks against Spark's own."""

import numpy as np
from pyspark.sql import functions as F

from foldwise.functions.hashing import hash_longs


def test_longs_hash_as_in_spark(spark):
    rows = spark.range(-5, 5).select((F.col("id") * 987654321987).alias("v"), F.xxhash64(F.lit("a")).alias("seed")).withColumn(
        "hash", F.xxhash64(F.lit("a"), "v")).toPandas()
    assert (hash_longs(rows["v"].to_numpy(), rows["seed"][0]).view(np.int64) == rows["hash"]).all()
