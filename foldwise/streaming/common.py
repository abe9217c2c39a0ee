"""Shared plumbing: batch-keyed change tables and run-to-completion triggers."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>``, replacing a replay."""
    target = posixpath.join(path, f"batch_id={batch_id}")
    batch.write.mode("overwrite").parquet(target)


def read_changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All change batches written so far (empty when none)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
