"""Streaming views of the run-metric log.

``run_epoch_state`` keeps the current value per ``(run_id, epoch, metric)`` in
Spark's checkpointed state store (a streaming ``max`` of
``struct(logged_at, value)``; no watermark, so late rows still update their
epoch) and writes the updated keys of each batch to a change table.
``hourly_volume`` keeps per-hour, per-metric, per-run row counts in state; the
distinct run count of an hour is the number of its run keys.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import runs as R
from foldwise.streaming.common import read_changes, run_available, write_batch

METRICS_SCHEMA = (
    "run_id bigint, epoch int, step bigint, metric string, value double, logged_at timestamp"
)


def _stream(spark: SparkSession, source_path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(METRICS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path)


def run_epoch_state(spark: SparkSession, source_path: str, work_dir: str, max_files: int | None = None) -> None:
    m = R.normalize(_stream(spark, source_path, max_files)).filter(
        F.col("metric").isin(R.EPOCH_METRICS) & F.col("epoch").isNotNull()
    )
    state = m.groupBy("run_id", "epoch", "metric").agg(F.max(F.struct("logged_at", "value")).alias("k"))
    changes = posixpath.join(work_dir, "changes")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("run_id", "epoch", "metric", "k.logged_at", "k.value"), batch_id, changes)

    writer = state.writeStream.outputMode("update").foreachBatch(apply)
    run_available(writer, posixpath.join(work_dir, "checkpoint"))


def epoch_table(spark: SparkSession, work_dir: str) -> DataFrame:
    changes = read_changes(
        spark, posixpath.join(work_dir, "changes"),
        "run_id bigint, epoch int, metric string, logged_at timestamp, value double, batch_id int",
    )
    cur = changes.groupBy("run_id", "epoch", "metric").agg(
        F.max(F.struct("logged_at", "value")).getField("value").alias("value")
    )
    return cur.groupBy("run_id", "epoch").agg(
        *[F.max(F.when(F.col("metric") == k, F.col("value"))).alias(k) for k in R.EPOCH_METRICS]
    )


def run_hourly_state(spark: SparkSession, source_path: str, work_dir: str, max_files: int | None = None) -> None:
    m = R.normalize(_stream(spark, source_path, max_files))
    state = m.groupBy(F.window("logged_at", "1 hour").getField("start").alias("window_start"),
                      "metric", "run_id").agg(F.count(F.lit(1)).alias("n_rows"))
    changes = posixpath.join(work_dir, "changes")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, changes)

    writer = state.writeStream.outputMode("update").foreachBatch(apply)
    run_available(writer, posixpath.join(work_dir, "checkpoint"))


def hourly_table(spark: SparkSession, work_dir: str) -> DataFrame:
    changes = read_changes(
        spark, posixpath.join(work_dir, "changes"),
        "window_start timestamp, metric string, run_id bigint, n_rows bigint, batch_id int",
    )
    # Counts in state only grow, so the newest batch's count of a key is its total.
    cur = changes.groupBy("window_start", "metric", "run_id").agg(F.max("n_rows").alias("n_rows"))
    return cur.groupBy("window_start", "metric").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_runs")
    )
