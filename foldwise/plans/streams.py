"""Streaming study queries: each runs its stream to completion and returns the
final state.  Progress and output live below the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.session import fresh_dir
from foldwise.sources.tables import table_path


def _stream_path(data_dir: str, name: str) -> str:
    """A glob naming the table's files, so a table stored as one file streams too."""
    path = table_path(data_dir, name)
    head, tail = path.rsplit("/", 1)
    return f"{head}/[{tail[0]}]{tail[1:]}"
from foldwise.streaming import lines as SL
from foldwise.streaming import metrics as SM


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines ingested as a stream; final typed rows with their values."""
    work = fresh_dir(spark, "stream_ingest_lines")
    SL.run_ingest(spark, _stream_path(data_dir, "raw_lines"), work)
    return SL.current_table(spark, work)


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest per-epoch training and validation metrics, kept as streaming state."""
    work = fresh_dir(spark, "stream_run_metrics")
    SM.run_epoch_state(spark, _stream_path(data_dir, "run_metrics"), work)
    return SM.epoch_table(spark, work)


def stream_run_metrics_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and active runs per hour and metric, kept as streaming state."""
    work = fresh_dir(spark, "stream_run_metrics_hourly")
    SM.run_hourly_state(spark, _stream_path(data_dir, "run_metrics"), work)
    return SM.hourly_table(spark, work)
