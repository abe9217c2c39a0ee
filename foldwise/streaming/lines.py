"""Streaming ingest of landed lines into typed measurement tables.

Each micro-batch keeps the newest load per ``(file_name, line_no)`` within the
batch, parses it with the same rules as the batch ingest, writes valid lines
to the typed change table and failing ones to the quarantine change table.
The typed table is read merge-on-read: per key the row with the latest
``loaded_at`` (then larger ``line_id``) over all batches wins, so late lines
replace earlier ones whatever batch they arrive in.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.sources import lines as L
from foldwise.streaming.common import read_changes, run_available, write_batch

RAW_SCHEMA = (
    "line_id bigint, source string, file_name string, line_no int, line string, loaded_at timestamp"
)
CHANGE_SCHEMA = (
    "source string, file_name string, line_no int, line_id bigint, loaded_at timestamp, "
    "line string, reason string, vals array<double>, batch_id int"
)


def _parse_batch(batch: DataFrame) -> DataFrame:
    current = L.current_lines(batch)
    parts = []
    for source in L.LAYOUTS:
        parts.append(L.parse_lines(current.filter(F.col("source") == source), source))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", *L.KEY, "line_id", "loaded_at", "line", "reason", "vals")


def run_ingest(spark: SparkSession, source_path: str, work_dir: str, max_files: int | None = None) -> None:
    """Run the stream over every file now under ``source_path``; restartable."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_path)
    changes = posixpath.join(work_dir, "changes")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(_parse_batch(batch), batch_id, changes)

    run_available(stream.writeStream.foreachBatch(apply), posixpath.join(work_dir, "checkpoint"))


def current_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """Latest-wins view of the change table: one row per file line whose current
    line is valid, with its parsed values."""
    changes = read_changes(spark, posixpath.join(work_dir, "changes"), CHANGE_SCHEMA)
    cur = changes.groupBy(*L.KEY).agg(
        F.max(F.struct("loaded_at", "line_id", "source", "reason", "vals")).alias("k")
    )
    return cur.filter(F.col("k.reason").isNull()).select(
        "k.source", *L.KEY, "k.loaded_at", "k.vals"
    )


def quarantined(spark: SparkSession, work_dir: str) -> DataFrame:
    """Lines whose current load failed, with the reason."""
    changes = read_changes(spark, posixpath.join(work_dir, "changes"), CHANGE_SCHEMA)
    cur = changes.groupBy(*L.KEY).agg(
        F.max(F.struct("loaded_at", "line_id", "line", "reason")).alias("k")
    )
    return cur.filter(F.col("k.reason").isNotNull() & (F.col("k.reason") != "blank")).select(
        *L.KEY, "k.line", "k.reason"
    )
