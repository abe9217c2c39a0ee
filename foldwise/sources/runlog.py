"""The run history and the run log: merged, idempotent tables of logged metrics.

``RunHistory`` keeps every distinct normalised metric row ever merged, as
copy-on-write snapshots in numbered folders; a merge writes the next snapshot
from the previous one plus the new rows, so re-merging rows already merged
changes nothing and batches may arrive in any order.  The current table (one
row per run, metric and step) is derived from the latest snapshot.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import runs as R

ROW_COLUMNS = ["run_id", "epoch", "step", "metric", "value", "logged_at"]
FILE_ROWS = 1_000_000  # logged rows of a run for each of its files


class RunHistory:
    """The run history kept below ``path``; opening it again goes on from the last complete snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = self._latest()

    def _latest(self) -> int:
        """Number of the last snapshot whose write was finished, 0 without any."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        done = hadoop.Path(posixpath.join(self.path, "v*", "_SUCCESS"))
        found = done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
        return max((int(f.getPath().getParent().getName()[1:]) for f in found or ()), default=0)

    def _snapshot(self, version: int) -> str:
        return posixpath.join(self.path, f"v{version:06d}")

    def rows(self) -> DataFrame | None:
        if self.version == 0:
            return None
        return self.spark.read.parquet(self._snapshot(self.version))

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of logged rows; idempotent and order-independent."""
        new = R.normalize(batch).select(*ROW_COLUMNS)
        old = self.rows()
        merged = new if old is None else old.unionByName(new)
        target = self._snapshot(self.version + 1)
        merged.distinct().write.mode("overwrite").parquet(target)
        self.version += 1

    def current(self) -> DataFrame:
        cur = R.current_values(self.rows(), ["run_id", "metric", "step"], count_distinct_rows=True)
        return cur.select("run_id", "metric", "step", "epoch", "value", "logged_at", "n_logged")


def write_run_log(metrics: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Current metric values joined to their run's project, sweep and config.

    Written partitioned by ``run_id`` with dynamic partition overwrite, so
    rewriting a run replaces only its own partition.  Metric rows of unknown
    runs are kept with null project and sweep and an empty config.
    """
    spark = metrics.sparkSession
    cur = R.current_values(R.normalize(metrics), ["run_id", "metric", "step"])
    info = runs.select("run_id", "project", "sweep_id", R.config_text_map(F.col("config")).alias("config"))
    files = metrics.groupBy("run_id").agg(F.ceil(F.count("*") / FILE_ROWS).alias("files"))
    joined = cur.join(files, "run_id", "left").join(info, "run_id", "left").select(
        "files", "run_id", "project", "sweep_id",
        F.coalesce("config", F.create_map().cast("map<string,string>")).alias("config"),
        "epoch", "metric", "step", "value",
    )
    # A run has one file unless it is long: the files, not the rows, take the time.
    spread = joined.repartition("run_id", F.pmod(F.xxhash64("metric", "step"), F.coalesce("files", F.lit(1)))).drop("files")
    (spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))
    back = spark.read.parquet(path)
    return back.select("run_id", "project", "sweep_id", "config", "epoch", "metric", "step", "value")
