"""Writing result tables below the shared work folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwise.session import fresh_dir


def write_table(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = (), path: str | None = None
) -> tuple[str, DataFrame]:
    """Write ``df`` as Parquet (partitioned when asked) and read it back.

    The written table is the job's result: it survives executor loss, cuts the
    lineage for later steps, and is what downstream jobs read.  Without a
    ``path`` a new folder below ``spark.checkpoint.dir`` is used.
    """
    spark = df.sparkSession
    target = path or fresh_dir(spark, purpose)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target, spark.read.parquet(target)
