"""Session helpers: a shared work folder for written tables and checkpoints."""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage, stage intermediate tables or keep streaming
    checkpoints write below ``spark.checkpoint.dir``; it must be a folder all
    executors see (HDFS, object storage), never a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that write"
        )
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared work folder for one run of a job."""
    return posixpath.join(work_root(spark), "foldwise", purpose, uuid.uuid4().hex)


def lasting_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder below the shared work folder that every run over ``source`` writes to."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return posixpath.join(work_root(spark), "foldwise", purpose, name)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``foldwise`` importable in Python workers (once per application).

    Arrow batch functions that call into the package are pickled by reference;
    the package is zipped on the driver and distributed with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="foldwise-pkg-")
    archive = os.path.join(out_dir, "foldwise.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
