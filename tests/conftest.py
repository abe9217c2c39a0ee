"""Shared fixtures: one local Spark session, the data folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="foldwise-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("foldwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')"
            )
    return con


def _naive_utc(v):
    import pandas as pd

    if v is pd.NA or v is pd.NaT:
        return None
    if getattr(v, "tzinfo", None) is not None and hasattr(v, "tz_convert"):
        return v.tz_convert("UTC").tz_localize(None)
    return v


def assert_frames_match(spark_df, sql: str, data_dir: str, key: list[str], tol: float = 1e-9):
    """Compare a Spark result with reference SQL run in DuckDB, row by row."""
    import math

    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(key).reset_index(drop=True)
    want = want[got.columns].sort_values(key).reset_index(drop=True)
    for c in got.columns:
        for a, b in zip(got[c].tolist(), want[c].tolist()):
            a, b = _naive_utc(a), _naive_utc(b)
            if a is None and b is None:
                continue
            if isinstance(a, float) or isinstance(b, float):
                a_none = a is None or (isinstance(a, float) and math.isnan(a))
                b_none = b is None or (isinstance(b, float) and math.isnan(b))
                if a_none or b_none:
                    assert a_none and b_none, (c, a, b)
                else:
                    assert abs(a - b) <= tol * max(1.0, abs(b)), (c, a, b)
            elif hasattr(a, "tolist") or isinstance(a, list):
                assert list(a) == list(b), (c, a, b)
            else:
                assert a == b or (str(a) == str(b)), (c, a, b)
