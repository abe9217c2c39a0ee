"""Landed-line ingest against reference SQL; streams against batch results,
including a stop and restart from the checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from foldwise.plans import ingest, runs, streams
from foldwise.sources.tables import read_table
from foldwise.streaming import lines as SL
from foldwise.streaming import metrics as SM
from tests.conftest import assert_frames_match


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [(ingest.ingest_airfoil_lines, ingest.INGEST_AIRFOIL_LINES_SQL),
     (ingest.ingest_naval_lines, ingest.INGEST_NAVAL_LINES_SQL)],
    ids=["airfoil", "naval"],
)
def test_ingest_matches_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_frames_match(query(spark, data_dir), sql, data_dir, ["file_name", "line_no"], tol=0)


def test_ingest_parses_edge_lines(spark):
    # Made-up landed lines covering blank, padded, short and non-numeric cases.
    rows = [
        (1, "airfoil", "f", 1, "1000\t11.3\t0.1524\t71.3\t0.00198\t127.38\r", "2026-01-05 00:00:00"),
        (2, "airfoil", "f", 2, "  ", "2026-01-05 00:00:01"),
        (3, "airfoil", "f", 3, "1,5\t1\t1\t1\t1\t1", "2026-01-05 00:00:02"),
        (4, "airfoil", "f", 4, "1\t2\t3", "2026-01-05 00:00:03"),
        (5, "airfoil", "f", 5, " 1.5e+00 \t -2 \t.5\t3.\t+4\t5 ", "2026-01-05 00:00:04"),
        (6, "airfoil", "f", 3, "1\t2\t3\t4\t5\t6", "2026-01-06 00:00:00"),
    ]
    from foldwise.sources import lines as L

    raw = spark.createDataFrame(rows, SL.RAW_SCHEMA.replace("timestamp", "string")).withColumn(
        "loaded_at", F.to_timestamp("loaded_at")
    )
    parsed = L.parse_lines(L.current_lines(raw), "airfoil")
    got = {r["line_no"]: (r["reason"], r["vals"]) for r in parsed.collect()}
    assert got[1] == (None, [1000.0, 11.3, 0.1524, 71.3, 0.00198, 127.38])
    assert got[2][0] == "blank"
    assert got[3] == (None, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])  # later load replaces the bad one
    assert got[4][0] == "field_count"
    assert got[5] == (None, [1.5, -2.0, 0.5, 3.0, 4.0, 5.0])


def _split_files(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder per part."""
    edges = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    paths, lo = [], None
    for i, hi in enumerate(edges + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        p = os.path.join(folder, f"part{i}")
        df.filter(cond).coalesce(1).write.parquet(p)
        paths.append(p)
        lo = hi
    return paths


def test_stream_ingest_restart_equals_batch(spark, sf01):
    raw = read_table(spark, sf01, "raw_lines")
    folder = tempfile.mkdtemp(prefix="stream-src-")
    parts = _split_files(spark, raw, "line_id", 3, folder)
    source = os.path.join(folder, "live")
    os.makedirs(source)
    work = tempfile.mkdtemp(prefix="stream-work-")
    import glob
    import shutil

    # Land the first part, run, stop; land the rest, restart from the checkpoint.
    for f in glob.glob(os.path.join(parts[0], "*.parquet")):
        shutil.copy(f, os.path.join(source, "a-" + os.path.basename(f)))
    SL.run_ingest(spark, source, work)
    for i, p in enumerate(parts[1:]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            shutil.copy(f, os.path.join(source, f"b{i}-" + os.path.basename(f)))
    SL.run_ingest(spark, source, work, max_files=1)
    SL.run_ingest(spark, source, work)  # nothing new: no change
    got = SL.current_table(spark, work)
    want = ingest.ingest_airfoil_lines(spark, sf01)
    assert got.filter("source = 'airfoil'").count() == want.count()
    naval = ingest.ingest_naval_lines(spark, sf01)
    assert got.filter("source = 'naval'").count() == naval.count()
    diff = got.filter("source = 'airfoil'").select(
        "file_name", "line_no", F.col("vals")[5].alias("pressure")
    ).exceptAll(want.select("file_name", "line_no", "pressure"))
    assert diff.count() == 0


def test_stream_run_metrics_restart_equals_batch(spark, sf01):
    metrics = read_table(spark, sf01, "run_metrics")
    folder = tempfile.mkdtemp(prefix="stream-src-")
    parts = _split_files(spark, metrics, "step", 2, folder)
    source = os.path.join(folder, "live")
    os.makedirs(source)
    work = tempfile.mkdtemp(prefix="stream-work-")
    import glob
    import shutil

    for i, p in enumerate(parts):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            shutil.copy(f, os.path.join(source, f"p{i}-" + os.path.basename(f)))
        SM.run_epoch_state(spark, source, work)
    got = SM.epoch_table(spark, work)
    want = runs.run_epoch_curves(spark, sf01).drop("n_rows")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_hourly_stream_counts(spark, sf01):
    got = streams.stream_run_metrics_hourly(spark, sf01)
    total = got.agg(F.sum("n_rows")).first()[0]
    assert total == read_table(spark, sf01, "run_metrics").count()
