"""The run history and run log over several writes and reopenings."""

from pyspark.sql import functions as F

from foldwise.plans import runs
from foldwise.session import fresh_dir
from foldwise.sources.runlog import RunHistory, write_run_log
from foldwise.sources.tables import read_table


def table(frame):
    return sorted(map(repr, frame.collect()))


def test_reopened_history_goes_on_from_the_last_snapshot(spark, sf001):
    metrics = read_table(spark, sf001, "run_metrics")
    want = table(runs.upsert_run_metrics(spark, sf001))
    parts = [metrics.where(F.pmod(F.xxhash64("step", "metric"), F.lit(3)) == n) for n in range(3)]
    for order in ([0, 1, 2], [2, 0, 1, 1]):
        path = fresh_dir(spark, "history-test")
        for n in order:
            RunHistory(spark, path).merge(parts[n])
        assert table(RunHistory(spark, path).current()) == want


def test_rewriting_a_run_leaves_the_others(spark, sf001):
    metrics, info = read_table(spark, sf001, "run_metrics"), read_table(spark, sf001, "runs")
    path = fresh_dir(spark, "log-test")
    before = write_run_log(metrics, info, path)
    run_id = before.agg(F.min("run_id")).first()[0]
    others = table(before.where(F.col("run_id") != run_id))
    after = write_run_log(metrics.where(F.col("run_id") == run_id).withColumn("value", F.lit(0.5)), info, path)
    assert table(after.where(F.col("run_id") != run_id)) == others
    assert {r["value"] for r in after.where(F.col("run_id") == run_id).collect()} == {0.5}
    assert table(runs.write_log(spark, sf001)) == table(runs.write_log(spark, sf001))


def test_a_short_run_has_one_file(spark, sf001):
    metrics, info = read_table(spark, sf001, "run_metrics"), read_table(spark, sf001, "runs")
    written = write_run_log(metrics, info, fresh_dir(spark, "log-test"))
    assert len(written.inputFiles()) == metrics.select("run_id").distinct().count()
