"""Queries over the training-run log: configs, curves, best epochs, sweeps,
restarts, data quality, and the merged run history.

``runs`` holds one row per run with a nested ``config``; ``run_metrics`` holds
one row per logged value.  Metric names are normalised (trim, lower case)
before any grouping, and the current value of a key follows the rule in
``foldwise.operators.runs``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.numbers import is_present
from foldwise.operators import runs as R
from foldwise.operators.proposals import propose_trials
from foldwise.operators.tuning import param_grid_frame
from foldwise.sources.runlog import RunHistory, write_run_log
from foldwise.sources.tables import read_table
from foldwise.session import fresh_dir, lasting_dir


def _runs(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "runs")


def _metrics(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "run_metrics")


# ---------------------------------------------------------------- configs


def runs_config_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run with typed config columns and a normalised architecture."""
    runs = _runs(spark, data_dir)
    return runs.select(
        "run_id", "sweep_id", "project", "state", "created_at", *R.config_columns(F.col("config"))
    )


RUNS_CONFIG_CLEAN_SQL = """
SELECT run_id, sweep_id, project, state, created_at,
       config.learning_rate AS learning_rate, config.epochs AS epochs,
       config.batch_size AS batch_size, config.dropout AS dropout, config.fc1 AS fc1,
       config.size AS size, config.aug AS aug, lower(trim(config.architecture)) AS architecture,
       config.num_classes AS num_classes
FROM runs
"""

# ---------------------------------------------------------------- merged history


def upsert_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the metric log into a run history keyed by run, metric and step."""
    history = RunHistory(spark, fresh_dir(spark, "run_history"))
    history.merge(_metrics(spark, data_dir))
    return history.current()


UPSERT_RUN_METRICS_SQL = """
WITH d AS (
  SELECT DISTINCT run_id, epoch, step, lower(trim(metric)) AS metric, value, logged_at
  FROM run_metrics
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, metric, step
                               ORDER BY logged_at DESC, value DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, metric, step) AS n_logged
  FROM d
)
SELECT run_id, metric, step, epoch, value, logged_at, n_logged FROM r WHERE rn = 1
"""


def write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's config with its current metric values, written partitioned by run.

    The log is one lasting table for each data folder; writing it again replaces
    the partitions of the runs at hand and leaves others alone.
    """
    path = lasting_dir(spark, "run_log", data_dir)
    return write_run_log(_metrics(spark, data_dir), _runs(spark, data_dir), path)


# ---------------------------------------------------------------- curves and best epochs


def run_epoch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current loss, acc, val_loss and val_acc per run and logged epoch."""
    m = R.normalize(_metrics(spark, data_dir))
    m = m.filter(F.col("metric").isin(R.EPOCH_METRICS) & F.col("epoch").isNotNull())
    per = m.groupBy("run_id", "epoch", "metric").agg(
        F.max(F.struct("logged_at", "value")).getField("value").alias("value"),
        F.count(F.lit(1)).alias("n"),
    )
    return per.groupBy("run_id", "epoch").agg(
        *[F.max(F.when(F.col("metric") == k, F.col("value"))).alias(k) for k in R.EPOCH_METRICS],
        F.sum("n").cast("long").alias("n_rows"),
    )


RUN_EPOCH_CURVES_SQL = """
WITH m AS (
  SELECT run_id, epoch, lower(trim(metric)) AS metric, value, logged_at FROM run_metrics
  WHERE lower(trim(metric)) IN ('loss', 'acc', 'val_loss', 'val_acc') AND epoch IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch, metric
                               ORDER BY logged_at DESC, value DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, epoch, metric) AS n
  FROM m
)
SELECT run_id, epoch,
  max(value) FILTER (WHERE metric = 'loss') AS loss,
  max(value) FILTER (WHERE metric = 'acc') AS acc,
  max(value) FILTER (WHERE metric = 'val_loss') AS val_loss,
  max(value) FILTER (WHERE metric = 'val_acc') AS val_acc,
  sum(n)::BIGINT AS n_rows
FROM r WHERE rn = 1 GROUP BY run_id, epoch
"""


def run_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the epoch with the lowest numeric val_loss (earliest on ties)."""
    curves = run_epoch_curves(spark, data_dir)
    numeric = is_present("val_loss")
    best = F.min(F.when(numeric, F.struct("val_loss", "epoch", "val_acc")))
    out = curves.groupBy("run_id").agg(
        best.alias("b"), F.count(F.lit(1)).alias("n_epochs"), F.max("epoch").alias("last_epoch")
    )
    return out.filter(F.col("b").isNotNull()).select(
        "run_id",
        F.col("b.epoch").alias("best_epoch"),
        F.col("b.val_loss").alias("best_val_loss"),
        F.col("b.val_acc").alias("val_acc_at_best"),
        "n_epochs",
        "last_epoch",
    )





def sweep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep runs ranked by best validation loss within their sweep."""
    best = run_best_epoch(spark, data_dir)
    cfg = runs_config_clean(spark, data_dir).filter(F.col("sweep_id").isNotNull())
    joined = best.join(cfg, "run_id", "inner")
    w = Window.partitionBy("sweep_id").orderBy(F.col("best_val_loss"), F.col("run_id"))
    return joined.select(
        "sweep_id", "run_id", F.row_number().over(w).cast("int").alias("rank"),
        "best_val_loss", "best_epoch", "state", "learning_rate", "batch_size", "fc1",
        "dropout", "epochs", "size",
    )


SWEEP_PARAMETERS = [
    ("learning_rate", "double"), ("batch_size", "int"), ("fc1", "int"),
    ("dropout", "double"), ("epochs", "int"), ("size", "int"),
]


def sweep_parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and best validation loss of sweep runs per parameter value."""
    board = sweep_leaderboard(spark, data_dir)
    pairs = F.array(*[
        F.struct(F.lit(p).alias("parameter"), F.col(p).cast("double").alias("value"))
        for p, _ in SWEEP_PARAMETERS
    ])
    long = board.select("run_id", "best_val_loss", F.explode(pairs).alias("p")).select(
        "run_id", "best_val_loss", "p.*"
    ).filter(F.col("value").isNotNull())
    return long.groupBy("parameter", "value").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("best_val_loss").alias("mean_best_val_loss"),
        F.min("best_val_loss").alias("min_best_val_loss"),
        F.min(F.struct("best_val_loss", "run_id")).getField("run_id").alias("best_run_id"),
    )


def architecture_test_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final test error rates of finished runs per normalised architecture."""
    m = R.normalize(_metrics(spark, data_dir)).filter(F.col("metric") == "test_error_rate")
    current = m.groupBy("run_id").agg(
        F.max(F.struct("logged_at", "value")).getField("value").alias("error")
    )
    cfg = runs_config_clean(spark, data_dir).filter(F.col("state") == "finished")
    joined = current.join(cfg, "run_id", "inner").filter(~F.isnan("error"))
    out = joined.groupBy("architecture").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("error").alias("mean_error"),
        F.min("error").alias("min_error"),
        F.min(F.struct("error", "run_id")).getField("run_id").alias("best_run_id"),
    )
    return out.withColumn("mean_accuracy", 1 - F.col("mean_error") / 100)


ARCHITECTURE_TEST_ERRORS_SQL = """
WITH m AS (
  SELECT run_id, value, row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, value DESC) AS rn
  FROM run_metrics WHERE lower(trim(metric)) = 'test_error_rate'
), j AS (
  SELECT m.run_id, m.value AS error, lower(trim(r.config.architecture)) AS architecture
  FROM m JOIN runs r ON r.run_id = m.run_id
  WHERE m.rn = 1 AND r.state = 'finished' AND isfinite(m.value)
)
SELECT architecture, count(*) AS n_runs, avg(error) AS mean_error, min(error) AS min_error,
       arg_min(run_id, (error, run_id)) AS best_run_id, 1 - avg(error) / 100 AS mean_accuracy
FROM j GROUP BY architecture
"""


def run_step_loss_windows(spark: SparkSession, data_dir: str, width: int = 1000) -> DataFrame:
    """Step-level training metrics smoothed over windows of ``width`` steps."""
    m = R.normalize(_metrics(spark, data_dir)).filter(F.col("metric").isin(R.STEP_METRICS))
    cur = R.current_values(m, ["run_id", "metric", "step"])
    cur = cur.withColumn("window_start", F.floor((F.col("step") - 1) / width) * width + 1)
    num = is_present("value")
    loss = F.when((F.col("metric") == "batch_loss") & num, F.col("value"))
    acc = F.when((F.col("metric") == "batch_acc") & num, F.col("value"))
    return cur.groupBy("run_id", F.col("window_start").cast("long").alias("window_start")).agg(
        F.count_distinct("step").alias("n_steps"),
        F.avg(loss).alias("mean_loss"),
        F.avg(acc).alias("mean_acc"),
        F.min(loss).alias("min_loss"),
    )


RUN_STEP_LOSS_WINDOWS_SQL = """
WITH m AS (
  SELECT run_id, step, lower(trim(metric)) AS metric, value, logged_at FROM run_metrics
  WHERE lower(trim(metric)) IN ('batch_loss', 'batch_acc')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, metric, step
                               ORDER BY logged_at DESC, value DESC) AS rn
  FROM m
), c AS (
  SELECT *, (floor((step - 1) / 1000) * 1000 + 1)::BIGINT AS window_start FROM r WHERE rn = 1
)
SELECT run_id, window_start, count(DISTINCT step) AS n_steps,
  avg(value) FILTER (WHERE metric = 'batch_loss' AND isfinite(value)) AS mean_loss,
  avg(value) FILTER (WHERE metric = 'batch_acc' AND isfinite(value)) AS mean_acc,
  min(value) FILTER (WHERE metric = 'batch_loss' AND isfinite(value)) AS min_loss
FROM c GROUP BY run_id, window_start
"""


def run_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs restarted from a checkpoint: keys logged again with another value or time."""
    m = R.normalize(_metrics(spark, data_dir)).select(
        "run_id", "metric", "step", "epoch", "value", "logged_at"
    ).distinct()
    key = ["run_id", "metric", "step"]
    per_time = m.groupBy(*key, "logged_at").agg(
        F.count(F.lit(1)).alias("n_at"), F.min("epoch").alias("epoch")
    )
    per_key = per_time.groupBy(*key).agg(
        F.sum("n_at").alias("n"),
        F.min(F.struct("logged_at", "n_at")).alias("first"),
        F.min("epoch").alias("epoch"),
        F.min("logged_at").alias("lo"),
    )
    # The second-smallest logged_at of the key, counting rows with equal times.
    later = per_time.join(per_key.select(*key, "lo"), key).filter(F.col("logged_at") > F.col("lo"))
    second = later.groupBy(*key).agg(F.min("logged_at").alias("next_at"))
    keys = per_key.filter(F.col("n") >= 2).join(second, key, "left").withColumn(
        "restart_at",
        F.when(F.col("first.n_at") >= 2, F.col("first.logged_at")).otherwise(F.col("next_at")),
    )
    return keys.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_relogged_keys"),
        F.min("step").alias("first_relogged_step"),
        F.min("epoch").alias("first_relogged_epoch"),
        F.min("restart_at").alias("restart_at"),
    )


def run_metrics_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: stored rows, exact repeats, renamed metrics, NaN values,
    superseded rows, and whether the run is known."""
    raw = _metrics(spark, data_dir)
    cols = ["run_id", "epoch", "step", "metric", "value", "logged_at"]
    counts = raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("metric") != R.normalized_metric("metric")).alias("n_renamed"),
        F.count_if(F.isnan("value")).alias("n_nan"),
    )
    distinct_raw = raw.select(*cols).distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_distinct")
    )
    normalized = R.normalize(raw).select(*cols).distinct()
    per_key = normalized.groupBy("run_id", "metric", "step").agg(F.count(F.lit(1)).alias("n"))
    superseded = per_key.groupBy("run_id").agg(F.sum(F.col("n") - 1).alias("n_superseded"))
    known = _runs(spark, data_dir).select("run_id").distinct().withColumn("known", F.lit(True))
    out = counts.join(distinct_raw, "run_id").join(superseded, "run_id").join(known, "run_id", "left")
    return out.select(
        "run_id", "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
        "n_renamed", "n_nan", F.col("n_superseded").cast("long").alias("n_superseded"),
        F.coalesce("known", F.lit(False)).alias("known"),
    )


# ---------------------------------------------------------------- sweeps


SWEEP_SPACE = [
    ("batch_size", [8, 16, 32, 64, 128, 256, 512]),
    ("dropout", [0.1, 0.15, 0.2, 0.3, 0.4, 0.5]),
    ("epochs", [10, 20, 30, 40, 50]),
    ("fc1", [32, 64, 128, 256, 512]),
    ("learning_rate", [0.01, 0.005, 0.001, 0.0005, 0.0001]),
    ("size", [32, 64, 75]),
]
SWEEP_TYPES = {"batch_size": "int", "dropout": "double", "epochs": "int", "fc1": "int",
               "learning_rate": "double", "size": "int"}


def sweep_param_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15,750-point sweep grid, numbered, with how many sweep runs used each point."""
    grid = param_grid_frame(spark, SWEEP_SPACE, SWEEP_TYPES)
    names = [k for k, _ in SWEEP_SPACE]
    cfg = runs_config_clean(spark, data_dir).filter(F.col("sweep_id").isNotNull())
    for n in names:
        cfg = cfg.filter(F.col(n).isNotNull())
    used = cfg.groupBy(*names).agg(F.count(F.lit(1)).alias("n_runs"))
    out = grid.join(used, names, "left").select(
        "candidate_id", *names, F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs")
    )
    return out


def next_trials(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The untried grid points of the image sweep that are expected to lower the validation loss most."""
    names = [name for name, _ in SWEEP_SPACE]
    untried = sweep_param_grid(spark, data_dir).where("n_runs = 0")
    finished = sweep_leaderboard(spark, data_dir).where("state = 'finished'").select(*names, "best_val_loss")
    return propose_trials(finished, untried, SWEEP_SPACE, "best_val_loss", n)


def sweep_prune_trials(spark: SparkSession, data_dir: str, rungs=(5, 15, 45), eta: int = 3) -> DataFrame:
    """Hyperband-style stopping: at each rung keep the best ``1/eta`` of the
    sweep's runs that reached it, by validation loss (NaN last)."""
    m = R.normalize(_metrics(spark, data_dir)).filter(
        (F.col("metric") == "val_loss") & F.col("epoch").isNotNull()
    )
    cur = m.groupBy("run_id", "epoch").agg(
        F.max(F.struct("logged_at", "value")).getField("value").alias("val_loss")
    )
    at_rung = cur.filter(F.col("epoch").isin([r - 1 for r in rungs])).withColumn(
        "rung", (F.col("epoch") + 1).cast("int")
    )
    sweeps = _runs(spark, data_dir).filter(F.col("sweep_id").isNotNull()).select("run_id", "sweep_id")
    joined = at_rung.join(sweeps, "run_id", "inner")
    group = Window.partitionBy("sweep_id", "rung")
    ordered = group.orderBy(F.col("val_loss").asc(), F.col("run_id"))
    ranked = joined.withColumn("rank", F.row_number().over(ordered).cast("int")).withColumn(
        "n_at_rung", F.count(F.lit(1)).over(group).cast("int")
    )
    return ranked.select(
        "sweep_id", "rung", "run_id", "val_loss", "rank", "n_at_rung",
        (F.col("rank") <= F.ceil(F.col("n_at_rung") / eta)).alias("keep"),
    )


SWEEP_PRUNE_TRIALS_SQL = """
WITH m AS (
  SELECT run_id, epoch, value, row_number() OVER (PARTITION BY run_id, epoch
                                                  ORDER BY logged_at DESC, value DESC) AS rn
  FROM run_metrics WHERE lower(trim(metric)) = 'val_loss' AND epoch IS NOT NULL
), a AS (
  SELECT r.sweep_id, (m.epoch + 1)::INTEGER AS rung, m.run_id, m.value AS val_loss
  FROM m JOIN runs r ON r.run_id = m.run_id
  WHERE m.rn = 1 AND r.sweep_id IS NOT NULL AND m.epoch IN (4, 14, 44)
), k AS (
  SELECT *, (row_number() OVER (PARTITION BY sweep_id, rung ORDER BY val_loss, run_id))::INTEGER AS rank,
         (count(*) OVER (PARTITION BY sweep_id, rung))::INTEGER AS n_at_rung
  FROM a
)
SELECT sweep_id, rung, run_id, val_loss, rank, n_at_rung, rank <= ceil(n_at_rung / 3) AS keep FROM k
"""
