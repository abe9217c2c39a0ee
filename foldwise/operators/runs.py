"""Operators over training-run logs: current values, curves, ranks, restarts.

The current value of a logged key is the row with the latest ``logged_at``;
equal times go to the larger value, NaN ranking above every number (Spark's
own ordering of doubles).  It is computed as ``max(struct(logged_at, value,
...))`` - an aggregate with map-side combining - rather than a window, so a
run that logs every step (a tenth of all rows) never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH_METRICS = ["loss", "acc", "val_loss", "val_acc"]
STEP_METRICS = ["batch_loss", "batch_acc"]
CONFIG_FIELDS = [
    ("learning_rate", "double"), ("epochs", "int"), ("batch_size", "int"), ("dropout", "double"),
    ("fc1", "int"), ("size", "int"), ("aug", "boolean"), ("architecture", "string"),
    ("dataset", "string"), ("num_classes", "int"), ("loss_function", "string"),
]


def normalized_metric(c: Column | str = "metric") -> Column:
    """Metric name trimmed of outer blanks and lower-cased: ' Val_Loss' is val_loss."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def normalize(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("metric", normalized_metric("metric"))


def current_values(metrics: DataFrame, key: list[str], count_distinct_rows: bool = False) -> DataFrame:
    """One row per ``key``: the kept row's ``epoch``, ``value`` and ``logged_at``.

    With ``count_distinct_rows`` also ``n_logged``, the number of distinct input
    rows behind the key (exact repeats count once).
    """
    rows = metrics
    if count_distinct_rows:
        rows = rows.select("run_id", "epoch", "step", "metric", "value", "logged_at").distinct()
    win = F.max(F.struct("logged_at", "value", "epoch")).alias("kept")
    aggs = [win]
    if count_distinct_rows:
        aggs.append(F.count(F.lit(1)).alias("n_logged"))
    out = rows.groupBy(*key).agg(*aggs)
    return out.select(
        *key, F.col("kept.epoch").alias("epoch"), F.col("kept.value").alias("value"),
        F.col("kept.logged_at").alias("logged_at"), *(["n_logged"] if count_distinct_rows else []),
    )


def config_columns(config: Column) -> list[Column]:
    """The config struct flattened into typed columns; architecture normalised."""
    out = []
    for name, typ in CONFIG_FIELDS:
        if name in ("dataset", "loss_function"):
            continue
        c = config.getField(name).cast(typ)
        if name == "architecture":
            c = F.lower(F.trim(c))
        out.append(c.alias(name))
    return out


def config_text_map(config: Column) -> Column:
    """Map from field name to the text form of every non-null config field;
    an empty map when the config itself is null."""
    pairs = []
    for name, _ in CONFIG_FIELDS:
        pairs += [F.lit(name), config.getField(name).cast("string")]
    full = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return F.when(config.isNull(), F.create_map().cast("map<string,string>")).otherwise(full)
