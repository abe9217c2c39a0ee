"""The classifier head: learning, odd inputs, and the logged training run."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldwise.operators.classifier import BLOCK_ROWS, class_probabilities, in_blocks, train_head
from foldwise.plans import images
from foldwise.session import lasting_dir


def _rows(spark, n):
    rng = np.random.default_rng(4)
    place = rng.integers(0, 3, n)
    x = rng.normal(0, 0.3, (n, 4))
    x[np.arange(n), place] += 1.0
    roles = np.where(np.arange(n) % 5 == 0, "val", "train")
    return spark.createDataFrame([(i, x[i].tolist(), int(place[i]), str(roles[i])) for i in range(n)],
                                 "id long, inputs array<double>, place int, role string")


def test_head_learns_whatever_the_partitions(spark):
    rows = _rows(spark, 200)
    settings = {"hidden": 16, "dropout": 0.2, "passes": 12, "rate": 0.05}
    head = train_head(rows, 4, 3, **settings)
    other = train_head(rows.repartition(5), 4, 3, **settings)
    for a, b in zip(head.params, other.params):
        assert np.allclose(a, b, atol=1e-6)
    assert head.history[-1]["val_acc"] > 0.85 > head.history[0]["val_acc"]
    p = rows.select(class_probabilities(F.col("inputs"), head).alias("p")).collect()
    assert all(len(r["p"]) == 3 and sum(r["p"]) == pytest.approx(1.0) for r in p)


def test_head_without_rows_keeps_its_start(spark):
    assert train_head(_rows(spark, 5).limit(0), 4, 3, hidden=2, passes=3).history == []


def test_training_run_scores_and_logs(spark, sf01):
    r = images.image_training_run(spark, sf01).first()
    roles = {x["role"]: x["count"] for x in images.study_dataset(spark, sf01).groupBy("role").count().collect()}
    assert (r["n_train"], r["n_val"], r["n_test"]) == tuple(roles.get(k, 0) for k in ("train", "val", "test"))
    assert r["test_error_rate"] == pytest.approx(100 * (1 - r["test_accuracy"]), abs=0.006)
    assert r["test_accuracy"] > 0.3 and r["test_log_loss"] > 0
    log = spark.read.parquet(lasting_dir(spark, "training_log", sf01))
    assert {x["metric"] for x in log.select("metric").distinct().collect()} == {
        "loss", "acc", "val_loss", "val_acc", "test_error_rate"}
    assert log.first()["config"]["fc1"] == "256"


def test_large_batches_are_taken_in_blocks():
    batch = pa.RecordBatch.from_pydict({"id": list(range(2500))})
    blocks = list(in_blocks(batch))
    assert max(len(b) for b in blocks) <= BLOCK_ROWS and [i for b in blocks for i in b["id"].to_pylist()] == list(range(2500))
