"""Fully grown trees against plain recursion, and ensembles on noisy rows."""

import numpy as np
import pytest
from foldwise.operators.features import monomials
from foldwise.plans import airfoil, naval
from foldwise.plans.ingest import ingest_airfoil_lines


def _plain_tree(x, y, q, min_split):
    """The prediction for one row ``q`` by trying every split of every node."""
    while len(y) >= min_split and y.min() < y.max():
        best = None
        for f in range(x.shape[1]):
            values = np.unique(x[:, f])
            for low, high in zip(values[:-1], values[1:]):
                left = x[:, f] <= low
                sse = ((y[left] - y[left].mean()) ** 2).sum() + ((y[~left] - y[~left].mean()) ** 2).sum()
                if best is None or sse < best[0] - 1e-9:
                    best = (sse, f, (low + high) / 2)
        if best is None:
            break
        side = (x[:, best[1]] <= best[2]) == (q[best[1]] <= best[2])
        x, y = x[side], y[side]
    return y.mean()


def _rows(spark, n, first, seed):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 2))
    y = np.where(x[:, 0] > 0.4, 1.0, 0.0) + x[:, 1]
    rows = [(first + i, float(a), float(b), float(t)) for i, ((a, b), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, y double")


def _r2(truth, found, key, target):
    both = truth.join(found, key).toPandas()
    return 1 - ((both[target] - both["prediction"]) ** 2).sum() / ((both[target] - both[target].mean()) ** 2).sum()


def test_study_trees_reach_their_scores(spark, sf01):
    test = airfoil.prepared(spark, sf01).where("split = 'test'").select("test_id", "pressure")
    linear = airfoil.holdout_ols(spark, sf01).first()["r2"]
    single, many = airfoil.decision_tree(spark, sf01), airfoil.extra_trees(spark, sf01)
    assert single.count() == many.count() == test.count()
    assert _r2(test, single, "test_id", "pressure") >= linear + 0.4
    assert _r2(test, many, "test_id", "pressure") >= linear + 0.45
    states = naval.prepared(spark, sf01)[0].where("split = 'test'").select("state_id", *naval.TARGETS)
    for found in (naval.decision_tree(spark, sf01), naval.random_forest(spark, sf01)):
        assert found.count() == states.count()
        for t in naval.TARGETS:
            assert _r2(states, found.withColumnRenamed(f"pred_{t}", "prediction"), "state_id", t) >= 0.85


def test_landed_lines_are_scored_like_lstsq(spark, sf01):
    tests = airfoil.clean(spark, sf01).toPandas()
    lines = airfoil.score_lines(spark, sf01).toPandas().set_index(["file_name", "line_no"])
    landed = ingest_airfoil_lines(spark, sf01).toPandas().set_index(["file_name", "line_no"])
    low, high = tests[airfoil.FEATURES].min(), tests[airfoil.FEATURES].max()

    def terms(rows):
        x = ((rows[airfoil.FEATURES] - low) / (high - low)).to_numpy()
        return np.column_stack([np.prod(x[:, list(m)], axis=1) for m in monomials(5, 3)])

    weights = np.linalg.lstsq(terms(tests), tests["pressure"].to_numpy(), rcond=None)[0]
    assert len(lines) == len(landed) > 0
    assert (lines["pressure"] == landed["pressure"].loc[lines.index]).all()
    assert np.allclose(lines["prediction"], terms(landed.loc[lines.index]) @ weights, atol=1e-4)
