"""Model queries against NumPy brute force on the same prepared rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import linear
from foldwise.plans import airfoil, naval
from tests.conftest import assert_frames_match


def _np(df, cols):
    return np.array(df.select(*cols).toPandas().to_numpy(dtype=float))


def test_holdout_ols_matches_lstsq(spark, sf01):
    df = airfoil.prepared(spark, sf01)
    tr = _np(df.filter("split = 'train'"), airfoil.FEATURES + ["pressure"])
    te = _np(df.filter("split = 'test'"), airfoil.FEATURES + ["pressure"])
    a = np.column_stack([np.ones(len(tr)), tr[:, :5]])
    coef, *_ = np.linalg.lstsq(a, tr[:, 5], rcond=None)
    p = np.column_stack([np.ones(len(te)), te[:, :5]]) @ coef
    r2 = 1 - ((te[:, 5] - p) ** 2).sum() / ((te[:, 5] - te[:, 5].mean()) ** 2).sum()
    got = airfoil.holdout_ols(spark, sf01).first()
    assert got["n_train"] == len(tr) and got["n_test"] == len(te)
    assert abs(got["r2"] - r2) < 1e-9
    weights = {r["term"]: r["weight"] for r in airfoil.ols_coefficients(spark, sf01).collect()}
    assert abs(weights["intercept"] - coef[0]) < 1e-8
    for i, f in enumerate(airfoil.FEATURES):
        assert abs(weights[f] - coef[i + 1]) < 1e-8


def test_lasso_optimality(spark, sf01):
    df = airfoil.prepared(spark, sf01)
    tr = _np(df.filter("split = 'train'"), airfoil.FEATURES + ["pressure"])
    x, y = tr[:, :5], tr[:, 5]
    rows = airfoil.lasso(spark, sf01).collect()
    for alpha in (1.0, 0.0001):
        w = np.array([next(r["weight"] for r in rows if r["alpha"] == alpha and r["term"] == f)
                      for f in airfoil.FEATURES])
        b = next(r["weight"] for r in rows if r["alpha"] == alpha and r["term"] == "intercept")
        resid = y - b - x @ w
        assert abs(resid.mean()) < 1e-9
        grad = x.T @ resid / len(y)
        for j in range(5):
            if w[j] != 0:
                assert abs(grad[j] - alpha * np.sign(w[j])) < 1e-7
            else:
                assert abs(grad[j]) <= alpha + 1e-7
    r2_default = next(r["test_r2"] for r in rows if r["alpha"] == 1.0)
    assert r2_default <= 0


def test_ridge_tends_to_ols(spark, sf01):
    df = airfoil.prepared(spark, sf01)
    g = linear.gram_by(df, airfoil.FEATURES, ["pressure"], by="split")["train"]
    ols = linear.fit_ridge(g, 0.0)
    tiny = linear.fit_ridge(g, 1e-9)
    assert np.allclose(ols.w, tiny.w, atol=1e-6)


def test_min_norm_with_collinear_columns(spark):
    # Made-up rows where the second column repeats the first exactly.
    rows = [(float(i), float(i), float(i % 3), 2.0 * i + 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    g = linear.gram(df, ["a", "b", "c"], ["y"])
    fit = linear.fit_ridge(g, 0.0)
    assert abs(fit.w[0, 0] - fit.w[1, 0]) < 1e-9
    assert abs(fit.w[0, 0] + fit.w[1, 0] - 2.0) < 1e-9
    assert abs(fit.b[0] - 1.0) < 1e-9


def test_tree_stump_matches_sql(spark, sf001):
    assert_frames_match(airfoil.tree_stump(spark, sf001), airfoil.AIRFOIL_TREE_STUMP_SQL, sf001,
                        ["feature"], tol=1e-9)


def test_degree_sweep_improves_with_degree(spark, sf01):
    rows = {r["degree"]: r for r in airfoil.degree_sweep(spark, sf01).collect()}
    assert [rows[d]["n_terms"] for d in (1, 2, 3)] == [6, 21, 56]
    assert rows[1]["r2"] == pytest.approx(airfoil.holdout_ols(spark, sf01).first()["r2"], abs=1e-9)
    assert sum(r["best"] for r in rows.values()) == 1


def test_knn_matches_brute_force(spark, sf001):
    df, features = naval.prepared(spark, sf001)
    tr = df.filter("split = 'train'").toPandas()
    te = df.filter("split = 'test'").toPandas()
    xt, xq = tr[features].to_numpy(float), te[features].to_numpy(float)
    got = {(r["setting"], r["state_id"]): r for r in naval.knn(spark, sf001).collect()}
    ids = tr["state_id"].to_numpy()
    for i, sid in enumerate(te["state_id"]):
        d = np.sqrt(((xt - xq[i]) ** 2).sum(1))
        order = np.lexsort((ids, d))
        for t in naval.TARGETS:
            want = tr[t].to_numpy()[order[:5]].mean()
            assert abs(got[("default", sid)][f"pred_{t}"] - want) < 1e-9
            k3 = order[:3]
            if (d[k3] == 0).any():
                w3 = tr[t].to_numpy()[k3][d[k3] == 0].mean()
            else:
                w = 1 / d[k3]
                w3 = (tr[t].to_numpy()[k3] * w).sum() / w.sum()
            assert abs(got[("tuned", sid)][f"pred_{t}"] - w3) < 1e-9
