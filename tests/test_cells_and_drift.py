"""Approximate neighbours, errors on landed states, and hits within class subsets."""

import numpy as np
import pytest

from foldwise.operators import cells
from foldwise.plans import naval
from foldwise.plans.ingest import ingest_naval_lines


def test_all_cells_give_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(cells, "BLOCK_ROWS", 16)  # cuts cells and their queries into many blocks
    rng = np.random.default_rng(3)
    known, asked = rng.random((300, 2)), rng.random((60, 2))
    known[:100] = known[0]  # a third of all rows are alike
    frames = [spark.createDataFrame([(i, float(a), float(b), float(i)) for i, (a, b) in enumerate(x)], "id long, a double, b double, y double") for x in (known, asked)]
    got = cells.nearest_in_cells(frames[1], frames[0], ["a", "b"], 3, "id", "id", ["y"], cells=5, probes=5).toPandas()
    assert len(got) == 180 and (got["y"] == got["r"]).all()
    for q, own in got.groupby("q"):
        far = np.sort(np.sqrt(((known - asked[q]) ** 2).sum(axis=1)))[:3]
        assert own.sort_values("rank")["dist"].to_numpy() == pytest.approx(far)
    assert cells.nearest_in_cells(frames[1], frames[0].limit(0), ["a", "b"], 3, "id", "id", ["y"]).isEmpty()


def test_approximate_neighbours_predict_nearly_as_well(spark, sf01):
    truth = naval.prepared(spark, sf01)[0].where("split = 'test'").toPandas().set_index("state_id")
    near = naval.knn_approx(spark, sf01).toPandas().set_index("state_id")
    exact = naval.knn(spark, sf01).where("setting = 'default'").toPandas().set_index("state_id")
    assert set(near.index) == set(truth.index) and near["n_neighbours"].between(1, 5).all()
    for t in naval.TARGETS:
        errors = [((found.loc[truth.index, f"pred_{t}"] - truth[t]) ** 2).mean() / truth[t].var(ddof=0) for found in (near, exact)]
        assert errors[0] <= errors[1] + 0.02


def test_drift_report_equals_a_plain_fit(spark, sf01):
    kept = naval.kept_columns(spark, sf01)
    features = [c for c in kept if c not in naval.TARGETS]
    known = naval.clean_rows(naval.states(spark, sf01), naval.KEY, kept).toPandas()
    landed = ingest_naval_lines(spark, sf01).toPandas()
    low, high = known[features].min(), known[features].max()
    x, new = ((d[features] - low) / (high - low) for d in (known, landed))
    centred = (x - x.mean()).to_numpy()
    report = naval.drift_report(spark, sf01).toPandas().set_index("file_name")
    assert report["n_lines"].sum() == len(landed)
    outside = ((landed[features] < low) | (landed[features] > high)).any(axis=1)
    assert report["n_outside"].to_dict() == outside.groupby(landed["file_name"]).sum().to_dict()
    for t in naval.TARGETS:
        w = np.linalg.lstsq(np.vstack([centred, 0.1 * np.eye(len(features))]), np.append(known[t] - known[t].mean(), np.zeros(len(features))), rcond=None)[0]
        error = (new - x.mean()).to_numpy() @ w + known[t].mean() - landed[t]
        by_file = error.groupby(landed["file_name"])
        assert report[f"bias_{t}"].to_dict() == pytest.approx(by_file.mean().to_dict(), abs=1e-6)
        assert report[f"rmse_{t}"].to_dict() == pytest.approx(by_file.apply(lambda e: (e ** 2).mean() ** 0.5).to_dict(), abs=1e-6)
