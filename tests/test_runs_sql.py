"""Run-log queries against their reference SQL, run in DuckDB."""

import pytest

from foldwise.plans import runs
from tests.conftest import assert_frames_match

CASES = [
    (runs.runs_config_clean, runs.RUNS_CONFIG_CLEAN_SQL, ["run_id"]),
    (runs.upsert_run_metrics, runs.UPSERT_RUN_METRICS_SQL, ["run_id", "metric", "step"]),
    (runs.run_epoch_curves, runs.RUN_EPOCH_CURVES_SQL, ["run_id", "epoch"]),
    (runs.architecture_test_errors, runs.ARCHITECTURE_TEST_ERRORS_SQL, ["architecture"]),
    (runs.run_step_loss_windows, runs.RUN_STEP_LOSS_WINDOWS_SQL, ["run_id", "window_start"]),
    (runs.sweep_prune_trials, runs.SWEEP_PRUNE_TRIALS_SQL, ["sweep_id", "rung", "run_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_frames_match(query(spark, data_dir), sql, data_dir, key, tol=1e-9)
