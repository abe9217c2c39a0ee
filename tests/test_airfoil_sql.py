"""Airfoil queries against their reference SQL, run in DuckDB."""

import pytest

from foldwise.plans import airfoil
from tests.conftest import assert_frames_match

CASES = [
    (airfoil.head, airfoil.AIRFOIL_HEAD_SQL, ["test_id"]),
    (airfoil.shape, airfoil.AIRFOIL_SHAPE_SQL, ["split"]),
    (airfoil.null_counts, airfoil.AIRFOIL_NULL_COUNTS_SQL, ["column"]),
    (airfoil.split, airfoil.AIRFOIL_SPLIT_SQL, ["test_id"]),
    (airfoil.split_exact, airfoil.AIRFOIL_SPLIT_EXACT_SQL, ["test_id"]),
    (airfoil.folds, airfoil.AIRFOIL_FOLDS_SQL, ["test_id"]),
    (airfoil.minmax_scale, airfoil.AIRFOIL_MINMAX_SCALE_SQL, ["test_id"]),
    (airfoil.minmax_scale_each, airfoil.AIRFOIL_MINMAX_SCALE_EACH_SQL, ["test_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, query, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_frames_match(query(spark, data_dir), sql, data_dir, key, tol=1e-9)
