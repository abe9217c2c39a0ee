"""Global ranks over many ranges, and least squares on collinear and nearly collinear columns."""

import numpy as np
import pytest

from foldwise.operators import linear
from foldwise.operators.rank import global_rank
from foldwise.plans import naval
from foldwise.sources.tables import NAVAL_FEATURES, NAVAL_TARGETS


@pytest.mark.parametrize("buckets", [1, 2, 63, 64, 65, 4000])
def test_ranks_over_many_ranges(spark, buckets):
    rows = [(n * 7919 % 1000 // 3, n, n % 2) for n in range(1000)]
    frame = spark.createDataFrame(rows, "v long, key long, side long")
    got = {(r["key"]): r["rank"] for r in global_rank(frame, ["v", "key"], ["side"], buckets=buckets).collect()}
    want = {}
    for side in (0, 1):
        want |= {key: n + 1 for n, (v, key, _) in enumerate(sorted(r for r in rows if r[2] == side))}
    assert got == want


def test_naval_least_squares_matches_lstsq(spark, sf01):
    prepared = naval.prepare(spark, sf01)
    sides = {s: np.array(prepared.where(f"split = '{s}'").select(*NAVAL_FEATURES, *NAVAL_TARGETS).toPandas(), float) for s in ("train", "test")}
    x, y = (np.column_stack([np.ones(len(a)), a[:, :-2]]) for a in sides.values()), [a[:, -2:] for a in sides.values()]
    train, test = x
    predicted = test @ np.linalg.lstsq(train, y[0], rcond=None)[0]
    want = 1 - ((y[1] - predicted) ** 2).sum(0) / ((y[1] - y[1].mean(0)) ** 2).sum(0)
    got = sorted(v for r in naval.holdout_multi_ols(spark, sf01).collect() for v in r.asDict().values() if isinstance(v, float))
    for score in want:
        assert min(abs(score - v) for v in got) < 1e-5


def test_collinear_columns_get_the_shortest_weights():
    draw = np.random.default_rng(1)
    a = draw.normal(size=200)
    z, y = np.column_stack([a, 2 * a]), a[:, None]
    gram = linear.Gram(200.0, z.sum(0), y.sum(0), z.T @ z, z.T @ y, (y ** 2).sum(0))
    assert np.allclose(linear.fit_ridge(gram).w.ravel(), [0.2, 0.4])
