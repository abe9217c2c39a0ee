"""Proposed trials on a known loss, against random choice."""

from itertools import product

import numpy as np

from foldwise.operators.proposals import propose_trials
from foldwise.plans import runs

SPACE = [("a", [1, 2, 4, 8, 16, 32, 64, 128]), ("b", [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7]), ("c", [10, 20, 30, 40, 50])]
GRID = list(product(*(values for _, values in SPACE)))


def _loss(a, b, c):
    """Smallest, 0, at a = 16, b = 0.3, c = 40."""
    return (np.log2(a) - 4) ** 2 / 10 + 8 * (b - 0.3) ** 2 + ((c - 40) / 40) ** 2


def test_a_known_minimum_is_found_early(spark):
    grid = spark.createDataFrame(GRID, "a int, b double, c int")
    draw = np.random.default_rng(1)
    tried = {GRID[n] for n in draw.permutation(len(GRID))[:10] if _loss(*GRID[n]) > 0}
    for _ in range(5):
        finished = spark.createDataFrame([(*t, float(_loss(*t))) for t in tried] + [(1, 0.1, 10, float("nan")), (3, 0.1, 10, -9.0), (1, None, 10, -9.0)],
                                         "a int, b double, c int, loss double")
        found = propose_trials(finished, grid.join(finished, ["a", "b", "c"], "left_anti"), SPACE, "loss", 5).collect()
        new = {(r["a"], r["b"], r["c"]) for r in found}
        assert len(new) == 5 and not new & tried and [r["rank"] for r in found] == [1, 2, 3, 4, 5]
        tried |= new
        if (16, 0.3, 40) in tried:
            break
    # Random choice needs 140 of the 280 settings on average.
    assert (16, 0.3, 40) in tried and len(tried) <= 35


def test_without_finished_trials(spark):
    grid = spark.createDataFrame(GRID, "a int, b double, c int")
    none = spark.createDataFrame([], "a int, b double, c int, loss double")
    assert propose_trials(none, grid, SPACE, "loss", 4).distinct().count() == 4
    assert propose_trials(none, grid.limit(0), SPACE, "loss").isEmpty()


def test_sweep_proposals_are_untried_grid_points(spark, sf001):
    names = [name for name, _ in runs.SWEEP_SPACE]
    got = runs.next_trials(spark, sf001)
    grid = runs.sweep_param_grid(spark, sf001)
    assert got.join(grid.where("n_runs = 0"), names).count() == got.count() == 10
