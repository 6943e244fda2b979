"""Optimal weights against a search over all whole weights, repairs, and the market factor family by hand."""

import datetime as dt
import itertools
import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from factorlab.operators.linear_program import best_weights
from factorlab.plans.optimisation import most_active_return_per_risk, optimize_linear, repair_signs


def test_best_value_is_that_of_a_search_over_whole_weights():
    random.seed(8)
    solved = 0
    for _ in range(200):
        n = 5
        lower = np.array([random.randint(-1, 1) for _ in range(n)], float)
        upper = lower + [random.randint(0, 3) for _ in range(n)]
        score = np.array([random.randint(-5, 5) for _ in range(n)], float)
        total = float(random.randint(0, 8))
        groups = []
        for _ in range(2):  # two ways to divide the names: such problems have a best solution in whole numbers
            label = np.array([random.randint(0, 1) for _ in range(n)])
            for g in set(label.tolist()):
                least = random.randint(-1, 3)
                groups.append((label == g, float(least), float(least + random.randint(1, 4))))
        best = max((float(score @ w) for w in itertools.product(*(range(int(a), int(b) + 1) for a, b in zip(lower, upper)))
                    if sum(w) == total and all(a <= sum(np.array(w)[m]) <= b for m, a, b in groups)), default=None)
        found = best_weights(score, lower, upper, total, groups)
        assert (found is None) == (best is None)
        if best is not None:
            assert abs(score @ found - best) < 1e-6 and abs(found.sum() - total) < 1e-6
            assert (found > lower - 1e-6).all() and (found < upper + 1e-6).all()
        solved += best is not None
    assert solved > 20


def test_three_thousand_members_are_solved_within_little_memory():
    rng = np.random.default_rng(5)
    b, score = rng.dirichlet(np.ones(3000)), rng.normal(size=3000)
    lower, upper = np.maximum(b - 0.001, 0), b + 0.001
    sectors = rng.integers(0, 25, 3000)
    wide = [(sectors == g, -1.0, 2.0) for g in range(25)]
    tracemalloc.start()
    found = best_weights(score, lower, upper, 1.0, wide)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Without tight groups the best weights fill up the highest scores first.
    best, left = lower.copy(), 1 - lower.sum()
    for i in np.argsort(-score):
        best[i] += min(left, upper[i] - lower[i])
        left -= best[i] - lower[i]
    assert abs(score @ found - score @ best) < 1e-8 and peak < 20e6
    tight = [(m, b[m].sum() - 0.001, b[m].sum() + 0.001) for m, _, _ in wide]
    held = best_weights(score, lower, upper, 1.0, tight)
    assert all(least - 1e-9 <= held[m].sum() <= most + 1e-9 for m, least, most in tight)
    assert score @ b < score @ held < score @ found


def test_active_weights_reach_the_best_ratio_of_a_fine_grid():
    random.seed(4)
    for seed in range(5):
        returns = np.random.default_rng(seed).normal(0, 0.01, (60, 3))
        score, b = np.array([random.uniform(-1, 1) for _ in range(3)]), np.array([0.5, 0.3, 0.2])
        lower, upper = b - 0.1, b + 0.1
        w = most_active_return_per_risk(score, b, lower, upper, [], returns)
        ratio = lambda x: score @ (x - b) / np.std(returns @ (x - b))
        grid = [b + [x, y, -x - y] for x in np.linspace(-0.1, 0.1, 41) for y in np.linspace(-0.1, 0.1, 41)
                if abs(x + y) <= 0.1 and max(abs(x), abs(y)) > 0.01]
        assert abs(w.sum() - 1) < 1e-9 and (w > lower - 1e-9).all() and (w < upper + 1e-9).all()
        assert ratio(w) > 0.99 * max(map(ratio, grid))
    assert most_active_return_per_risk(score, b, b + 0.1, b + 0.2, [], returns) is None


def test_each_month_end_has_a_status(spark, sf001):
    rows = optimize_linear(spark, sf001).collect()
    assert rows and len({r["Dates"] for r in rows}) == len(rows)
    for r in rows:
        assert (r["status"] == "optimal") == (r["objective"] is not None) and r["status"] in ("optimal", "infeasible")


def test_repair_moves_weight_from_low_to_high_scores(spark):
    day = dt.date(2020, 1, 2)
    rows = [("p", day, "a", 9.0, 0.1, 0.2), ("p", day, "b", 8.0, 0.1, 0.4), ("p", day, "c", 5.0, 0.3, 0.2),
            ("p", day, "d", 1.0, 0.4, 0.1), ("p", day, "e", 0.5, 0.1, 0.1), ("p", day, "f", None, 0.0, 0.0),
            ("q", day, "a", 9.0, 0.5, 0.2), ("q", day, "d", 1.0, 0.5, 0.8), ("q", day, "e", 0.5, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "portfolio string, as_of date, code string, score double, w double, b double")
    got = {(r["portfolio"], r["code"]): r["weight"] for r in repair_signs(df, 2).collect()}
    assert got["p", "d"] == pytest.approx(0.1) and got["p", "c"] == pytest.approx(0.3)
    assert got["p", "a"] == pytest.approx(0.1 + 0.3 / 4) and got["p", "b"] == pytest.approx(0.1 + 0.9 / 4)
    assert sum(v for (p, _), v in got.items() if p == "p") == pytest.approx(1.0)
    assert got["q", "a"] == pytest.approx(0.5) and got["q", "d"] == pytest.approx(0.5)
