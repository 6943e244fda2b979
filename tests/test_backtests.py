import math
from collections import defaultdict

import pytest

from factorlab.plans import backtests
from factorlab.plans.construction import benchmark_tilt
from factorlab.plans.timeseries import forward_return_label
from tests.oracle import assert_same


def test_momentum_topk_backtest_matches_sql(spark, sf001):
    df = backtests.momentum_topk_backtest(spark, sf001)
    assert_same(df, sf001, backtests.MOMENTUM_TOPK_BACKTEST_SQL, keys=["Dates"])


def test_momentum_topk_backtest_small(spark, sf0001):
    df = backtests.momentum_topk_backtest(spark, sf0001, k=3)
    assert df.columns == ["Dates", "port_ret", "bench_ret", "excess_ret", "cum_excess"]


def test_the_sweep_finds_the_tilt_with_the_most_growth(spark, sf001):
    rows = {r["strength"]: r for r in backtests.parameter_sweep(spark, sf001, strengths=(0.0, 0.1, 0.5)).collect()}
    assert len(rows) == 3 and [r["growth"] for r in rows.values() if r["best"]] == [max(r["growth"] for r in rows.values())]
    # Without a tilt, the portfolio is the benchmark.
    weights = benchmark_months(spark, sf001)
    growth = math.prod(sum(b * r for b, r in month) / sum(b for b, _ in month) + 1 for month in weights.values())
    assert rows[0.0]["growth"] == pytest.approx(growth)


def benchmark_months(spark, folder):
    """Benchmark weight and next month's return of the members on each score date."""
    returns = {(r["Dates"], r["Symbol"]): r["target_return_1m"] for r in forward_return_label(spark, folder).collect()}
    months = defaultdict(list)
    for r in benchmark_tilt(spark, folder, tau=0.0).collect():
        if (r["Dates"], r["Symbol"]) in returns:
            months[r["Dates"]].append((r["weight"], returns[r["Dates"], r["Symbol"]]))
    return months


def test_over_and_underweights_explain_the_excess_return(spark, sf001):
    rows = sorted(backtests.score_to_portfolio_backtest(spark, sf001).collect(), key=lambda r: r["Dates"])
    assert math.prod(1 + r["ret"] for r in rows[1:]) == pytest.approx(rows[-1]["nav"])
    excess, parts = zip(*((r["excess_ret"], r["from_over"] + r["from_under"]) for r in rows[1:]))
    # Weights drift between rebalances, so the two agree but for small parts of a day's return.
    assert all(abs(a - b) < 1e-3 for a, b in zip(excess, parts)) and max(map(abs, excess)) > 0
