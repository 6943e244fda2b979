import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlab.plans.regimes import regime_factor_portfolio, regime_factor_weights

MONTHS = [dt.date(2020, m, 28) for m in range(1, 7)]


def weights(spark, returns):
    months = spark.createDataFrame(list(zip(MONTHS, [1, 2, 1, 2, 1, 1])), "Dates date, regime int")
    rows = [(d, f, r) for f, own in returns.items() for d, r in zip(MONTHS, own)]
    found = regime_factor_weights(spark.createDataFrame(rows, "Dates date, factor string, ret double"), months).collect()
    return {(r["Dates"].month, r["factor"]): r["weight"] for r in found}


def test_factors_count_by_what_their_regime_had_shown(spark):
    found = weights(spark, {"a": [0.3, 0.0, 0.1, 0.0, 0.5, 9.0], "b": [0.1, -0.2, 0.1, -0.2, 0.1, 9.0]})
    assert found[1, "a"] == found[2, "a"] == 0.5  # nothing known yet of their regimes
    assert found[3, "a"] == pytest.approx(0.75) and found[3, "b"] == pytest.approx(0.25)
    assert found[4, "a"] == found[4, "b"] == 0.5  # no factor gained after dates of regime 2
    assert found[5, "a"] == pytest.approx(0.2 / 0.3)


def test_later_returns_change_no_earlier_weight(spark):
    first = weights(spark, {"a": [0.3, 0.0, 0.1, 0.0, 0.5], "b": [0.1, 0.2, 0.1, 0.2, 0.1]})
    other = weights(spark, {"a": [0.3, 0.0, 0.1, 0.0, -5.0], "b": [0.1, 0.2, 0.1, 0.2, 7.0]})
    assert {k: w for k, w in first.items() if k[0] <= 5} == {k: w for k, w in other.items() if k[0] <= 5}
    assert first[6, "a"] != other[6, "a"]


def test_portfolios_hold_what_the_index_holds(spark, sf001):
    sums = regime_factor_portfolio(spark, sf001).groupBy("Dates").agg(F.sum("weight").alias("w"), F.min("weight").alias("least")).collect()
    assert sums and all(r["least"] > -1e-9 and 0 < r["w"] <= 101 for r in sums)
