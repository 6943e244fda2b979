"""Hand-worked edge cases for the formulas, on small rows built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorlab.functions.stats import t_two_sided_p
from factorlab.plans.timeseries import trend_lines
from factorlab.operators import accounting as acc
from factorlab.operators import cross_section as cs
from factorlab.operators.calendar import calendar_table
from factorlab.operators.factors import (COMPOSITES, composite_columns, fundamental_factor_columns,
                                         proxy_fundamental_columns, signed_growth)
from factorlab.operators.selection import average_rank, competition_rank
from factorlab.operators.clean import drop_all_null
from factorlab.plans.cross_section import weighted_score
from factorlab.plans.factors import leverage_scores
from factorlab.plans.performance import drawdown_table, pairwise_correlation


def arrays(spark, name, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"i int, {name} array<double>")


def values(df, col):
    return [r[col] for r in df.orderBy("i").collect()]


def test_ttm_sales(spark):
    df = arrays(spark, "sales", [[10.0, 20.0, 30.0, None], [10.0, 20.0, 0.0, 0.0]])
    assert values(df.select("i", acc.ttm_sales().alias("v")), "v") == [80.0, 0.0]


def test_ttm_net_profit(spark):
    df = arrays(spark, "net_income", [[5.0, -2.0, 0.0, 0.0], [5.0, 0.0, 0.0, 0.0]])
    assert values(df.select("i", acc.ttm_net_profit().alias("v")), "v") == [3.0, 0.0]


def test_ttm_equity(spark):
    df = arrays(spark, "book", [[10.0, 20.0, 30.0, None], [10.0, 20.0, 30.0, 0.0]])
    assert values(df.select("i", acc.ttm_equity().alias("v")), "v") == [80.0, 45.0]


def test_ttm_operating_profit(spark):
    df = arrays(spark, "op_income", [[1.0, 2.0, 3.0, -1.0], [1.0, 2.0, 3.0, 0.0]])
    assert values(df.select("i", acc.ttm_operating_profit().alias("v")), "v") == [5.0, None]


def test_forward_blend(spark):
    df = spark.createDataFrame([(0, 100.0, 200.0, 0.25), (1, 100.0, None, 0.25)], "i int, a double, b double, rho double")
    assert values(df.select("i", acc.forward_blend("a", "b").alias("v")), "v") == [125.0, 0.0]


def test_operating_growth_signs(spark):
    df = spark.createDataFrame([(0, 12.0, 10.0), (1, 1.0, -1.0), (2, -1.0, -1.0), (3, -1.0, 1.0)],
                               "i int, f double, t double")
    got = values(df.select("i", signed_growth(F.col("f"), F.col("t")).alias("v")), "v")
    assert got[0] == pytest.approx(0.2) and got[1:] == [0.5, -0.5, None]


def _long(spark, vals):
    return spark.createDataFrame([(dt.date(2020, 1, 2), f"S{i}", "f", v) for i, v in enumerate(vals)],
                                 "Dates date, Symbol string, factor string, value double")


def _by_symbol(df, col):
    return [r[col] for r in df.orderBy("Symbol").collect()]


def test_zscores(spark):
    df = _long(spark, [1.0, 2.0, 3.0, None])
    z = _by_symbol(df.select("Symbol", cs.zscore_sample_clipped().alias("z")), "z")
    assert z[:3] == pytest.approx([-1.0, 0.0, 1.0]) and z[3] is None
    zp = _by_symbol(df.select("Symbol", cs.zscore_population_zero().alias("z")), "z")
    assert zp[:3] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6) and zp[3] is None


def test_zero_spread(spark):
    df = _long(spark, [4.0, 4.0, None])
    assert _by_symbol(df.select("Symbol", cs.zscore_sample_clipped().alias("z")), "z") == [None, None, None]
    assert _by_symbol(df.select("Symbol", cs.zscore_population_zero().alias("z")), "z") == [0.0, 0.0, None]


def test_quantile_fill_and_ranks(spark):
    df = _long(spark, [1.0, 2.0, 2.0, None, 7.0, -3.0])
    filled = _by_symbol(df.select("Symbol", cs.impute_quantile().alias("v")), "v")
    assert filled[3] == pytest.approx(0.2)
    avg = _by_symbol(df.select("Symbol", average_rank("value", ["Dates", "factor"]).alias("r")), "r")
    assert avg == [2.0, 3.5, 3.5, None, 5.0, 1.0]
    comp = _by_symbol(df.select("Symbol", competition_rank("value", ["Dates", "factor"]).alias("r")), "r")
    assert comp == [4, 2, 2, None, 1, 5]


def test_drawdown_starts_at_first_value(spark):
    pr = spark.createDataFrame([("p", dt.date(2020, 1, d), r) for d, r in [(1, -0.1), (2, 0.1), (3, -0.5)]],
                               "portfolio string, Dates date, ret double")
    rows = drawdown_table(pr).orderBy("Dates").collect()
    assert [r["drawdown"] for r in rows] == pytest.approx([0.0, 0.0, -0.5])


def test_fiscal_blend_ratio(spark):
    days = [dt.date(2020, 3, 16), dt.date(2020, 3, 31), dt.date(2020, 12, 30), dt.date(2021, 1, 4)]
    prices = spark.createDataFrame([(d,) for d in days], "Dates date")
    rho = {r["Dates"]: r["rho"] for r in calendar_table(prices).collect()}
    assert rho[dt.date(2020, 3, 16)] == pytest.approx(3 / 12)
    assert rho[dt.date(2020, 3, 31)] == pytest.approx(4 / 12)
    assert rho[dt.date(2020, 12, 30)] == 0.0


def test_t_pvalue_against_table():
    t, freedom = np.array([12.706, 4.303, 3.182, 2.228, 1.980, 0.0, np.inf, -2.228]), np.array([1, 2, 3, 10, 120, 5, 7, 10])
    assert t_two_sided_p(t, freedom) == pytest.approx([0.05] * 5 + [1, 0, 0.05], abs=5e-5)


def test_trend_lines_match_a_fit_of_each_window():
    random = np.random.default_rng(6)
    t = np.flatnonzero(random.random(200) < 0.8).astype(float)
    price = np.where(t < 50, 1000.1, 1000 + random.normal(size=len(t)).cumsum())
    ends = np.arange(5, 260, 20)
    found = trend_lines(t, price, ends, 30).set_index("t")
    for end in ends:
        own = (t > end - 30) & (t <= end)
        assert (end in found.index) == (own.sum() >= 3)
        if own.sum() >= 3:
            assert found.slope[end] == pytest.approx(np.polyfit(t[own] - end, price[own], 1)[0], abs=1e-9)
            flat = np.ptp(price[own]) == 0
            assert np.isnan(found.r[end]) if flat else found.r[end] == pytest.approx(np.corrcoef(t[own], price[own])[0, 1])
            assert np.isnan(found.p[end]) == flat


def test_empty_input_keeps_schema(spark):
    from factorlab.operators.factors import market_daily_factors
    from factorlab.sources.tables import SCHEMAS
    prices = spark.createDataFrame([], SCHEMAS["prices"])
    flows = spark.createDataFrame([], SCHEMAS["flows"])
    out = market_daily_factors(prices, flows)
    assert out.count() == 0
    assert out.columns == ["Dates", "Symbol", "size", "trading", "invest_sentiment", "high_to_price",
                           "low_to_price", "vol_ratio"]


def test_composite_mean_skips_missing(spark):
    members = sorted({m for ms in COMPOSITES.values() for m in ms})
    df = spark.createDataFrame([(0, 1.0, None), (1, None, None), (2, 1.0, 3.0)], "i int, h double, l double")
    df = df.withColumnsRenamed({"h": "52H/p_Mom", "l": "52L/p_Mom"})
    with pytest.raises(ValueError):
        composite_columns(df.columns)
    df = df.withColumns({m: F.lit(None).cast("double") for m in members if m not in df.columns})
    cols = composite_columns(df.columns)
    assert set(cols) == set(COMPOSITES)
    assert values(df.select("i", cols["priceReversal"].alias("v"), cols["value"].alias("w")), "v") == [1.0, None, 2.0]


def test_rows_with_only_nan_are_not_empty(spark):
    rows = spark.createDataFrame([(1, None, None), (2, float("nan"), None), (3, None, 1.0)], "i int, a double, b double")
    assert [r["i"] for r in drop_all_null(rows, ["a", "b"]).orderBy("i").collect()] == [2, 3]


def test_portfolios_without_a_common_session_have_a_correlation_row(spark):
    day = [dt.date(2020, 1, d) for d in range(1, 8)]
    rows = [("a", day[i], x) for i, x in enumerate([0.1, 0.2, 0.3])] + [("b", day[i], -x) for i, x in enumerate([0.1, 0.2, 0.3])]
    returns = spark.createDataFrame(rows + [("c", day[6], 0.5)], "portfolio string, Dates date, ret double")
    names = returns.select(F.col("portfolio").alias("port_a")).distinct()
    pairs = names.crossJoin(names.select(F.col("port_a").alias("port_b")))
    got = {(r["port_a"], r["port_b"]): (r["corr"], r["n_obs"]) for r in pairwise_correlation(returns, pairs).collect()}
    assert len(got) == 9
    assert got["a", "b"] == (pytest.approx(-1.0), 3) and got["a", "c"] == (None, 0) and got["c", "c"] == (None, 1)


def test_negative_leverage_gets_the_top_score(spark):
    day, other = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    rows = [(day, "a", 1.0), (day, "b", 3.0), (day, "c", -1.0), (day, "d", None), (other, "a", 2.0), (other, "b", -2.0)]
    got = {(r["Dates"], r["Symbol"]): r["lev_z"] for r in leverage_scores(
        spark.createDataFrame(rows, "Dates date, Symbol string, Leverage double")).collect()}
    assert got[day, "a"] == pytest.approx(0.0) and got[day, "b"] == pytest.approx(1.0) and got[day, "c"] == 3.0
    assert got[day, "d"] is None and got[other, "b"] == 3.0


SNAPSHOT = dict(
    MktCap=200.0, close=110.0, AdjPrc=110.0, p_180=100.0, AdjPrc_High_60D=132.0, ListedShares=1000.0, NetVol_Inst_20D=30.0,
    book=[400000.0], assets=[900000.0], sales=[120000.0], net_income=[20.0], cash_flow=[100000.0], op_income=[18000.0],
    debt_ratio=[100000.0], dividend=2000.0, bps_fwd=220000.0, ttm_sales=500000.0, ttm_np=60000.0, ttm_op=80000.0,
    ebitda=100000.0, debt=100000.0, np_12m=0.9, op_12m=1.0, op_12m_60=0.8)


def snapshot_factors(spark, columns, **changed):
    row = SNAPSHOT | changed
    schema = ", ".join(f"{k} {'array<double>' if isinstance(SNAPSHOT[k], list) else 'double'}" for k in row)
    df = spark.createDataFrame([tuple(row.values())], schema)
    return df.select(*[c.alias(name) for name, c in columns.items()]).first().asDict()


def test_fundamental_factors_by_hand(spark):
    every = {"BP": 2.0, "AssetP": 4.5, "SalesP": 2.5, "ROE": 0.15, "EBITDAY": 0.5, "EY_12M": 0.45, "EPSG": 0.5, "OPG": 0.25,
             "DY": 0.01, "InstituitionalBuy": 0.03, "Leverage": 4.0, "OPM": 0.16, "OP_M1M": 0.25, "PriceMomentum": 0.1,
             "ReverseMomentum": 0.2}
    assert snapshot_factors(spark, fundamental_factor_columns(F.lit(True))) == pytest.approx(every)
    # Outside manufacturing only these are defined.
    other = {k: v for k, v in snapshot_factors(spark, fundamental_factor_columns(F.lit(False))).items() if v is not None}
    assert other == pytest.approx({k: every[k] for k in ("BP", "EY_12M", "InstituitionalBuy", "OP_M1M", "PriceMomentum")})
    odd = snapshot_factors(spark, fundamental_factor_columns(F.lit(True)), MktCap=0.0, book=[-5.0], p_180=None, AdjPrc=0.0,
                           ttm_np=-60000.0, op_12m=-1.0, ttm_sales=0.0, ListedShares=None)
    assert {k: v for k, v in odd.items() if v is not None} == pytest.approx({"EPSG": 2.5, "PriceMomentum": 0.0})


def test_proxy_fundamentals_by_hand(spark):
    found = snapshot_factors(spark, proxy_fundamental_columns())
    assert found == pytest.approx({"BP": 2.0, "AssetP": 2.0, "SalesP": 0.6, "ROE": 0.00005, "EBITDAY": 0.5, "EY_12M": 10.0,
                                   "Leverage": 4.0, "DY": 0.01, "OPM": 0.15})
    assert snapshot_factors(spark, proxy_fundamental_columns(), net_income=[21.0])["EY_12M"] is None


def test_exact_quantiles_of_few_many_and_equal_values(spark):
    rng = np.random.default_rng(3)
    groups = {"many": rng.normal(size=4000), "half": np.where(rng.random(3000) < 0.5, 7.0, rng.normal(7, 1, 3000)),
              "one": np.array([5.0]), "two": np.array([1.0, 2.0]), "equal": np.full(500, -3.0)}
    df = spark.createDataFrame([(g, float(x)) for g, xs in groups.items() for x in xs] + [("one", None), ("none", None)],
                               "g string, x double").repartition(7)
    qs = [0.0, 0.01, 0.25, 0.5, 0.9995, 1.0]
    for accuracy in (50, 10_000):  # the first makes ranges that really leave values out
        found = {r["g"]: list(r)[1:] for r in cs.exact_quantiles(df, ["g"], "x", qs, accuracy).collect()}
        assert found.keys() == groups.keys()
        for name, xs in groups.items():
            assert found[name] == pytest.approx(np.quantile(xs, qs).tolist(), abs=1e-12), (name, accuracy)


def test_count_at_or_below_with_a_value_that_fills_half_the_table(spark):
    xs = [1.0] * 600 + [float(i) / 10 for i in range(-300, 300)]
    probes = [-100.0, -30.0, 0.99, 1.0, 1.05, 29.9, 100.0]
    df = spark.createDataFrame([("a", x) for x in xs] + [("a", None)], "g string, x double")
    asked = spark.createDataFrame([("a", p) for p in probes], "g string, p double")
    found = {r["p"]: r["n_le"] for r in cs.count_at_or_below(df, asked, ["g"], "x", "p").collect()}
    assert found == {p: sum(x <= p for x in xs) for p in probes}


def test_count_at_or_below_with_repeated_and_missing_rows(spark):
    nan = float("nan")
    rows = [("a", 1.0), ("a", 1.0), ("a", 3.0), ("a", nan), ("a", None), ("b", 2.0), (None, 0.0)]
    asked = [("x", "a", 1.0), ("x", "a", 1.0), (None, "a", 0.5), ("y", "a", nan), ("y", "a", None), ("z", "b", 2.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(3)
    found = cs.count_at_or_below(df, spark.createDataFrame(asked, "s string, g string, p double"), ["g"], "x", "p")
    assert found.columns == ["s", "g", "p", "n_le"]
    assert sorted(str(tuple(r)) for r in found.collect()) == sorted(
        str((*p, n)) for p, n in zip(asked, [2, 2, 0, 4, 0, 1]))


def test_count_at_or_below_exchanges_the_values_once(spark, capsys):
    df = spark.range(10).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("x"))
    asked = spark.createDataFrame([(0, 4.0), (1, 4.0)], "g long, p double")
    found = cs.count_at_or_below(df, asked, ["g"], "x", "p")
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Range (") == 1
    assert plan.count("Exchange") == 2  # values with probes, then the counts of the parts
    assert {r["g"]: r["n_le"] for r in found.collect()} == {0: 3, 1: 2}


def test_scores_from_moments_are_those_from_windows(spark):
    inf = float("inf")
    groups = {"a": [1.0, 2.0, 4.5, None], "equal": [1 / 49] * 49, "one": [3.0], "none": [None, None], "far": [inf, inf, 1.0],
              "endless": [inf, inf], None: [1.0, 2.0]}
    rows = [(day, g, x) for day in (dt.date(2020, 1, 1), None) for g, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "Dates date, factor string, value double").repartition(7)
    window = df.select("Dates", "factor", "value", cs.zscore_sample_clipped().alias("z"))
    found = cs.with_moments(df).select("Dates", "factor", "value", cs.zscore_sample_clipped(moments=("mean", "std")).alias("z"))
    assert found.where("factor = 'equal' AND z IS NOT NULL").count() == 0
    rounded = [sorted(str((*r[:3], r.z if r.z is None else round(r.z, 12))) for r in x.collect()) for x in (found, window)]
    assert len(rounded[0]) == len(rows) and rounded[0] == rounded[1]


def test_weighted_score_does_not_exchange_the_factor_rows(spark, scratch_dir, capsys):
    day, loaded = dt.date(2020, 1, 1), dt.datetime(2020, 6, 1)
    prices = [(day, s, 100.0, 50.0 * k, 10.0, loaded) for k, s in enumerate("ABC", 1)]
    spark.createDataFrame(prices, "Dates date, Symbol string, AdjPrc double, high_52w double, low_52w double, "
                          "loaded_at timestamp").write.parquet(f"{scratch_dir}/prices.parquet")
    spark.createDataFrame([], "Dates date, Symbol string").write.parquet(f"{scratch_dir}/flows.parquet")
    found = weighted_score(spark, scratch_dir)
    found.explain()
    assert "Window" not in capsys.readouterr().out  # it would need all factor rows of a date in one task
    assert {r.Symbol: (r.ASCORE, r.SCORE) for r in found.collect()} == {"A": (-2.0, -1.0), "B": (0.0, 0.0), "C": (2.0, 1.0)}
