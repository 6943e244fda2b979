"""Portfolio return, cost, value and risk jobs over holdings files.

Every portfolio is processed in the same plan; windows are partitioned by
portfolio (one strategy's daily series, bounded by the calendar length).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions.expr import safe_div
from factorlab.operators.asof import latest_date_on_or_before
from factorlab.operators.calendar import calendar_table
from factorlab.operators.covariance import running_covariances
from factorlab.operators.market import index_snapshots, price_panel
from factorlab.operators.portfolio import (average_holdings, daily_held_weights, portfolio_daily_returns,
                                           turnover as turnover_op)
from factorlab.operators.timeseries import at_offset, filled_price_grid, running_product
from factorlab.plans.timeseries import period_return_table
from factorlab.sources.tables import Tables


def portfolio_returns_table(tb: Tables, cal: DataFrame | None = None) -> DataFrame:
    cal = cal if cal is not None else calendar_table(tb.prices)
    held = daily_held_weights(average_holdings(tb.holdings), cal.select("Dates", "t"))
    rets = period_return_table(tb, cal).select("Symbol", "t", "ret_1")
    return portfolio_daily_returns(held, rets, cal)


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gross return of each portfolio from the previous session's weights."""
    return portfolio_returns_table(Tables(spark, data_dir)).select("portfolio", "Dates", "ret")


_RET1_CTE = """
px AS (SELECT Dates, Symbol, AdjPrc FROM prices
       QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1),
cal AS (SELECT Dates, row_number() OVER (ORDER BY Dates) AS t FROM (SELECT DISTINCT Dates FROM prices)),
span AS (SELECT Symbol, min(Dates) AS lo, max(Dates) AS hi FROM px GROUP BY Symbol),
grid AS (SELECT s.Symbol, c.Dates, c.t FROM span s JOIN cal c ON c.Dates BETWEEN s.lo AND s.hi),
g AS (SELECT grid.Symbol, grid.Dates, grid.t,
        last_value(px.AdjPrc IGNORE NULLS) OVER (PARTITION BY grid.Symbol ORDER BY grid.t
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
      FROM grid LEFT JOIN px ON px.Symbol = grid.Symbol AND px.Dates = grid.Dates),
r1 AS (SELECT a.Symbol, a.Dates, a.t, CASE WHEN a.p <> 0 AND b.p <> 0 THEN a.p / b.p - 1 END AS ret_1
       FROM g a LEFT JOIN g b ON b.Symbol = a.Symbol AND b.t = a.t - 1),
h AS (SELECT portfolio, dates, code, avg(weights) AS weight FROM holdings GROUP BY ALL),
hd AS (SELECT DISTINCT portfolio, dates FROM h),
m AS (SELECT p.portfolio, cal.Dates, cal.t,
        (SELECT max(dates) FROM hd WHERE hd.portfolio = p.portfolio AND hd.dates <= cal.Dates) AS rb
      FROM (SELECT DISTINCT portfolio FROM hd) p, cal),
held AS (SELECT m.portfolio, m.Dates, m.t, h.code, h.weight
         FROM m JOIN h ON h.portfolio = m.portfolio AND h.dates = m.rb),
pr AS (SELECT held.portfolio, c2.Dates, sum(held.weight * coalesce(r1.ret_1, 0)) AS ret
       FROM held JOIN cal c2 ON c2.t = held.t + 1
       LEFT JOIN r1 ON r1.Symbol = held.code AND r1.t = held.t + 1
       GROUP BY held.portfolio, c2.Dates)
"""

PORTFOLIO_RETURNS_SQL = "WITH " + _RET1_CTE + "SELECT portfolio, Dates, ret FROM pr"


def turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover of each portfolio at each rebalance, counting exits."""
    return turnover_op(average_holdings(Tables(spark, data_dir).holdings))


TURNOVER_SQL = """
WITH h AS (SELECT portfolio, dates, code, avg(weights) AS weight FROM holdings GROUP BY ALL),
d AS (SELECT DISTINCT portfolio, dates FROM h),
dd AS (SELECT portfolio, dates, lag(dates) OVER (PARTITION BY portfolio ORDER BY dates) AS prev FROM d),
pairs AS (
  SELECT dd.portfolio, dd.dates, coalesce(a.code, b.code) AS code, coalesce(a.weight, 0) AS wn, coalesce(b.weight, 0) AS wp
  FROM dd JOIN h a ON a.portfolio = dd.portfolio AND a.dates = dd.dates
  FULL JOIN (SELECT h.*, dd2.dates AS nxt FROM h JOIN dd dd2 ON dd2.portfolio = h.portfolio AND dd2.prev = h.dates) b
    ON b.portfolio = a.portfolio AND b.nxt = a.dates AND b.code = a.code)
SELECT dd.portfolio, dd.dates,
  CASE WHEN dd.prev IS NULL THEN 0.0 ELSE coalesce(s.t, 0.0) END AS turnover
FROM dd LEFT JOIN (
  SELECT portfolio, dates, sum(abs(wn - wp)) AS t FROM (
    SELECT coalesce(a.portfolio, b.portfolio) AS portfolio, coalesce(a.dates, b.nxt) AS dates,
           coalesce(a.weight, 0) AS wn, coalesce(b.weight, 0) AS wp
    FROM h a FULL JOIN (SELECT h.*, dd2.dates AS nxt FROM h JOIN dd dd2
                        ON dd2.portfolio = h.portfolio AND dd2.prev = h.dates) b
      ON b.portfolio = a.portfolio AND b.nxt = a.dates AND b.code = a.code) x
  GROUP BY portfolio, dates) s USING (portfolio, dates)
"""


def net_returns_table(tb: Tables, cost: float = 0.002) -> DataFrame:
    cal = calendar_table(tb.prices)
    pr = portfolio_returns_table(tb, cal)
    to = turnover_op(average_holdings(tb.holdings))
    # The first session after a rebalance follows the last one on or before it; before all sessions it is the first.
    last = latest_date_on_or_before(to.select("dates").distinct(), cal.select(F.col("Dates").alias("anchor")), "last",
                                    date_col="dates")
    after = cal.select(F.col("Dates").alias("session"), F.lead("Dates").over(Window.orderBy("Dates")).alias("next"))
    after = after.unionByName(cal.select(F.lit(None).cast("date").alias("session"), F.min("Dates").alias("next")))
    nxt = last.join(F.broadcast(after), F.col("last").eqNullSafe(F.col("session"))).select("dates", "next")
    costs = to.join(F.broadcast(nxt), "dates").groupBy("portfolio", F.col("next").alias("Dates")).agg(
        F.sum("turnover").alias("turnover"))
    j = pr.join(costs, ["portfolio", "Dates"], "left")
    net = F.col("ret") - F.lit(cost) * F.coalesce("turnover", F.lit(0.0))
    w = Window.partitionBy("portfolio").orderBy("Dates")
    return j.select("portfolio", "Dates", F.col("ret").alias("gross"), net.alias("net"),
                    (running_product(1 + F.col("ret"), w) - 1).alias("cum_gross"),
                    (running_product(1 + net, w) - 1).alias("cum_net"))


def net_returns(spark: SparkSession, data_dir: str, cost: float = 0.002) -> DataFrame:
    """Gross and cost-adjusted daily returns with their cumulative values."""
    return net_returns_table(Tables(spark, data_dir), cost)


def drifted_nav(spark: SparkSession, data_dir: str, start_value: float = 1e9) -> DataFrame:
    """Net asset value holding fixed share quantities between rebalances.

    In closed form: within a rebalance interval k, NAV(t) = NAV(h_k) * G_k(t) with
    G_k(t) = sum_i w_i * P_i(t) / P_i(h_k); NAV(h_k) chains the interval growths
    with a running product, so no day-by-day loop is needed.
    """
    tb = Tables(spark, data_dir)
    return nav_table(tb, average_holdings(tb.holdings), start_value)


def nav_table(tb: Tables, holdings: DataFrame, start_value: float = 1e9) -> DataFrame:
    """Daily value of ``holdings`` (portfolio, dates, code, weight) with fixed quantities between rebalances."""
    cal = calendar_table(tb.prices)
    last_t = cal.agg(F.max("t").alias("m"))
    panel = price_panel(tb.prices, ["AdjPrc"], cal)
    max_t = last_t.collect()[0]["m"]
    grid = filled_price_grid(panel, horizons=(), extend_to=max_t).select(F.col("Symbol").alias("code"), "t", "p")
    h = holdings.withColumnRenamed("dates", "rebal")
    iv = h.select("portfolio", "rebal").distinct()
    w = Window.partitionBy("portfolio").orderBy("rebal")
    iv = iv.select("portfolio", "rebal", F.lead("rebal").over(w).alias("nxt"),
                   F.row_number().over(w).alias("k"))
    c = F.broadcast(cal.select("Dates", "t"))
    # sessions (h_k, h_{k+1}] for each interval, plus h_0 itself
    sess = iv.join(c, (c["Dates"] > iv["rebal"]) & (iv["nxt"].isNull() | (c["Dates"] <= iv["nxt"])))
    start = iv.join(c, c["Dates"] == iv["rebal"]).select("portfolio", "k", F.col("t").alias("t0"))
    base = h.join(iv.select("portfolio", "rebal", "k"), ["portfolio", "rebal"]).join(start, ["portfolio", "k"])
    base = base.join(grid.select("code", F.col("t").alias("t0"), F.col("p").alias("p0")), ["code", "t0"]) \
        .where(F.col("p0").isNotNull() & (F.col("p0") != 0))
    rows = sess.select("portfolio", "k", "Dates", "t").join(base.select("portfolio", "k", "code", "weight", "p0"),
                                                             ["portfolio", "k"])
    rows = rows.join(grid, ["code", "t"], "left")
    growth = rows.groupBy("portfolio", "k", "Dates", "t").agg(
        F.sum(F.col("weight") * F.coalesce(F.col("p") / F.col("p0"), F.lit(0.0))).alias("g"))
    # growth of each whole interval = value at its last session
    we = Window.partitionBy("portfolio", "k").orderBy(F.col("t").desc())
    ends = growth.withColumn("rn", F.row_number().over(we)).where("rn = 1").select("portfolio", "k", F.col("g").alias("g_end"))
    wk = Window.partitionBy("portfolio").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    chain = iv.select("portfolio", "k").join(ends, ["portfolio", "k"], "left") \
        .withColumn("base", F.coalesce(F.product(F.coalesce("g_end", F.lit(0.0))).over(wk), F.lit(1.0)))
    navs = growth.join(chain.select("portfolio", "k", "base"), ["portfolio", "k"]) \
        .select("portfolio", "Dates", (F.lit(start_value) * F.col("base") * F.col("g")).alias("nav"))
    first = iv.where("k = 1").select("portfolio", F.col("rebal").alias("Dates"), F.lit(start_value).alias("nav"))
    first = first.join(c.select("Dates"), "Dates", "left_semi")
    return navs.unionByName(first)


def excess_returns_table(tb: Tables) -> DataFrame:
    cal = calendar_table(tb.prices)
    pr = portfolio_returns_table(tb, cal)
    rets = period_return_table(tb, cal).select("Symbol", "t", "ret_1")
    bench = benchmark_daily_returns(tb, cal, rets)
    j = pr.join(bench, "t", "left")
    ex_cap = F.col("ret") - F.col("bench_cap")
    w = Window.partitionBy("portfolio").orderBy("Dates")
    return j.select("portfolio", "Dates", "ret", "bench_cap", "bench_eq", ex_cap.alias("excess_cap"),
                    (F.col("ret") - F.col("bench_eq")).alias("excess_eq"),
                    (running_product(1 + ex_cap, w) - 1).alias("cum_excess_cap"))


def benchmark_daily_returns(tb: Tables, cal: DataFrame, rets: DataFrame, index_code: str = "TOP200") -> DataFrame:
    """Cap-weighted (index weight) and equal-weighted returns of the previous
    session's constituents, per session ordinal t."""
    snap = index_snapshots(tb.index_members, index_code).select(
        F.col("date").alias("Dates"), "Symbol", F.coalesce(F.col("idx_weight") / 100.0, F.lit(0.0)).alias("b"))
    snap = snap.join(F.broadcast(cal.select("Dates", "t")), "Dates").select("Symbol", "b", (F.col("t") + 1).alias("t"))
    j = snap.join(rets, ["Symbol", "t"], "left")
    return j.groupBy("t").agg(
        F.sum(F.col("b") * F.coalesce("ret_1", F.lit(0.0))).alias("bench_cap"),
        F.avg("ret_1").alias("bench_eq"))


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily portfolio returns in excess of cap- and equal-weighted benchmark returns."""
    return excess_returns_table(Tables(spark, data_dir)).drop("ret")


EXCESS_RETURNS_SQL = "WITH " + _RET1_CTE + """,
mem AS (SELECT DISTINCT CAST(strptime(base_date, '%Y%m%d') AS DATE) AS Dates, Symbol,
               coalesce(idx_weight / 100.0, 0) AS b
        FROM index_members WHERE index_code = 'TOP200' AND next_day = 'N'),
bench AS (SELECT c2.Dates, sum(mem.b * coalesce(r1.ret_1, 0)) AS bench_cap, avg(r1.ret_1) AS bench_eq
          FROM mem JOIN cal c1 ON c1.Dates = mem.Dates JOIN cal c2 ON c2.t = c1.t + 1
          LEFT JOIN r1 ON r1.Symbol = mem.Symbol AND r1.t = c2.t
          GROUP BY c2.Dates)
SELECT pr.portfolio, pr.Dates, bench.bench_cap, bench.bench_eq, pr.ret - bench.bench_cap AS excess_cap,
  pr.ret - bench.bench_eq AS excess_eq,
  product(1 + pr.ret - bench.bench_cap) OVER (PARTITION BY pr.portfolio ORDER BY pr.Dates) - 1 AS cum_excess_cap
FROM pr LEFT JOIN bench USING (Dates)
"""


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded monthly returns per portfolio, skipping its first month."""
    pr = portfolio_returns_table(Tables(spark, data_dir))
    m = pr.groupBy("portfolio", F.trunc("Dates", "month").alias("month")).agg(
        (F.product(1 + F.col("ret")) - 1).alias("month_ret"), F.count("*").cast("int").alias("n_sessions"))
    m = m.withColumn("first", F.min("month").over(Window.partitionBy("portfolio")))
    return m.where(F.col("month") > F.col("first")).select("portfolio", "month", "month_ret", "n_sessions")


MONTHLY_RETURNS_SQL = "WITH " + _RET1_CTE + """,
mm AS (SELECT portfolio, CAST(date_trunc('month', Dates) AS DATE) AS month, product(1 + ret) - 1 AS month_ret,
              CAST(count(*) AS INT) AS n_sessions FROM pr GROUP BY ALL)
SELECT * FROM mm QUALIFY month > min(month) OVER (PARTITION BY portfolio)
"""


def drawdown_table(pr: DataFrame) -> DataFrame:
    w = Window.partitionBy("portfolio").orderBy("Dates")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    cum = pr.withColumn("cum", running_product(1 + F.col("ret"), w))
    dd = cum.withColumn("drawdown", F.col("cum") / F.max("cum").over(upto) - 1)
    return dd.select("portfolio", "Dates", "ret", "cum", "drawdown",
                     F.min("drawdown").over(upto).alias("max_drawdown"))


def cumulative_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running compounded value and drawdown of each portfolio."""
    return drawdown_table(portfolio_returns_table(Tables(spark, data_dir))).drop("ret")


CUMULATIVE_DRAWDOWN_SQL = "WITH " + _RET1_CTE + """,
c AS (SELECT portfolio, Dates, product(1 + ret) OVER (PARTITION BY portfolio ORDER BY Dates) AS cum FROM pr),
d AS (SELECT *, cum / max(cum) OVER (PARTITION BY portfolio ORDER BY Dates) - 1 AS drawdown FROM c)
SELECT portfolio, Dates, cum, drawdown, min(drawdown) OVER (PARTITION BY portfolio ORDER BY Dates) AS max_drawdown FROM d
"""


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per portfolio: return, risk, drawdown, hit rate, turnover and
    benchmark-relative figures (252 sessions a year, 12 rebalances a year)."""
    tb = Tables(spark, data_dir)
    ex = excess_returns_table(tb)
    dd = drawdown_table(ex.select("portfolio", "Dates", "ret"))
    j = ex.join(dd.select("portfolio", "Dates", "drawdown"), ["portfolio", "Dates"])
    s = j.groupBy("portfolio").agg(
        (F.product(1 + F.col("ret")) - 1).alias("total_return"), F.count("*").alias("n"),
        F.stddev_samp("ret").alias("sd"), F.min("drawdown").alias("max_drawdown"),
        F.avg((F.col("ret") > 0).cast("double")).alias("hit_rate"),
        F.stddev_samp("excess_cap").alias("sd_x"), F.avg("excess_cap").alias("mu_x"))
    to = turnover_op(average_holdings(tb.holdings))
    wt = Window.partitionBy("portfolio").orderBy("dates")
    to = to.withColumn("k", F.row_number().over(wt)).where("k > 1").groupBy("portfolio").agg(
        (F.avg("turnover") * 12).alias("ann_turnover"))
    s = s.join(to, "portfolio", "left")
    sq = math.sqrt(252.0)
    ann_ret = F.pow(1 + F.col("total_return"), safe_div(F.lit(252.0), F.col("n"))) - 1
    ann_vol = F.col("sd") * sq
    te = F.col("sd_x") * sq
    return s.select("portfolio", "total_return", ann_ret.alias("ann_return"), ann_vol.alias("ann_vol"),
                    safe_div(ann_ret, ann_vol).alias("sharpe"), "max_drawdown", "hit_rate", "ann_turnover",
                    te.alias("tracking_error"), safe_div(F.col("mu_x") * 252.0, te).alias("info_ratio"))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily returns for every ordered pair of portfolios.

    Portfolios are a small set of strategies, so the self-join on date emits
    (number of strategies)^2 rows per session.
    """
    every = portfolio_returns_table(Tables(spark, data_dir))
    names = every.select(F.col("portfolio").alias("port_a")).distinct()
    names = names.crossJoin(names.select(F.col("port_a").alias("port_b")))
    return pairwise_correlation(every, names)


def pairwise_correlation(every: DataFrame, names: DataFrame) -> DataFrame:
    """Correlation for each pair in ``names``; a pair without a common session has ``n_obs`` 0."""
    pr = every.where(F.col("ret").isNotNull())
    a = pr.select(F.col("portfolio").alias("port_a"), "Dates", F.col("ret").alias("x"))
    b = pr.select(F.col("portfolio").alias("port_b"), "Dates", F.col("ret").alias("y"))
    g = a.join(b, "Dates").groupBy("port_a", "port_b").agg(
        F.count("*").alias("n_obs"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"))
    corr = F.when((F.col("n_obs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                  F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    found = g.select("port_a", "port_b", corr.alias("corr"), "n_obs")
    return names.join(found, ["port_a", "port_b"], "left").select(
        "port_a", "port_b", "corr", F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"))


def return_covariance(spark: SparkSession, data_dir: str, horizon: int = 20) -> DataFrame:
    """Pairwise sample covariance of overlapping 20-session returns among flagship
    members, over all history up to each month end.

    The result has a row for each pair of members and month end; only symbols that are
    members at some month end, one row of returns each, are exchanged to make it.
    """
    tb = Tables(spark, data_dir)
    cal = calendar_table(tb.prices)
    past = at_offset("AdjPrc", horizon)
    returns = price_panel(tb.prices, ["AdjPrc"], cal).select(
        "Symbol", "Dates", (safe_div(F.col("AdjPrc"), past) - 1).alias("r")).where(F.col("r").isNotNull())
    history = returns.groupBy("Symbol").agg(F.collect_list(F.struct("Dates", "r")).alias("h"))
    month_ends = cal.where("is_month_end").select(F.col("Dates").alias("date"))
    members = index_snapshots(tb.index_members).join(F.broadcast(month_ends), "date").groupBy("Symbol").agg(
        F.collect_list("date").alias("asked"))
    # Members without a return stay, with no history.
    h = F.coalesce("h", F.array().cast(history.schema["h"].dataType))
    return running_covariances(members.join(history, "Symbol", "left").select(
        "Symbol", h["Dates"].alias("dates"), h["r"].alias("values"), "asked"))
