"""End-to-end backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.operators.asof import latest_date_on_or_before
from factorlab.operators.calendar import calendar_table
from factorlab.operators.market import price_panel
from factorlab.operators.portfolio import daily_held_weights
from factorlab.operators.selection import top_k
from factorlab.functions.expr import safe_div
from factorlab.operators.timeseries import at_offset, running_product
from factorlab.plans.construction import tilted_weights
from factorlab.plans.optimisation import active_optimum_table, repair_signs
from factorlab.plans.performance import benchmark_daily_returns, nav_table
from factorlab.plans.timeseries import forward_label_table, period_return_table
from factorlab.session import cut_lineage
from factorlab.sources.tables import Tables


def momentum_topk_backtest(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Monthly top-k 12-1 momentum portfolio against the equal-weighted market.

    At each month-end session m, momentum = P(m)/P(m-252) - P(m)/P(m-20)
    (offsets in sessions); the k highest names are held at 1/count until the
    next month end. Returns the daily portfolio return, the mean return of all
    symbols, their difference and its compounded cumulative value.
    """
    tb = Tables(spark, data_dir)
    cal = calendar_table(tb.prices)
    panel = price_panel(tb.prices, ["AdjPrc"], cal)
    p = F.col("AdjPrc")
    panel = panel.select(
        "Symbol", "Dates", "t", "is_month_end",
        (safe_div(p, at_offset("AdjPrc", 1)) - 1.0).alias("ret"),
        (safe_div(p, at_offset("AdjPrc", 252)) - safe_div(p, at_offset("AdjPrc", 20))).alias("mom"))
    picks = top_k(panel.where("is_month_end").select("Symbol", F.col("Dates").alias("m"), "mom"),
                  ["m"], "mom", k)
    picks = picks.select("Symbol", "m", (1.0 / F.count("*").over(Window.partitionBy("m"))).alias("weight"))
    # each session holds the picks of the latest month end strictly before it;
    # rows start after the first month end that has picks
    month_ends = cal.where("is_month_end").select(F.col("Dates").alias("anchor"))
    held_on = latest_date_on_or_before(cal.select("Dates"), month_ends, "m", strict=True)
    first_pick = picks.agg(F.min("m").alias("first_m"))
    held_on = held_on.join(F.broadcast(first_pick), F.col("Dates") > F.col("first_m")).drop("first_m")
    daily = (panel.join(F.broadcast(held_on), "Dates")
             .join(F.broadcast(picks), ["Symbol", "m"], "left"))
    agg = daily.groupBy("Dates").agg(
        F.coalesce(F.sum(F.col("weight") * F.coalesce("ret", F.lit(0.0))), F.lit(0.0)).alias("port_ret"),
        F.avg("ret").alias("bench_ret"))
    out = agg.withColumn("excess_ret", F.col("port_ret") - F.col("bench_ret"))
    w = Window.orderBy("Dates")
    return out.withColumn("cum_excess", running_product(1 + F.col("excess_ret"), w) - 1)


MOMENTUM_TOPK_BACKTEST_SQL = """
WITH px AS (
  SELECT Dates, Symbol, AdjPrc FROM prices
  QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1),
cal AS (
  SELECT Dates, row_number() OVER (ORDER BY Dates) AS t,
         Dates = max(Dates) OVER (PARTITION BY date_trunc('month', Dates)) AS is_me
  FROM (SELECT DISTINCT Dates FROM prices)),
p AS (SELECT px.Symbol, cal.Dates, cal.t, cal.is_me, px.AdjPrc FROM px JOIN cal USING (Dates)),
r AS (
  SELECT a.Symbol, a.Dates, a.is_me,
         a.AdjPrc / NULLIF(b.AdjPrc, 0) - 1 AS ret,
         a.AdjPrc / NULLIF(c.AdjPrc, 0) - a.AdjPrc / NULLIF(d.AdjPrc, 0) AS mom
  FROM p a
  LEFT JOIN p b ON b.Symbol = a.Symbol AND b.t = a.t - 1
  LEFT JOIN p c ON c.Symbol = a.Symbol AND c.t = a.t - 252
  LEFT JOIN p d ON d.Symbol = a.Symbol AND d.t = a.t - 20),
picks AS (
  SELECT Symbol, Dates AS m FROM r WHERE is_me AND mom IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Dates ORDER BY mom DESC, Symbol) <= $k),
wts AS (SELECT Symbol, m, 1.0 / count(*) OVER (PARTITION BY m) AS weight FROM picks),
sess AS (
  SELECT c.Dates, (SELECT max(c2.Dates) FROM cal c2 WHERE c2.is_me AND c2.Dates < c.Dates) AS m
  FROM cal c
  WHERE c.Dates > (SELECT min(m) FROM picks)),
port AS (
  SELECT s.Dates, coalesce(sum(w.weight * coalesce(r.ret, 0)), 0) AS port_ret
  FROM sess s LEFT JOIN wts w ON w.m = s.m
  LEFT JOIN r ON r.Symbol = w.Symbol AND r.Dates = s.Dates
  GROUP BY s.Dates),
bench AS (SELECT Dates, avg(ret) AS bench_ret FROM r GROUP BY Dates)
SELECT port.Dates, port_ret, bench_ret, port_ret - bench_ret AS excess_ret,
       product(1 + port_ret - bench_ret) OVER (ORDER BY port.Dates) - 1 AS cum_excess
FROM port JOIN bench USING (Dates)
""".replace("$k", "20")


def score_to_portfolio_backtest(spark: SparkSession, data_dir: str, model: str = "gbm_m") -> DataFrame:
    """Daily result of a portfolio that is optimised on model scores at each month end.

    Weights are optimised against active risk, repaired where they contradict the scores and
    then drift with prices. ``ret`` is compared with the benchmark's ``bench_ret``;
    ``from_over`` and ``from_under`` are what the over- and underweights of the last rebalance
    add to the day's excess return. The optimised weights are saved below the checkpoint folder.
    """
    tb = Tables(spark, data_dir)
    cal = calendar_table(tb.prices)
    chosen = active_optimum_table(tb, model).select(
        F.lit(model).alias("portfolio"), F.col("Dates").alias("as_of"), F.col("Symbol").alias("code"), "score", "b",
        F.col("weight").alias("w"))
    held = cut_lineage(repair_signs(chosen)).withColumnRenamed("as_of", "dates")
    day = Window.partitionBy("portfolio").orderBy("Dates")
    nav = nav_table(tb, held.select("portfolio", "dates", "code", "weight"), 1.0).select(
        "portfolio", "Dates", "nav", (safe_div("nav", F.lag("nav").over(day)) - 1).alias("ret"))
    rets = period_return_table(tb, cal).select("Symbol", "t", "ret_1")
    active = held.select("portfolio", "dates", "code", (F.col("weight") - F.col("b")).alias("weight"))
    parts = daily_held_weights(active, cal).select(
        F.col("code").alias("Symbol"), (F.col("t") + 1).alias("t"), "weight").join(rets, ["Symbol", "t"])
    added = F.coalesce(F.col("weight") * F.col("ret_1"), F.lit(0.0))
    parts = parts.groupBy("t").agg(F.sum(F.when(F.col("weight") > 0, added).otherwise(0.0)).alias("from_over"),
                                   F.sum(F.when(F.col("weight") < 0, added).otherwise(0.0)).alias("from_under"))
    bench = benchmark_daily_returns(tb, cal, rets).select("t", F.col("bench_cap").alias("bench_ret"))
    out = nav.join(F.broadcast(cal.select("Dates", "t")), "Dates").join(bench, "t", "left").join(parts, "t", "left")
    excess = F.col("ret") - F.col("bench_ret")
    return out.select("portfolio", "Dates", "nav", "ret", "bench_ret", excess.alias("excess_ret"),
                      (running_product(1 + F.coalesce(excess, F.lit(0.0)), day) - 1).alias("cum_excess"),
                      "from_over", "from_under")


def parameter_sweep(spark: SparkSession, data_dir: str, model: str = "gbm_m",
                    strengths: tuple[float, ...] = (0.0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0)) -> DataFrame:
    """Growth of the benchmark tilted toward model scores, for each strength of the tilt, and which is best.

    All trials run in one plan. A month's return is that of the weights scaled to a sum of
    one; months whose weights sum to nothing or less are left out. Equal growth: the weakest tilt.
    """
    tb = Tables(spark, data_dir)
    trials = F.explode(F.array(*map(F.lit, strengths))).alias("strength")
    tilted = tilted_weights(tb, model, trials)
    months = tilted.join(forward_label_table(tb), ["Dates", "Symbol"]).groupBy("strength", "Dates").agg(
        F.sum("weight").alias("net"), F.sum(F.col("weight") * F.col("target_return_1m")).alias("gain"))
    growth = months.where("net > 0").groupBy("strength").agg(
        F.count("*").alias("n_months"), F.avg("net").alias("net_weight"), F.product(1 + F.col("gain") / F.col("net")).alias("growth"))
    place = F.row_number().over(Window.orderBy(F.desc("growth"), "strength"))  # one row for each trial
    return growth.select("*", (place == 1).alias("best"))
