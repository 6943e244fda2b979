"""Holdings, held weights and weight construction.

Per-(portfolio, date) windows hold one portfolio's names on one date, which is
bounded by the size of the investable universe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlab.operators.asof import latest_date_on_or_before


def average_holdings(holdings: DataFrame) -> DataFrame:
    """(portfolio, dates, code, weight) with repeated lines averaged."""
    return holdings.groupBy("portfolio", "dates", "code").agg(F.avg("weights").alias("weight"))


def normalize_holdings(holdings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Averaged holdings dated at the latest session strictly before the trade date.

    Output: portfolio, as_of, code, weight, weight_sum.
    """
    h = average_holdings(holdings)
    anchors = sessions.select(F.col("Dates").alias("anchor"))
    dmap = latest_date_on_or_before(h.select("dates").distinct(), anchors, "as_of",
                                    date_col="dates", strict=True)
    out = h.join(F.broadcast(dmap.where(F.col("as_of").isNotNull())), "dates")
    return out.select("portfolio", "as_of", "code", "weight",
                      F.sum("weight").over(Window.partitionBy("portfolio", "as_of")).alias("weight_sum"))


def rebalance_intervals(dates: DataFrame, by: str, date_col: str) -> DataFrame:
    """(by, rebalance_date, next_rebalance) from a portfolio's distinct dates."""
    d = dates.select(by, F.col(date_col).alias("rebalance_date")).distinct()
    w = Window.partitionBy(by).orderBy("rebalance_date")
    return d.withColumn("next_rebalance", F.lead("rebalance_date").over(w))


def held_sessions(intervals: DataFrame, cal: DataFrame) -> DataFrame:
    """Sessions of each rebalance interval: ``[rebalance_date, next_rebalance)``,
    open-ended for the last one. The calendar side is broadcast (one row per
    session)."""
    c = F.broadcast(cal.select("Dates", "t"))
    cond = (c["Dates"] >= intervals["rebalance_date"]) & (
        intervals["next_rebalance"].isNull() | (c["Dates"] < intervals["next_rebalance"]))
    return intervals.join(c, cond).drop("next_rebalance")


def daily_held_weights(holdings_avg: DataFrame, cal: DataFrame) -> DataFrame:
    """Each session from a portfolio's first holdings date takes the whole latest
    holdings file on or before it. Output: portfolio, Dates, t, code, weight,
    rebalance_date."""
    iv = rebalance_intervals(holdings_avg, "portfolio", "dates")
    sess = held_sessions(iv, cal)
    h = holdings_avg.select("portfolio", F.col("dates").alias("rebalance_date"), "code", "weight")
    return sess.join(h, ["portfolio", "rebalance_date"])


def portfolio_daily_returns(held: DataFrame, stock_ret: DataFrame, cal: DataFrame,
                            ret_col: str = "ret_1") -> DataFrame:
    """ret(t) = sum of weights held on the previous session times the symbol's
    return on t; missing returns count 0. One row per (portfolio, Dates) for every
    session after the portfolio's first holdings session."""
    nxt = held.select("portfolio", "code", "weight", (F.col("t") + 1).alias("t"))
    r = stock_ret.select(F.col("Symbol").alias("code"), "t", F.col(ret_col).alias("r"))
    joined = nxt.join(r, ["code", "t"], "left")
    agg = joined.groupBy("portfolio", "t").agg(
        F.sum(F.col("weight") * F.coalesce("r", F.lit(0.0))).alias("ret"))
    return agg.join(F.broadcast(cal.select("t", "Dates")), "t").select("portfolio", "Dates", "t", "ret")


def turnover(holdings_avg: DataFrame) -> DataFrame:
    """Sum of absolute weight changes between consecutive rebalances of each
    portfolio, exits included; the first rebalance has 0."""
    dates = holdings_avg.select("portfolio", "dates").distinct()
    w = Window.partitionBy("portfolio").orderBy("dates")
    dates = dates.withColumn("prev", F.lag("dates").over(w))
    cur = holdings_avg.join(dates, ["portfolio", "dates"]).select(
        "portfolio", "dates", "prev", "code", F.col("weight").alias("w_now"))
    before = holdings_avg.join(
        dates.where(F.col("prev").isNotNull()).select("portfolio", F.col("prev").alias("dates"),
                                                      F.col("dates").alias("next")),
        ["portfolio", "dates"]).select("portfolio", F.col("next").alias("dates"), "code",
                                       F.col("weight").alias("w_prev"))
    pairs = cur.select("portfolio", "dates", "code", "w_now").join(
        before, ["portfolio", "dates", "code"], "full")
    diffs = pairs.groupBy("portfolio", "dates").agg(
        F.sum(F.abs(F.coalesce("w_now", F.lit(0.0)) - F.coalesce("w_prev", F.lit(0.0)))).alias("turnover"))
    return dates.join(diffs, ["portfolio", "dates"], "left").select(
        "portfolio", "dates",
        F.when(F.col("prev").isNull(), F.lit(0.0)).otherwise(F.coalesce("turnover", F.lit(0.0))).alias("turnover"))
