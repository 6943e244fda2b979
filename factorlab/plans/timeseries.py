"""Per-symbol time-series jobs: returns, labels, rolling features and trends."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions.expr import safe_div
from factorlab.functions.stats import t_two_sided_p
from factorlab.operators.calendar import calendar_table
from factorlab.operators.factors import market_daily_factors
from factorlab.operators.market import price_panel
from factorlab.operators.timeseries import at_offset, filled_price_grid, rolling_stats
from factorlab.sources.tables import Tables


def period_return_table(tb: Tables, cal: DataFrame | None = None) -> DataFrame:
    cal = cal if cal is not None else calendar_table(tb.prices)
    panel = price_panel(tb.prices, ["AdjPrc"], cal)
    grid = filled_price_grid(panel)
    return grid.join(F.broadcast(cal.select("t", "Dates")), "t").select(
        "Dates", "Symbol", "t", "ret_1", "ret_20", "ret_60", "ret_252")


def period_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns over 1, 20, 60 and 252 sessions per symbol, gaps carried forward."""
    return period_return_table(Tables(spark, data_dir)).drop("t")


PERIOD_RETURN_SQL = """
WITH px AS (SELECT Dates, Symbol, AdjPrc FROM prices
            QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1),
cal AS (SELECT Dates, row_number() OVER (ORDER BY Dates) AS t FROM (SELECT DISTINCT Dates FROM prices)),
span AS (SELECT Symbol, min(Dates) AS lo, max(Dates) AS hi FROM px GROUP BY Symbol),
grid AS (SELECT s.Symbol, c.Dates, c.t FROM span s JOIN cal c ON c.Dates BETWEEN s.lo AND s.hi),
g AS (SELECT grid.Symbol, grid.Dates, grid.t,
        last_value(px.AdjPrc IGNORE NULLS) OVER (PARTITION BY grid.Symbol ORDER BY grid.t
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
      FROM grid LEFT JOIN px ON px.Symbol = grid.Symbol AND px.Dates = grid.Dates)
SELECT a.Dates, a.Symbol,
  CASE WHEN a.p <> 0 AND b1.p <> 0 THEN a.p / b1.p - 1 END AS ret_1,
  CASE WHEN a.p <> 0 AND b20.p <> 0 THEN a.p / b20.p - 1 END AS ret_20,
  CASE WHEN a.p <> 0 AND b60.p <> 0 THEN a.p / b60.p - 1 END AS ret_60,
  CASE WHEN a.p <> 0 AND b252.p <> 0 THEN a.p / b252.p - 1 END AS ret_252
FROM g a
LEFT JOIN g b1 ON b1.Symbol = a.Symbol AND b1.t = a.t - 1
LEFT JOIN g b20 ON b20.Symbol = a.Symbol AND b20.t = a.t - 20
LEFT JOIN g b60 ON b60.Symbol = a.Symbol AND b60.t = a.t - 60
LEFT JOIN g b252 ON b252.Symbol = a.Symbol AND b252.t = a.t - 252
"""


def forward_label_table(tb: Tables, cal: DataFrame | None = None) -> DataFrame:
    cal = cal if cal is not None else calendar_table(tb.prices)
    me = price_panel(tb.prices, ["AdjPrc"], cal).where("is_month_end")
    w = Window.partitionBy("Symbol").orderBy("Dates")
    lab = me.select("Dates", "Symbol", (safe_div(F.lead("AdjPrc").over(w), F.col("AdjPrc")) - 1).alias("target_return_1m"))
    return lab.where(F.col("target_return_1m").isNotNull())


def forward_return_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-month forward return per symbol at month ends (next month-end row)."""
    return forward_label_table(Tables(spark, data_dir))


FORWARD_RETURN_LABEL_SQL = """
WITH px AS (SELECT Dates, Symbol, AdjPrc FROM prices
            QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1),
me AS (SELECT max(Dates) AS Dates FROM (SELECT DISTINCT Dates FROM prices) GROUP BY date_trunc('month', Dates)),
r AS (SELECT Dates, Symbol,
        lead(AdjPrc) OVER (PARTITION BY Symbol ORDER BY Dates) / NULLIF(AdjPrc, 0) - 1 AS target_return_1m
      FROM px JOIN me USING (Dates))
SELECT * FROM r WHERE target_return_1m IS NOT NULL
"""

ROLLING_COLUMNS = ["trading", "trading_mom5", "trading_mom20", "trading_vol5", "trading_vol20",
                   "trading_mom5_vol5", "trading_mom5_vol20", "trading_mom20_vol5", "trading_mom20_vol20"]


def rolling_features_table(tb: Tables) -> DataFrame:
    f = market_daily_factors(tb.prices, tb.flows).select("Dates", "Symbol", "trading")
    w = Window.partitionBy("Symbol").orderBy("Dates")
    m5, v5 = rolling_stats("trading", 5, w)
    m20, v20 = rolling_stats("trading", 20, w)
    f = f.select("*", m5.alias("trading_mom5"), m20.alias("trading_mom20"),
                 v5.alias("trading_vol5"), v20.alias("trading_vol20"))
    cols = {}
    for base in ["trading_mom5", "trading_mom20"]:
        _, a = rolling_stats(base, 5, w)
        _, b = rolling_stats(base, 20, w)
        cols[f"{base}_vol5"], cols[f"{base}_vol20"] = a, b
    f = f.select("*", *[c.alias(n) for n, c in cols.items()])
    return f.select("Dates", "Symbol", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ROLLING_COLUMNS])


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5- and 20-row means and standard deviations of the volume trend,
    nested, with nulls set to zero."""
    return rolling_features_table(Tables(spark, data_dir))


def trend_lines(t: np.ndarray, price: np.ndarray, ends: np.ndarray, sessions: int) -> pd.DataFrame:
    """For each of ``ends`` the least-squares line through the prices of the ``sessions`` up to it, if there are three.

    ``t`` numbers the sessions of the prices, rising. Slices of the series are used as they are.
    """
    first, last = np.searchsorted(t, ends - sessions, "right"), np.searchsorted(t, ends, "right")
    found = []
    for end, a, b in zip(ends, first, last):
        if b - a >= 3:
            # Without means, and counted from the first point, whole prices are summed without rounding.
            n, x, y = b - a, t[a:b] - t[a], price[a:b] - price[a]
            found.append((end, n, n * (x @ x) - x.sum() ** 2, n * (y @ y) - y.sum() ** 2, n * (x @ y) - x.sum() * y.sum()))
    end, n, xx, yy, xy = np.array(found).reshape(-1, 5).T
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.clip(np.where(yy > 0, xy / np.sqrt(xx * yy), np.nan), -1, 1)
        p = t_two_sided_p(r * np.sqrt((n - 2) / (1 - r * r)), n - 2)
    return pd.DataFrame({"t": end.astype(int), "window": sessions, "slope": xy / xx, "r": r, "p": p})


def trend_regression_table(tb: Tables, windows: Sequence[int] = (252, 60, 20)) -> DataFrame:
    cal = calendar_table(tb.prices)
    panel = price_panel(tb.prices, ["AdjPrc"], cal).where(F.col("AdjPrc").isNotNull()).select("Symbol", "t", "AdjPrc")
    month_ends = cal.where("is_month_end").select("Dates", "t")
    ends = np.array(sorted(r["t"] for r in month_ends.collect()), int)  # one number a month

    def lines(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("t")
        t, price = own["t"].to_numpy(float), own["AdjPrc"].to_numpy(float)
        return pd.concat([trend_lines(t, price, ends, n) for n in windows]).assign(Symbol=own["Symbol"].iloc[0])

    found = panel.groupBy("Symbol").applyInPandas(lines, "t int, window int, slope double, r double, p double, Symbol string")
    return found.join(F.broadcast(month_ends), "t").select(
        "Dates", "Symbol", "window", *[F.bround(c, 3).alias(c) for c in ("slope", "r", "p")])


def trend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares price trend over the last 252, 60 and 20 sessions at month
    ends: slope, correlation and two-sided p-value, rounded to 3 places."""
    return trend_regression_table(Tables(spark, data_dir))


def trend_features_table(tb: Tables, length: int = 60, skip: int = 20) -> DataFrame:
    cal = calendar_table(tb.prices)
    panel = price_panel(tb.prices, ["AdjPrc"], cal)
    p = F.col("AdjPrc")
    g = panel.select("Symbol", "t", F.coalesce(safe_div(p, at_offset("AdjPrc", 1)), F.lit(1.0)).alias("g"),
                     "is_month_end", "Dates", (safe_div(p, at_offset("AdjPrc", skip)) - 1).alias("growth_20"))
    anchors = g.where("is_month_end").select("Symbol", F.col("t").alias("t_m"), F.col("Dates").alias("d"), "growth_20")
    anchors = anchors.where(F.col("t_m") - skip - length + 1 >= 1)
    idx = anchors.select("*", F.explode(F.sequence(F.lit(1), F.lit(length))).alias("i"))
    idx = idx.withColumn("t", F.col("t_m") - skip - length + F.col("i"))
    j = idx.join(g.select("Symbol", "t", "g"), ["Symbol", "t"], "left").withColumn("g", F.coalesce("g", F.lit(1.0)))
    w = Window.partitionBy("Symbol", "d").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("c", F.product("g").over(w))
    x = F.col("i").cast("double")
    agg = j.groupBy("Symbol", "d").agg(
        F.first("growth_20").alias("growth_20"), F.regr_sxx("c", x).alias("sxx"),
        F.regr_syy("c", x).alias("syy"), F.regr_sxy("c", x).alias("sxy"))
    r2 = F.when(F.col("syy") == 0, F.lit(1.0)).otherwise(
        safe_div(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")))
    return agg.select(F.col("d").alias("Dates"), "Symbol", safe_div("sxy", "sxx").alias("slope"),
                      r2.alias("r2"), "growth_20")


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope and fit of compounded return over 60 sessions ending 20 sessions ago,
    beside the last 20-session growth."""
    return trend_features_table(Tables(spark, data_dir))


def slope_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols inside or outside 1.5 standard deviations of the date's mean slope."""
    tf = trend_features_table(Tables(spark, data_dir))
    wd = Window.partitionBy("Dates")
    mu, sd = F.avg("slope").over(wd), F.stddev_samp("slope").over(wd)
    inside = F.when(F.col("slope").isNotNull() & sd.isNotNull(), F.abs(F.col("slope") - mu) <= 1.5 * sd)
    return tf.select("Dates", "Symbol", "slope", inside.alias("inside"))
