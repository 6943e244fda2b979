"""Factor jobs: statement snapshots, accounting aggregates and factor families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions.expr import safe_div
from factorlab.operators import factors as fx
from factorlab.operators.accounting import accounting_columns, quarter, statement_snapshots
from factorlab.operators.asof import asof_fill
from factorlab.operators.calendar import calendar_table
from factorlab.operators.clean import latest_prices
from factorlab.operators.market import price_panel
from factorlab.sources.store import reuse_or_compute
from factorlab.sources.tables import Tables


def statement_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement items assembled to one row per (Dates, Symbol) with four-quarter
    arrays per accounting item; saved under the checkpoint folder keyed by its
    input and reused after a restart."""
    tb = Tables(spark, data_dir)
    return reuse_or_compute(spark, "statement_snapshot", {"data_dir": data_dir}, ["statement_items"],
                            lambda: statement_snapshots(tb.statement_items))


def market_daily_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market factors from prices and flows."""
    tb = Tables(spark, data_dir)
    return fx.market_daily_factors(tb.prices, tb.flows)


MARKET_DAILY_FACTORS_SQL = """
WITH p AS (SELECT Dates, Symbol,
             CASE WHEN isfinite(MktCap) THEN MktCap END AS MktCap,
             CASE WHEN isfinite(trdVol_20avg) THEN trdVol_20avg END AS v20,
             CASE WHEN isfinite(trdVol_60avg) THEN trdVol_60avg END AS v60,
             CASE WHEN isfinite(high_52w) THEN high_52w END AS hi,
             CASE WHEN isfinite(low_52w) THEN low_52w END AS lo,
             CASE WHEN isfinite(AdjPrc) THEN AdjPrc END AS px,
             CASE WHEN isfinite(stdev20) THEN stdev20 END AS s20,
             CASE WHEN isfinite(stdev120) THEN stdev120 END AS s120
           FROM prices
           QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1),
f AS (SELECT DISTINCT Dates, Symbol, invTrst_20avg, invTrst_120avg FROM flows)
SELECT p.Dates, p.Symbol,
  CASE WHEN MktCap > 0 THEN ln(MktCap) END AS size,
  v20 / NULLIF(v60, 0) AS trading,
  (invTrst_20avg - invTrst_120avg) / NULLIF(MktCap, 0) AS invest_sentiment,
  hi / NULLIF(px, 0) AS high_to_price,
  lo / NULLIF(px, 0) AS low_to_price,
  s20 / NULLIF(s120, 0) AS vol_ratio
FROM p LEFT JOIN f USING (Dates, Symbol)
"""


def consensus_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-share consensus value, yield and quality factors against price."""
    tb = Tables(spark, data_dir)
    px = latest_prices(tb.prices, ["AdjPrc", "close"]).drop("loaded_at")
    j = tb.consensus.join(px, ["Dates", "Symbol"])
    cols = fx.consensus_factor_columns()
    return j.select("Dates", "Symbol", *[c.alias(n) for n, c in cols.items()])


CONSENSUS_FACTORS_SQL = """
WITH p AS (SELECT Dates, Symbol, AdjPrc, close FROM prices
           QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1)
SELECT c.Dates, c.Symbol,
  eps_fwd / NULLIF(AdjPrc, 0) AS epsF_p,
  eps_fwd / NULLIF(bps_fwd, 0) AS roeF_proxy,
  eps_tr / NULLIF(bps_tr, 0) AS roeT_proxy,
  (eps_fwd - eps_tr) / NULLIF(abs(eps_tr), 0) AS epsFTMom,
  (earning_fwd - earning_tr) / NULLIF(abs(earning_tr), 0) AS earningsFTMom,
  bps_fwd / NULLIF(close, 0) AS bpsF_p, bps_tr / NULLIF(close, 0) AS bpsT_p,
  sps_fwd / NULLIF(close, 0) AS spsF_p, sps_tr / NULLIF(close, 0) AS spsT_p,
  cf_fwd / NULLIF(close, 0) AS cfpsF_p
FROM consensus c JOIN p USING (Dates, Symbol)
"""


def lagged_market_factors(spark: SparkSession, data_dir: str, warmup: int = 156) -> DataFrame:
    """Weekly momentum and consensus-change factors against each member's own
    values 4 and 48 weekly dates earlier."""
    from factorlab.plans.panels import weekly_lagged_snapshots
    tb = Tables(spark, data_dir)
    snaps = weekly_lagged_snapshots(spark, data_dir, warmup)
    cal = calendar_table(tb.prices)
    wk = cal.where("is_week_end").select("Dates", "w")
    cons = tb.consensus.select("Dates", "Symbol", "eps_fwd", "bps_fwd", "sps_fwd", "earning_fwd") \
        .dropDuplicates(["Dates", "Symbol"]).join(F.broadcast(wk), "Dates")
    now = snaps.join(F.broadcast(wk), "Dates").join(cons.drop("Dates"), ["Symbol", "w"], "left")

    def past(n, suffix):
        c = cons.select("Symbol", (F.col("w") + n).alias("w"),
                        *[F.col(x).alias(f"{x}{suffix}") for x in ["eps_fwd", "bps_fwd", "sps_fwd", "earning_fwd"]])
        return c

    j = now.join(past(4, "1"), ["Symbol", "w"], "left")
    roe_f = safe_div("eps_fwd", "bps_fwd")
    roe_f1 = safe_div("eps_fwd1", "bps_fwd1")
    return j.select(
        "Dates", "Symbol",
        (safe_div("px", "px_12m") - safe_div("px", "px_1m")).alias("priceMomentum"),
        safe_div(F.col("eps_fwd") - F.col("eps_fwd1"), F.col("eps_fwd1")).alias("epsFMom"),
        safe_div(F.col("sps_fwd") - F.col("sps_fwd1"), F.col("sps_fwd1")).alias("salseFMom"),
        (roe_f - roe_f1).alias("roeFchg_proxy"),
        safe_div(F.col("eps_fwd") - F.col("earning_fwd1"), F.col("px")).alias("dEpsOp"))


def _snapshot_with_market(tb: Tables, cal: DataFrame | None = None) -> DataFrame:
    """Statement snapshots with prices (latest version) and consensus of the same key."""
    snap = statement_snapshots(tb.statement_items)
    px = latest_prices(tb.prices, ["MktCap", "close", "AdjPrc", "ListedShares", "AdjPrc_High_60D"]).drop("loaded_at")
    cons = tb.consensus.dropDuplicates(["Dates", "Symbol"])
    return snap.join(px, ["Dates", "Symbol"], "left").join(cons, ["Dates", "Symbol"], "left")


def proxy_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-quarter stand-ins for the fundamental factors, per statement snapshot."""
    tb = Tables(spark, data_dir)
    j = _snapshot_with_market(tb)
    return j.select("Dates", "Symbol", *[c.alias(n) for n, c in fx.proxy_fundamental_columns().items()])


def leverage_scores(leverage: DataFrame) -> DataFrame:
    """``Leverage`` standardised per date and limited to three; a negative one gets the top score."""
    value, by_date = F.col("Leverage"), Window.partitionBy("Dates")
    z = safe_div(value - F.avg(value).over(by_date), F.stddev_samp(value).over(by_date))
    limited = F.greatest(F.lit(-3.0), F.least(F.lit(3.0), z))
    return leverage.select("Dates", "Symbol", F.when(value < 0, F.lit(3.0)).when(z.isNotNull(), limited).alias("lev_z"))


def leverage_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leverage of each statement snapshot as a score that punishes high debt alike on every date."""
    return leverage_scores(proxy_fundamentals(spark, data_dir))


def style_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, momentum, quality, dividend, size and volatility at month ends."""
    tb = Tables(spark, data_dir)
    cal = calendar_table(tb.prices)
    px = price_panel(tb.prices, ["AdjPrc", "MktCap", "DPS_Adj", "BETA_1Y", "VOL_1Y"], cal)
    from factorlab.operators.timeseries import at_offset
    p = F.col("AdjPrc")
    px = px.select("*", (safe_div(p, at_offset("AdjPrc", 252)) - safe_div(p, at_offset("AdjPrc", 20))).alias("momentum"))
    px = px.where("is_month_end")
    snap = statement_snapshots(tb.statement_items).select("Dates", "Symbol", "book", "op_income", "assets")
    j = px.join(snap, ["Dates", "Symbol"], "left")
    return j.select(
        "Dates", "Symbol",
        safe_div(quarter("book"), "MktCap").alias("value"), "momentum",
        safe_div(quarter("op_income"), quarter("assets")).alias("quality"),
        safe_div("DPS_Adj", "AdjPrc").alias("dividend"),
        F.col("MktCap").alias("size"),
        fx.row_mean(["BETA_1Y", "VOL_1Y"]).alias("volatility"))


def proxy_style_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, quality, dividend, size and volatility of each statement snapshot, from its latest quarter and the day's prices.

    Values keep their units. Null where an input is missing or not finite, or a denominator is zero.
    """
    tb, keys = Tables(spark, data_dir), ["Dates", "Symbol"]
    prices = latest_prices(tb.prices, ["AdjPrc", "MktCap", "stdev20", "stdev120"], finite=True)
    return statement_snapshots(tb.statement_items).join(prices, keys, "left").select(
        *keys, safe_div(quarter("book"), "MktCap").alias("f_value"), safe_div(quarter("net_income"), quarter("book")).alias("f_quality"),
        safe_div("dividend", "AdjPrc").alias("f_div"), F.col("MktCap").alias("f_size"),
        ((F.col("stdev20") + F.col("stdev120")) / 2).alias("f_vol"))


PROXY_STYLE_FACTORS_SQL = r"""
WITH v AS (SELECT Dates, Symbol, item, updated_at, CASE WHEN value = '완전잠식' THEN 99999.0
       WHEN regexp_full_match(trim(value), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(value) AS DOUBLE) END AS x FROM statement_items),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY Dates, Symbol, item ORDER BY updated_at DESC) = 1),
s AS (SELECT Dates, Symbol, max(x) FILTER (item = 'CIE_TQ_ic') AS book, max(x) FILTER (item = 'NICI_TQ_ic') AS income,
        max(x) FILTER (item = 'Div_fs1') AS dividend FROM l GROUP BY ALL),
p AS (SELECT Dates, Symbol, CASE WHEN isfinite(AdjPrc) THEN AdjPrc END AS price, CASE WHEN isfinite(MktCap) THEN MktCap END AS cap,
        CASE WHEN isfinite(stdev20) THEN stdev20 END AS v20, CASE WHEN isfinite(stdev120) THEN stdev120 END AS v120
      FROM prices QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1)
SELECT Dates, Symbol, book / nullif(cap, 0) AS f_value, income / nullif(book, 0) AS f_quality, dividend / nullif(price, 0) AS f_div,
  cap AS f_size, (v20 + v120) / 2 AS f_vol
FROM s LEFT JOIN p USING (Dates, Symbol)
"""


def earnings_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year growth of the latest quarter's earnings, sales and cash flow."""
    tb = Tables(spark, data_dir)
    snap = statement_snapshots(tb.statement_items).select(
        "Dates", "Symbol", quarter("net_income").alias("e"), quarter("sales").alias("s"),
        quarter("cash_flow").alias("c"))
    target = snap.select("Dates", "Symbol", "e", "s", "c", F.add_months("Dates", -12).alias("ago"))
    past = snap.select("Symbol", F.col("Dates").alias("pd"), F.col("e").alias("e12"),
                       F.col("s").alias("s12"), F.col("c").alias("c12"), F.lit(True).alias("hit"))
    # the year-ago row: latest snapshot on or before Dates minus 12 months
    filled = asof_fill(target, past.withColumn("pd_copy", F.col("pd")), ["Symbol"], "ago",
                       ["pd_copy"], source_on="pd")
    j = filled.join(past.withColumnRenamed("pd", "pd_copy"), ["Symbol", "pd_copy"], "left")

    def yoy(x, x12):
        return safe_div(F.col(x) - F.col(x12), F.abs(x12))

    e, s = yoy("e", "e12"), yoy("s", "s12")
    return j.select("Dates", "Symbol", e.alias("earningsYOY"), s.alias("salesYOY"),
                    yoy("c", "c12").alias("cashFlowYOY"), (e - s).alias("slsAdjEarningsYOY"))


def surprise_column() -> Column:
    """The latest quarter's net income against the mean plus the sample spread of the four quarters known."""
    e = F.filter("net_income", lambda x: x.isNotNull())
    n = F.size(e)
    mean = safe_div(F.aggregate(e, F.lit(0.0), lambda a, x: a + x), n)
    var = safe_div(F.aggregate(e, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)), n - 1)
    latest = quarter("net_income")
    return F.when(latest.isNotNull() & (n >= 2), safe_div(latest - mean, mean + F.sqrt(var)))


def earnings_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest quarter's earnings against the mean plus sample spread of four quarters."""
    statements = statement_snapshots(Tables(spark, data_dir).statement_items)
    return statements.select("Dates", "Symbol", surprise_column().alias("surprise"))


def _mfg(tb: Tables, target: DataFrame) -> DataFrame:
    """Attach ``mfg``: latest non-null industry on or before the date is manufacturing."""
    lst = tb.listings.select("Dates", "Symbol", "KLCAIndustry")
    out = asof_fill(target, lst, ["Symbol"], "Dates", ["KLCAIndustry"])
    return out.withColumn("mfg", F.coalesce(F.col("KLCAIndustry") == F.lit(fx_mfg()), F.lit(False)))


def fx_mfg() -> str:
    from factorlab.operators.accounting import MANUFACTURING
    return MANUFACTURING


def _ttm_frame(tb: Tables) -> DataFrame:
    cal = calendar_table(tb.prices).select("Dates", "rho")
    snap = statement_snapshots(tb.statement_items)
    cons = tb.consensus.select("Dates", "Symbol", "NIP_E3_ic", "NIP_E3_NextYear_ic", "OI_E3_ic",
                               "OI_E3_NextYear_ic").dropDuplicates(["Dates", "Symbol"])
    j = snap.join(cons, ["Dates", "Symbol"], "left").join(F.broadcast(cal), "Dates", "left")
    j = j.withColumn("rho", F.coalesce("rho", F.month("Dates") / 12.0))
    j = _mfg(tb, j)
    cols = accounting_columns(F.col("mfg"))
    return j.select("*", *[c.alias(n) for n, c in cols.items()])


def ttm_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-twelve-month accounting aggregates and forward blends per snapshot."""
    tb = Tables(spark, data_dir)
    t = _ttm_frame(tb)
    return t.select("Dates", "Symbol", "ttm_sales", "ttm_np", "ttm_equity", "ttm_op", "np_12m", "op_12m",
                    "debt", "dep", "net_interest", "ebitda")


def fundamental_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen fundamental factors per statement snapshot."""
    tb = Tables(spark, data_dir)
    return fundamental_factor_table(tb)


def fundamental_factor_table(tb: Tables) -> DataFrame:
    t = _ttm_frame(tb)
    px = latest_prices(tb.prices, ["MktCap", "AdjPrc", "ListedShares", "AdjPrc_High_60D"]).drop("loaded_at")
    fl = tb.flows.select("Dates", "Symbol", "NetVol_Inst_20D").dropDuplicates(["Dates", "Symbol"])
    j = t.join(px, ["Dates", "Symbol"], "left").join(fl, ["Dates", "Symbol"], "left")
    j = _with_offsets(tb, j)
    cols = fx.fundamental_factor_columns(F.col("mfg"))
    return j.select("Dates", "Symbol", *[c.alias(n) for n, c in cols.items()])


def _with_offsets(tb: Tables, j: DataFrame) -> DataFrame:
    """Add p_180 (price 180 calendar days back) and op_12m_60 (the operating-profit
    blend 60 days back), each read on the last session in a 20-day window."""
    from factorlab.operators.calendar import snap_to_trading_day
    spine = snap_to_trading_day(tb.prices, 20).select("day", "session_before")
    d = j.select("Dates").distinct()
    d = d.join(F.broadcast(spine.select(F.col("day").alias("d180"), F.col("session_before").alias("s180"))),
               F.date_add("Dates", -180) == F.col("d180"), "left")
    d = d.join(F.broadcast(spine.select(F.col("day").alias("d60"), F.col("session_before").alias("s60"))),
               F.date_add("Dates", -60) == F.col("d60"), "left").select("Dates", "s180", "s60")
    j = j.join(F.broadcast(d), "Dates", "left")
    px = latest_prices(tb.prices, ["AdjPrc"]).select(F.col("Dates").alias("s180"), "Symbol", F.col("AdjPrc").alias("p_180"))
    cal = calendar_table(tb.prices).select(F.col("Dates").alias("s60"), F.col("rho").alias("rho60"))
    cons = tb.consensus.select(F.col("Dates").alias("s60"), "Symbol", "OI_E3_ic", "OI_E3_NextYear_ic") \
        .dropDuplicates(["s60", "Symbol"]).join(F.broadcast(cal), "s60")
    from factorlab.operators.accounting import forward_blend
    cons = cons.select("s60", "Symbol", forward_blend("OI_E3_ic", "OI_E3_NextYear_ic", "rho60").alias("op_12m_60"))
    return j.join(px, ["s180", "Symbol"], "left").join(cons, ["s60", "Symbol"], "left")
