"""Factor formulas as column expressions over aligned panels.

Every ratio is null on a zero or null denominator; guards null a value outside
its inclusive range (the row is kept).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.functions.expr import guard, row_mean, safe_div
from factorlab.operators.accounting import quarter
from factorlab.operators.clean import drop_repeats, latest_prices

DAILY_FACTORS = ["size", "trading", "invest_sentiment", "high_to_price", "low_to_price", "vol_ratio"]


def market_daily_factors(prices: DataFrame, flows: DataFrame) -> DataFrame:
    """Size, volume trend, trust sentiment, 52-week range and volatility ratio
    per price key (latest version, non-finite values as null), flows left-joined."""
    px = latest_prices(prices, ["MktCap", "trdVol_20avg", "trdVol_60avg", "high_52w", "low_52w",
                                "AdjPrc", "stdev20", "stdev120"], finite=True)
    fl = drop_repeats(flows.select("Dates", "Symbol", "invTrst_20avg", "invTrst_120avg"), ["Dates", "Symbol"])
    j = px.join(fl, ["Dates", "Symbol"], "left")
    return j.select(
        "Dates", "Symbol",
        F.when(F.col("MktCap") > 0, F.log(F.col("MktCap"))).alias("size"),
        safe_div("trdVol_20avg", "trdVol_60avg").alias("trading"),
        safe_div(F.col("invTrst_20avg") - F.col("invTrst_120avg"), F.col("MktCap")).alias("invest_sentiment"),
        safe_div("high_52w", "AdjPrc").alias("high_to_price"),
        safe_div("low_52w", "AdjPrc").alias("low_to_price"),
        safe_div("stdev20", "stdev120").alias("vol_ratio"))


def consensus_factor_columns() -> dict[str, Column]:
    """Per-share consensus value, yield and quality factors (P = AdjPrc, C = close)."""
    return {
        "epsF_p": safe_div("eps_fwd", "AdjPrc"),
        "roeF_proxy": safe_div("eps_fwd", "bps_fwd"),
        "roeT_proxy": safe_div("eps_tr", "bps_tr"),
        "epsFTMom": safe_div(F.col("eps_fwd") - F.col("eps_tr"), F.abs("eps_tr")),
        "earningsFTMom": safe_div(F.col("earning_fwd") - F.col("earning_tr"), F.abs("earning_tr")),
        "bpsF_p": safe_div("bps_fwd", "close"),
        "bpsT_p": safe_div("bps_tr", "close"),
        "spsF_p": safe_div("sps_fwd", "close"),
        "spsT_p": safe_div("sps_tr", "close"),
        "cfpsF_p": safe_div("cf_fwd", "close"),
    }


def proxy_fundamental_columns() -> dict[str, Column]:
    """Single-quarter stand-ins for the fundamental factors, no sector gate."""
    m, c = F.col("MktCap"), F.col("close")
    book_q, sales_q, ni_q = quarter("book"), quarter("sales"), quarter("net_income")
    cf_q, op_q, debt_q = quarter("cash_flow"), quarter("op_income"), quarter("debt_ratio")
    bp = safe_div(safe_div("bps_fwd", c), F.lit(1000.0))
    return {
        "BP": guard(bp, -10, 10, bp != 0),
        "AssetP": guard(safe_div(safe_div(book_q, m), F.lit(1000.0)), -10, 10),
        "SalesP": guard(safe_div(safe_div(sales_q, m), F.lit(1000.0)), -10, 10),
        "ROE": guard(safe_div(ni_q, book_q), -10, 10),
        "EBITDAY": guard(safe_div(safe_div(cf_q, F.lit(1000.0)), m), -10, 10),
        "EY_12M": guard(safe_div(ni_q, m) * 100.0, -10, 10),
        "Leverage": guard(safe_div(book_q, debt_q), -20, 20),
        "DY": safe_div(safe_div("dividend", m), F.lit(1000.0)),
        "OPM": safe_div(op_q, sales_q),
    }


def signed_growth(forward: Column, trailing: Column) -> Column:
    """Operating growth by sign pair: ++ ratio, +- 0.5, -- -0.5, else null."""
    return (F.when((forward > 0) & (trailing > 0), safe_div(forward - trailing, trailing))
            .when((forward > 0) & (trailing < 0), F.lit(0.5))
            .when((forward < 0) & (trailing < 0), F.lit(-0.5)))


def fundamental_factor_columns(mfg: Column) -> dict[str, Column]:
    """Fifteen fundamental factors from TTM accounting (ttm_*, np_12m, op_12m,
    debt, ebitda), consensus blends, prices and flows of the same snapshot."""
    cap = F.col("MktCap")
    book, asset = quarter("book"), quarter("assets")
    np_, op = F.col("ttm_np"), F.col("ttm_op")
    f = F.col("np_12m") * 1e5
    eps_growth = F.when(((f > 0) & (np_ > 0)) | ((f > 0) & (np_ < 0)) | ((f < 0) & (np_ < 0)),
                        safe_div(f - np_, F.abs(np_)))
    px, px180, hi60 = F.col("AdjPrc"), F.col("p_180"), F.col("AdjPrc_High_60D")
    # prices are zero-filled: a missing past price gives 0, a missing current price -1
    mom = F.when(px180.isNull() | (px180 == 0), F.lit(0.0)).otherwise(
        safe_div(F.coalesce(px, F.lit(0.0)), px180) - 1)
    return {
        "BP": guard(safe_div(safe_div(book, cap), F.lit(1000.0)), -10, 10, book != 0),
        "AssetP": guard(safe_div(safe_div(asset, cap), F.lit(1000.0)), -10, 10, mfg & (asset != 0)),
        "SalesP": guard(safe_div(safe_div("ttm_sales", cap), F.lit(1000.0)), -10, 10, mfg & (F.col("ttm_sales") != 0)),
        "ROE": guard(safe_div(np_, book), -10, 10, mfg & (np_ != 0) & (book > 0)),
        "EBITDAY": guard(safe_div(safe_div("ebitda", F.lit(1000.0)), cap), -10, 10, mfg),
        "EY_12M": guard(safe_div("np_12m", cap) * 100.0, -10, 10, F.col("np_12m") != 0),
        "EPSG": guard(eps_growth, -10, 10, mfg),
        "OPG": guard(signed_growth(F.col("op_12m"), op / 1e5), -10, 10, mfg),
        "DY": F.when(mfg, safe_div(safe_div("dividend", cap), F.lit(1000.0))),
        "InstituitionalBuy": safe_div("NetVol_Inst_20D", "ListedShares"),
        "Leverage": guard(safe_div(book, "debt"), -20, 20, mfg & (book > 0)),
        "OPM": F.when(mfg, safe_div(op, "ttm_sales")),
        "OP_M1M": guard(safe_div(F.nullif("op_12m", F.lit(0.0)), "op_12m_60") - 1, -1, 1),
        "PriceMomentum": mom,
        "ReverseMomentum": F.when(mfg, safe_div(hi60, px) - 1),
    }


FUNDAMENTAL_FACTORS = ["BP", "AssetP", "SalesP", "ROE", "EBITDAY", "EY_12M", "EPSG", "OPG", "DY",
                       "InstituitionalBuy", "Leverage", "OPM", "OP_M1M", "PriceMomentum", "ReverseMomentum"]

# Composite factor -> member factors (row means that skip missing values).
COMPOSITES = {
    "adjMomentum": ["dEpsOp", "rAdjdEpsOp"],
    "earningYield": ["epsF_p", "earningsOtmv"],
    "growth": ["epsFTMom", "earningsFTMom", "earningsYOY", "salesYOY", "cashFlowYOY"],
    "momentum": ["roeFTMom", "epsFMom", "salseFMom", "roeFchg_proxy", "slsAdjEarningsYOY",
                 "sprsEarningsOearningsAvgPstdev"],
    "priceReversal": ["52H/p_Mom", "52L/p_Mom"],
    "priceStdev": ["stStevOLtStdev", "Vol_20D", "Vol_120D"],
    "quality": ["roeF_proxy", "roeT_proxy", "roeQ"],
    "stability": ["dtoequity", "deltaDtoEquityYoY"],
    "value": ["salesOtmv", "cashFlowOtmv", "equityOtmv", "bpsF_p", "bpsT_p", "spsF_p", "spsT_p", "cfpsF_p"],
}


def composite_columns(available: list[str]) -> dict[str, Column]:
    """Composites over their member columns, all of which must be in the frame."""
    missing = {m for members in COMPOSITES.values() for m in members} - set(available)
    if missing:
        raise ValueError(f"composites lack the factors {sorted(missing)}")
    return {name: row_mean([F.col(f"`{m}`") for m in members]) for name, members in COMPOSITES.items()}


SQRT_252 = math.sqrt(252.0)
