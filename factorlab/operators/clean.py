"""De-duplication, recoding and cleaning of delivered panels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.functions.expr import finite_or_null, parse_plain_number

# Trading status text as delivered -> code (0 trading, 1 halted).
TRADE_STATUS_CODES = {"정상": 0, "거래정지": 1}

# Consensus BPS-growth status tokens -> conventional codes:
# turned to loss, stayed in loss -> -999; turned to profit -> 999.
GROWTH_TOKENS = {"적전": -999.0, "적지": -999.0, "흑전": 999.0}

# Statement value token for capital wiped out.
STATEMENT_TOKENS = {"완전잠식": 99999.0}


def latest_version(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Written as a grouped ``max_by`` so duplicates collapse map-side before the
    shuffle; rows tied on ``keys + order_col`` must be identical copies.
    """
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*others), F.col(order_col)).alias("__r"))
            .select(*keys, "__r.*"))


def drop_repeats(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Remove exact repeated rows; ``keys`` when rows equal on them are copies."""
    return df.dropDuplicates(list(keys)) if keys else df.distinct()


def latest_prices(prices: DataFrame, columns: Sequence[str] | None = None,
                  finite: bool = False) -> DataFrame:
    """Prices de-duplicated by greatest ``loaded_at`` per (Dates, Symbol).

    ``columns`` prunes the measures carried (the scan then reads only those);
    ``finite`` turns NaN and infinities into null.
    """
    if columns is not None:
        keep = ["Dates", "Symbol", *[c for c in columns if c not in ("Dates", "Symbol", "loaded_at")], "loaded_at"]
        prices = prices.select(*keep)
    out = latest_version(prices, ["Dates", "Symbol"], "loaded_at")
    if finite:
        out = out.select(*[
            finite_or_null(c).alias(c) if t == "double" else F.col(c)
            for c, t in out.dtypes])
    return out


def trade_stop_code(col: str = "TradeStop"):
    out = F.lit(None).cast("int")
    for text, code in TRADE_STATUS_CODES.items():
        out = F.when(F.col(col) == F.lit(text), F.lit(code)).otherwise(out)
    return out


def recode_growth(col: str = "BPSG_E3"):
    """Consensus growth text to number; status tokens to their codes."""
    return parse_plain_number(F.col(col), GROWTH_TOKENS)


def statement_value(col: str = "value"):
    """Statement cell text to number; capital wiped out to 99999."""
    return parse_plain_number(F.col(col), STATEMENT_TOKENS)


def drop_all_null(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where every column of ``subset`` is null (keeps repeats)."""
    return df.where(reduce(lambda a, b: a | b, (F.col(c).isNotNull() for c in subset)))


def daily_labels(listings: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Listings collapsed to one row per (Dates, Symbol).

    Repeated rows of a date are taken together: a non-null value wins, and among
    differing non-null values the smallest by code point.
    """
    return listings.groupBy("Dates", "Symbol").agg(*[F.min(c).alias(c) for c in cols])
