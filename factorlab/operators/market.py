"""Price panel on the trading calendar, and benchmark snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlab.operators.calendar import calendar_table
from factorlab.operators.clean import latest_prices

CAL_COLS = ["Dates", "t", "month", "is_month_end", "week_end", "is_week_end", "w", "rho"]


def price_panel(prices: DataFrame, columns: Sequence[str], cal: DataFrame | None = None,
                finite: bool = False) -> DataFrame:
    """Latest price version per (Dates, Symbol) with calendar ordinals attached.

    The calendar side is one row per session and is broadcast.
    """
    cal = cal if cal is not None else calendar_table(prices)
    px = latest_prices(prices, columns, finite=finite).drop("loaded_at")
    return px.join(F.broadcast(cal), "Dates")


def index_snapshots(index_members: DataFrame, index_code: str = "TOP200",
                    next_day: str = "N") -> DataFrame:
    """Constituent rows of one index and publication flag, exact repeats removed,
    with ``date`` parsed from ``base_date`` (yyyyMMdd)."""
    rows = index_members.where((F.col("index_code") == F.lit(index_code))
                               & (F.col("next_day") == F.lit(next_day)))
    rows = rows.dropDuplicates(["Symbol", "base_date", "index_code", "next_day"])
    return rows.withColumn("date", F.try_to_date(F.col("base_date"), "yyyyMMdd"))


def benchmark_weights(index_members: DataFrame, index_code: str = "TOP200",
                      next_day: str = "N", null_as_zero: bool = True) -> DataFrame:
    """(date, Symbol, b) with b the index weight as a fraction."""
    snap = index_snapshots(index_members, index_code, next_day)
    b = F.col("idx_weight") / 100.0
    if null_as_zero:
        b = F.coalesce(b, F.lit(0.0))
    return snap.select("date", "Symbol", b.alias("b"), "idx_weight", "idx_cap")
