"""Per-symbol time-series windows.

Windows are partitioned by symbol and ordered by the session ordinal ``t``, so
a partition holds one symbol's history: its size is bounded by the calendar
length however many symbols the market has. Lags count calendar positions
(``rangeBetween`` on ``t``), never a symbol's own rows, unless stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.functions.expr import safe_div


def by_symbol(order: str = "t") -> Window:
    """Window over one symbol's rows in calendar order."""
    return Window.partitionBy("Symbol").orderBy(order)


def at_offset(col: str, n: int, key: str = "Symbol", order: str = "t") -> Column:
    """Value of ``col`` exactly ``n`` calendar positions earlier (null if absent)."""
    w = Window.partitionBy(key).orderBy(order).rangeBetween(-n, -n)
    return F.first(F.col(col)).over(w)


def ratio_return(now: Column, past: Column) -> Column:
    """``now / past - 1``; null when either is null or zero."""
    return F.when((now != 0) & (past != 0), safe_div(now, past) - 1.0)


def filled_price_grid(panel: DataFrame, price: str = "AdjPrc",
                      horizons: Sequence[int] = (1, 20, 60, 252), extend_to: int | None = None) -> DataFrame:
    """Each symbol on every session from its first to its last row, with the
    last non-null price carried forward and returns over ``horizons`` sessions.

    One shuffle by symbol: the carried price and the next row's ordinal come
    from one window, the grid from ``explode(sequence)``, and the lags from a
    second window on the same partitioning. ``extend_to`` carries the last
    price on to that session ordinal instead of stopping at the last row.
    """
    ws = by_symbol()
    upto = ws.rowsBetween(Window.unboundedPreceding, 0)
    rows = panel.select(
        "Symbol", "t",
        F.last(price, ignorenulls=True).over(upto).alias("p"),
        F.lead("t").over(ws).alias("t_next"))
    last = F.lit(extend_to) if extend_to is not None else F.col("t")
    grid = rows.select(
        "Symbol", F.explode(F.sequence("t", F.coalesce(F.col("t_next") - 1, last))).alias("t"), "p")
    return grid.select(
        "Symbol", "t", "p",
        *[ratio_return(F.col("p"), F.lag("p", n).over(ws)).alias(f"ret_{n}") for n in horizons])


def running_product(col: Column, w: Window) -> Column:
    """Running product of ``col`` over ``w`` up to the current row."""
    return F.product(col).over(w.rowsBetween(Window.unboundedPreceding, 0))


def rolling_stats(col: str, n: int, w: Window) -> tuple[Column, Column]:
    """Trailing ``n``-row mean and sample std including the current row; null
    unless all ``n`` rows are present and non-null."""
    frame = w.rowsBetween(-(n - 1), 0)
    full = F.count(F.col(col)).over(frame) == n
    return (F.when(full, F.avg(col).over(frame)),
            F.when(full, F.stddev_samp(col).over(frame)))
