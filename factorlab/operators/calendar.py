"""Trading calendar operators.

The calendar is the set of distinct session dates of the price table. It holds
one row per trading day (about 250 a year), so its size is bounded by the
length of history, not by the number of symbols: windows over it run in one
small task and it is always safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(prices: DataFrame, date_col: str = "Dates") -> DataFrame:
    """Distinct session dates (any delivered row counts)."""
    return prices.select(F.col(date_col).alias("Dates")).distinct()


def trading_calendar(prices: DataFrame, date_col: str = "Dates") -> DataFrame:
    """Sessions with a dense 1-based ordinal ``t``."""
    s = sessions(prices, date_col)
    return s.select("Dates", F.row_number().over(Window.orderBy("Dates")).cast("int").alias("t"))


def week_end_of(col) -> "F.Column":
    """Saturday closing the Sunday-to-Saturday week of a date."""
    return F.next_day(F.date_sub(col, 1), "Sat")


def calendar_table(prices: DataFrame, date_col: str = "Dates") -> DataFrame:
    """Sessions with ordinals and period markers.

    Columns: Dates, t, month (first calendar day), is_month_end, week_end
    (closing Saturday), is_week_end, w (ordinal of the week among weeks with a
    session), rho (fiscal blend ratio).
    """
    cal = trading_calendar(prices, date_col)
    cal = cal.select("Dates", "t", F.trunc("Dates", "month").alias("month"),
                     week_end_of(F.col("Dates")).alias("week_end"))
    by_month = Window.partitionBy("month")
    by_week = Window.partitionBy("week_end")
    cal = cal.select(
        "*",
        (F.col("Dates") == F.max("Dates").over(by_month)).alias("is_month_end"),
        (F.col("Dates") == F.max("Dates").over(by_week)).alias("is_week_end"),
        F.dense_rank().over(Window.orderBy("week_end")).cast("int").alias("w"),
    )
    m = F.month("Dates")
    rho = F.when(F.col("is_month_end"), F.pmod(m + 1, F.lit(13)) / 12.0).otherwise(m / 12.0)
    return cal.withColumn("rho", rho.cast("double"))


def month_end_dates(prices: DataFrame) -> DataFrame:
    """One row per calendar month with a session: month, last session, count."""
    s = sessions(prices)
    return (s.groupBy(F.trunc("Dates", "month").alias("month"))
            .agg(F.max("Dates").alias("Dates"), F.count("*").cast("int").alias("n_sessions")))


def week_end_dates(prices: DataFrame) -> DataFrame:
    """Last session of each Sunday-to-Saturday week; empty weeks vanish."""
    s = sessions(prices)
    return s.groupBy(week_end_of(F.col("Dates")).alias("week_end")).agg(F.max("Dates").alias("Dates"))


def previous_weekday(col) -> "F.Column":
    """Latest Monday-to-Friday date strictly before a date (holidays ignored)."""
    dow = F.dayofweek(col)  # 1 = Sunday ... 7 = Saturday
    back = F.when(dow == 2, 3).when(dow == 1, 2).otherwise(1)
    return F.date_sub(col, back)


def fiscal_blend_ratio(prices: DataFrame) -> DataFrame:
    """Weight of next fiscal year's estimate in a 12-month forward blend."""
    return calendar_table(prices).select("Dates", "rho")


def snap_to_trading_day(prices: DataFrame, horizon: int = 20) -> DataFrame:
    """Every calendar day from the first to the last session, with the first
    session in ``[d, d+horizon]`` and the last in ``(d-horizon, d]``."""
    s = sessions(prices)
    bounds = s.agg(F.min("Dates").alias("lo"), F.max("Dates").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    grid = days.join(s.withColumnRenamed("Dates", "day").withColumn("sess", F.col("day")),
                     "day", "left")
    w = Window.orderBy("day")
    return grid.select(
        "day",
        F.first("sess", ignorenulls=True).over(w.rowsBetween(0, horizon)).alias("session_after"),
        F.last("sess", ignorenulls=True).over(w.rowsBetween(-(horizon - 1), 0)).alias("session_before"),
    )


def trading_day_offset(prices: DataFrame, offsets: Sequence[int] = (-250, -60, -20, -1, 1, 20)) -> DataFrame:
    """The session ``dd`` positions away from each session (null off calendar)."""
    cal = trading_calendar(prices)
    shifted = cal.select(F.col("t").alias("t2"), F.col("Dates").alias("shifted"))
    grid = cal.select("Dates", "t", F.explode(F.array(*[F.lit(int(o)) for o in offsets])).alias("dd"))
    return (grid.join(F.broadcast(shifted), F.col("t") + F.col("dd") == F.col("t2"), "left")
            .select("Dates", F.col("dd").cast("int").alias("dd"), "shifted"))
