"""Top-k selection and ranking within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: Sequence[str], value: str, k: int, descending: bool = True,
          tie: str = "Symbol", position: str = "position") -> DataFrame:
    """The ``k`` rows with the highest (or lowest) non-null ``value`` per group,
    ties to the smaller ``tie``; ``position`` 1 is the extreme.

    Catalyst plans ``row_number() <= k`` as a window group limit, so each task
    keeps at most ``k`` rows per group before the final window.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*by).orderBy(order, F.col(tie).asc())
    return (df.where(F.col(value).isNotNull())
            .withColumn(position, F.row_number().over(w))
            .where(F.col(position) <= k)
            .withColumn(position, F.col(position).cast("int")))


def average_rank(value: str, by: Sequence[str], ascending: bool = True) -> Column:
    """Rank from 1 with ties sharing the mean of their positions; null stays null.

    ``rank() + (ties - 1) / 2`` over the non-null rows of the group.
    """
    order = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order)
    ties = F.count(F.lit(1)).over(Window.partitionBy(*by, value))
    return F.when(F.col(value).isNotNull(), F.rank().over(w) + (ties - 1) / 2.0)


def competition_rank(value: str, by: Sequence[str], descending: bool = True) -> Column:
    """1 plus the number of strictly better non-null values; null stays null."""
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order)
    return F.when(F.col(value).isNotNull(), F.rank().over(w).cast("int"))
