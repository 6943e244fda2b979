"""What the operators on vectors share: which vectors count, and tables that mix lengths."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite parts, and not all of them zero."""
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def for_each_length(rows: DataFrame, vector: str, work: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """``work(rows, length)`` for the vectors of each length on their own, put together.

    So a vector that is too long or too short changes nothing for the others. Without any
    rows it is called once, for length 1.
    """
    lengths = sorted(r[0] for r in rows.select(F.size(vector)).distinct().collect())
    if len(lengths) < 2:
        return work(rows, lengths[0] if lengths else 1)
    return reduce(DataFrame.unionByName, [work(rows.where(F.size(vector) == n), n) for n in lengths])
