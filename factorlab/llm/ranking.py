"""Running totals over groups of any size.

A plain window puts a whole group into one task. Here every group is cut into
ordered buckets: the totals of the buckets in front of a row are a small table,
and only the rows of one bucket are ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: list[str], bucket: str, order: list[Column], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come before this one.

    Rows are ordered by the column ``bucket`` and within it by ``order``. ``value``
    is a whole number, so the result does not depend on the order of summation.
    """
    keys = [*group, bucket]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("__total"))
    before = Window.partitionBy(*(group or [F.lit(0)])).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"__at_{k}") for k in keys],
                            F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(k).eqNullSafe(F.col(f"__at_{k}")) for k in keys]
    joined = df.join(offsets, same)
    total = F.col("__offset") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return joined.withColumn(name, total.cast("long")).drop("__offset", *[f"__at_{k}" for k in keys])
