"""As-of joins.

Two kinds occur and must not be mixed up:

* per-key fill (:func:`asof_fill`): each symbol carries its own last known
  label forward; the window is partitioned by the key, so a partition holds
  one symbol's history.
* whole-snapshot (:func:`snapshot_asof`): a date takes the entire latest
  snapshot (benchmark composition, holdings file) on or before it, so members
  that were dropped do not linger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_fill(target: DataFrame, source: DataFrame, by: Sequence[str], on: str,
              values: Sequence[str], source_on: str | None = None,
              strict: bool = False) -> DataFrame:
    """Attach to each ``target`` row the latest non-null ``values`` of ``source``
    with the same ``by`` keys and date on or before the target's ``on`` date
    (strictly before when ``strict``). Each value column is filled on its own.
    """
    source_on = source_on or on
    by = list(by)
    tcols = target.columns
    src = source.select(*by, F.col(source_on).alias("__d"),
                        F.lit(1 if strict else 0).alias("__side"),
                        F.lit(None).cast(target.select(F.struct(*tcols)).schema[0].dataType).alias("__row"),
                        *[F.col(v) for v in values])
    tgt = target.select(*[F.col(b) for b in by], F.col(on).alias("__d"),
                        F.lit(0 if strict else 1).alias("__side"),
                        F.struct(*tcols).alias("__row"),
                        *[F.lit(None).cast(source.schema[v].dataType).alias(v) for v in values])
    w = (Window.partitionBy(*by).orderBy("__d", "__side")
         .rowsBetween(Window.unboundedPreceding, 0))
    filled = src.unionByName(tgt).select(
        "__row", *[F.last(v, ignorenulls=True).over(w).alias(v) for v in values])
    return filled.where(F.col("__row").isNotNull()).select("__row.*", *values)


def latest_date_on_or_before(dates: DataFrame, anchors: DataFrame, out_col: str,
                             by: Sequence[str] = (), date_col: str = "Dates",
                             anchor_col: str = "anchor", strict: bool = False) -> DataFrame:
    """For each row of ``dates`` the greatest ``anchor_col`` of ``anchors`` on or
    before its date (strictly before when ``strict``), within ``by``.

    Without ``by`` both inputs are date sets (bounded by the calendar length)
    and the window runs in one small task.
    """
    by = list(by)
    a = anchors.select(*by, F.col(anchor_col).alias("__d"), F.lit(1 if strict else 0).alias("__side"),
                       F.col(anchor_col).alias("__a"))
    d = dates.select(*by, F.col(date_col).alias("__d"), F.lit(0 if strict else 1).alias("__side"),
                     F.lit(None).cast("date").alias("__a"))
    w = Window.orderBy("__d", "__side") if not by else Window.partitionBy(*by).orderBy("__d", "__side")
    w = w.rowsBetween(Window.unboundedPreceding, 0)
    out = a.unionByName(d).select(*by, "__d", "__side",
                                  F.last("__a", ignorenulls=True).over(w).alias(out_col))
    return out.where(F.col("__side") == (0 if strict else 1)).select(
        *by, F.col("__d").alias(date_col), out_col)


def snapshot_asof(dates: DataFrame, snapshots: DataFrame, snapshot_col: str,
                  by: Sequence[str] = (), date_col: str = "Dates",
                  strict: bool = False) -> DataFrame:
    """Rows of the whole latest snapshot on or before each date.

    ``snapshots`` holds the snapshot rows with their date in ``snapshot_col``.
    The date map is computed on distinct dates only, then one equi-join expands
    it to the snapshot's rows.
    """
    by = list(by)
    anchors = snapshots.select(*by, F.col(snapshot_col).alias("anchor")).distinct()
    dmap = latest_date_on_or_before(dates.select(*by, date_col).distinct(), anchors,
                                    snapshot_col, by=by, date_col=date_col, strict=strict)
    dmap = dmap.where(F.col(snapshot_col).isNotNull())
    return dmap.join(snapshots, [*by, snapshot_col], "inner")
