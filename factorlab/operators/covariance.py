"""Covariance of every pair of series, from matrix products over blocks of series.

A series travels to the blocks that it is paired with, never to each pair, so what is
exchanged grows with the series and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks that the series are dealt into; each pair of blocks is one group of work.
BLOCKS = 16
#: Pairs times dates that are held and returned at a time.
CELLS = 1 << 18


def running_covariances(series: DataFrame) -> DataFrame:
    """Sample covariance of each pair of series over all their common dates up to each date asked for.

    ``series`` has one row for each ``Symbol``: ``dates`` and ``values`` of equal length, without
    nulls or repeated dates, and ``asked``, the dates for which its pairs are wanted. A pair is
    returned, with ``sym_i <= sym_j``, for the dates that both ask for; ``cov`` is 0 where fewer
    than two dates are common (``n_obs``).
    """
    block = F.pmod(F.xxhash64("Symbol"), F.lit(BLOCKS)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    dealt = series.select("Symbol", "dates", "values", "asked", block.alias("block"), other.alias("other"))
    pairs = dealt.groupBy(F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return pairs.applyInArrow(block_covariances, "Dates date, sym_i string, sym_j string, cov double, n_obs long not null")


def block_covariances(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The covariances between the series of two blocks, or within one."""
    table = pa.Table.from_batches(batches).sort_by("Symbol")
    symbols, block = table["Symbol"].combine_chunks(), table["block"].to_numpy()
    left, right = (np.flatnonzero(block == k.as_py()) for k in key)
    asked_row, asked = cells(table["asked"])
    ends, asked = np.unique(asked, return_inverse=True)
    if not (len(left) and len(right) and len(ends)):
        return
    wanted = np.zeros((len(ends), len(table)), bool)
    wanted[asked, asked_row] = True
    row, dates = cells(table["dates"])
    days, day = np.unique(dates, return_inverse=True)
    values, known = np.zeros((len(table), len(days))), np.zeros((len(table), len(days)))
    values[row, day], known[row, day] = cells(table["values"])[1], 1.0
    stops = np.searchsorted(days, ends, side="right")
    size = max(1, CELLS // (len(ends) * len(right)))
    for some in (left[k:k + size] for k in range(0, len(left), size)):
        pair = wanted[:, some, None] & wanted[:, None, right]
        if key[0] == key[1]:
            pair &= some[:, None] <= right
        end, i, j = np.nonzero(pair)
        n, sx, sy, sxy = (s[end, i, j] for s in common_sums(values[some], known[some], values[right], known[right], stops))
        with np.errstate(all="ignore"):
            cov = np.where(n >= 2, (sxy - sx * sy / n) / (n - 1), 0.0)
        i, j = some[i], right[j]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ends[end].astype(np.int32)).cast(pa.date32()), symbols.take(pa.array(np.minimum(i, j))),
             symbols.take(pa.array(np.maximum(i, j))), pa.array(cov), pa.array(n.astype(np.int64))],
            names=["Dates", "sym_i", "sym_j", "cov", "n_obs"])


def cells(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of each element of a column of lists; dates as days."""
    lists = lists.combine_chunks()
    flat = lists.flatten()
    flat = flat.cast(pa.int32()) if pa.types.is_date(flat.type) else flat
    return lists.value_parent_indices().to_numpy(), flat.to_numpy()


def common_sums(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Number of common columns and the sums of x, y and x * y over them, up to each stop, for each pair of rows.

    Cells that are not known hold 0. That takes them out of the products only beside finite
    values, so columns with others are added pair by pair.
    """
    found = np.zeros((4, len(stops), len(x), len(y)))
    odd = np.flatnonzero(~(np.isfinite(x).all(axis=0) & np.isfinite(y).all(axis=0)))
    p, q = x, y
    if len(odd):
        p, q = x.copy(), y.copy()
        p[:, odd], q[:, odd] = 0.0, 0.0
    for k, (a, b) in enumerate(zip([0, *stops[:-1]], stops, strict=True)):
        some = slice(a, b)
        for total, u, v in zip(found[:, k], (has_x, p, has_x, p), (has_y, has_y, q, q), strict=True):
            np.matmul(u[:, some], v[:, some].T, out=total)
    with np.errstate(all="ignore"):
        for c in odd[odd < stops[-1]]:
            both, u, v = (has_x[:, c, None] * has_y[:, c]) > 0, x[:, c, None], y[:, c]
            found[1:, np.searchsorted(stops, c, side="right")] += [np.where(both, part, 0.0) for part in (u, v, u * v)]
        return found.cumsum(axis=1)
