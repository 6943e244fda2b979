"""Null-safe column expressions.

Spark runs with ANSI semantics, so plain division by zero raises. Every ratio in
the library goes through :func:`safe_div`, every clamp through :func:`clip`
(``least(greatest(NULL, lo), hi)`` would otherwise return ``lo``), and every
measure that may carry NaN or infinity through :func:`finite_or_null` before it
is compared or ranked.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def safe_div(num, den) -> Column:
    """``num / den``; null when ``den`` is 0 or either side is null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def finite_or_null(x) -> Column:
    """NaN and +/-infinity become null; other values pass unchanged."""
    c = _c(x)
    return F.when(
        F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf"))),
        F.lit(None).cast("double"),
    ).otherwise(c)


def clip(x, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; null stays null."""
    c = _c(x)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi))))


def guard(x, lo: float, hi: float, predicate: Column | None = None) -> Column:
    """Keep ``x`` only inside the inclusive range (and where ``predicate`` holds)."""
    c = _c(x)
    cond = c.between(F.lit(float(lo)), F.lit(float(hi)))
    if predicate is not None:
        cond = cond & predicate
    return F.when(cond, c)


def row_mean(cols: Sequence) -> Column:
    """Mean of the non-null values among ``cols`` in one row; null if none."""
    cs = [_c(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cs), F.lit(0.0))
    count = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cs), F.lit(0))
    return F.when(count > 0, total / count)


def parse_plain_number(x, tokens: dict[str, float] | None = None) -> Column:
    """Text to double: an optional minus sign, digits and an optional decimal part.

    Surrounding blanks are trimmed first. ``tokens`` maps exact status texts to
    numbers. Anything else (thousands separators, 'N/A', empty, null) is null.
    """
    raw = _c(x)
    t = F.trim(raw)
    out = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    if tokens:
        for text, value in tokens.items():
            out = F.when(raw == F.lit(text), F.lit(float(value))).otherwise(out)
    return out


def latest_by_struct(order_col: str, cols: Iterable[str]) -> Column:
    """Aggregate picking the columns of the row with the greatest ``order_col``."""
    return F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col))
