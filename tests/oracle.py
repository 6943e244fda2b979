"""Compare a Spark result with the same query written in SQL for DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "prices", "listings", "flows", "statement_items", "consensus", "index_members",
    "esg_grades", "model_scores", "holdings", "regimes", "item_catalog", "factor_catalog",
]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import datetime
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return [_norm(x) for x in list(v)]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = str(a), str(b)
        if len(sa) <= 10 or len(sb) <= 10 or sa.endswith("00:00:00") or sb.endswith("00:00:00"):
            return sa[:10] == sb[:10] and (sa[10:].strip("0: ") == sb[10:].strip("0: "))
        return a == b
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(spark_df, data_dir: str, sql: str, keys=None, tol: float = 1e-9):
    """Spark DataFrame equals the DuckDB result of ``sql`` (as a multiset of rows)."""
    left = spark_df.toPandas()
    right = duckdb_result(data_dir, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    cols = list(left.columns)
    lrows, rrows = _rows(left, cols), _rows(right, cols)
    assert len(lrows) == len(rrows), f"row count {len(lrows)} != {len(rrows)}"
    if keys:
        idx = [cols.index(k) for k in keys]
        lrows.sort(key=lambda r: _key([r[i] for i in idx]))
        rrows.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        lrows.sort(key=_key)
        rrows.sort(key=_key)
    for a, b in zip(lrows, rrows):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"spark {a} != sql {b}"
