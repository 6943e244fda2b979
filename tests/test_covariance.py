"""Covariances of pairs against sums over each pair's common dates, on small rows built here."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorlab.operators import covariance
from factorlab.plans.performance import return_covariance

DAY = dt.date(2020, 1, 1)
SCHEMA = "Symbol string, dates array<date>, values array<double>, asked array<date>"


def invented_series(n, seed=3, odd=()):
    """Random series with gaps; ``odd`` values are put into some of them."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        days = np.flatnonzero(rng.random(60) < 0.7) if i else np.array([], int)
        values = rng.normal(size=len(days)).tolist()
        if i and i <= len(odd):
            values[i + 5] = odd[i - 1]
        asked = [DAY + dt.timedelta(d) for d in (0, 19, 39, 65) if rng.random() < 0.8]
        rows.append((f"S{i:03d}", [DAY + dt.timedelta(int(d)) for d in days], values, asked))
    return rows


def pair_by_pair(rows):
    found = {}
    with np.errstate(all="ignore"):
        for a, days_a, x, asked_a in rows:
            for b, days_b, y, asked_b in rows:
                for end in set(asked_a) & set(asked_b) if a <= b else ():
                    u, v = dict(zip(days_a, x)), dict(zip(days_b, y))
                    both = [d for d in days_a if d in v and d <= end]
                    p, q = np.array([u[d] for d in both]), np.array([v[d] for d in both])
                    n = len(both)
                    cov = (np.sum(p * q) - np.sum(p) * np.sum(q) / n) / (n - 1) if n >= 2 else 0.0
                    found[end, a, b] = cov, n
    return found


def assert_agree(got, rows):
    expected = pair_by_pair(rows)
    assert len(got) == len(expected) and {r[:3] for r in got} == set(expected)
    for *key, cov, n in got:
        assert n == expected[tuple(key)][1]
        assert cov == pytest.approx(expected[tuple(key)][0], rel=1e-9, abs=1e-12, nan_ok=True)


@pytest.mark.parametrize("odd", [(), (float("nan"), float("inf"), -float("inf"))])
def test_covariances_are_those_of_each_pair(spark, odd):
    rows = invented_series(40, odd=odd)
    found = covariance.running_covariances(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert_agree([tuple(r) for r in found.collect()], rows)


def test_large_blocks_are_worked_off_in_slices(monkeypatch):
    rows = invented_series(25)
    monkeypatch.setattr(covariance, "CELLS", 4 * 25 * 3)
    names = ["Symbol", "dates", "values", "asked"]
    table = pa.table([pa.array(c, kind) for c, kind in zip(
        zip(*rows), [pa.string(), pa.list_(pa.date32()), pa.list_(pa.float64()), pa.list_(pa.date32())])], names=names)
    table = table.append_column("block", pa.array([2] * 25, pa.int32()))
    batches = list(covariance.block_covariances((pa.scalar(2), pa.scalar(2)), iter(table.to_batches(max_chunksize=7))))
    assert len(batches) == 9
    assert_agree([tuple(r.values()) for b in batches for r in b.to_pylist()], rows)


def test_members_are_exchanged_and_not_their_pairs(spark, scratch_dir, capsys):
    days = [DAY + dt.timedelta(d) for d in range(60)]
    prices = [(d, s, 100.0 + k * (i % 7), dt.datetime(2020, 6, 1)) for i, d in enumerate(days) for k, s in enumerate("ABC")
              if s != "C" or i < 10]
    spark.createDataFrame(prices, "Dates date, Symbol string, AdjPrc double, loaded_at timestamp").write.parquet(
        f"{scratch_dir}/prices.parquet")
    members = spark.createDataFrame([(s, e) for s in "ABC" for e in ("20200131", "20200229")], "Symbol string, base_date string")
    members.select("*", F.lit("TOP200").alias("index_code"), F.lit("N").alias("next_day")).write.parquet(
        f"{scratch_dir}/index_members.parquet")
    found = return_covariance(spark, scratch_dir)
    rows = {(r.Dates.month, r.sym_i, r.sym_j): (r.cov, r.n_obs) for r in found.collect()}
    assert len(rows) == 12
    b = np.array([(100.0 + i % 7) / (100.0 + (i - 20) % 7) - 1 for i in range(20, 60)])
    assert rows[1, "B", "B"] == (pytest.approx(np.var(b[:11], ddof=1)), 11)
    assert rows[2, "B", "B"] == (pytest.approx(np.var(b, ddof=1)), 40)
    assert rows[2, "A", "B"] == (pytest.approx(0.0, abs=1e-15), 40)
    assert rows[2, "A", "C"] == rows[2, "C", "C"] == (0.0, 0)
    found.explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("sym_i" in line for line in exchanges)
