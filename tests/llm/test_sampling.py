from collections import Counter

from pyspark.sql import functions as F

from factorlab.llm.mixing import mix_sources
from factorlab.llm.ranking import running_total
from factorlab.llm.sharding import shard_rows


def test_running_total_over_buckets(spark):
    rows = [(g, b, i, i + 1) for g in ("a", None) for b in range(3) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, b int, i int, v long")
    got = {(r["g"], r["b"], r["i"]): r["t"] for r in running_total(df, ["g"], "b", [F.col("i")], F.col("v"), "t").collect()}
    for g, b, i, _ in rows:
        assert got[g, b, i] == 15 * b + i * (i + 1) // 2


def test_shards_are_even_and_match_the_mixture(spark):
    sources = ["big"] * 500 + ["small"] * 97 + [None] * 60
    df = spark.createDataFrame([(i, s, 1) for i, s in enumerate(sources)], "doc_id long, source string, shard int")
    out = shard_rows(df.drop("shard"), "doc_id", "source", 7).collect()
    assert sorted(r["doc_id"] for r in out) == list(range(len(sources)))
    sizes = Counter(r["shard"] for r in out)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in out if r["shard"] == shard) == list(range(n))
    for name in ("big", "small", None):
        each = Counter(r["shard"] for r in out if r["source"] == name)
        assert max(each.values()) - min(each[s] for s in range(7)) <= 2
    few = shard_rows(df.drop("shard").limit(3), "doc_id", "source", 7).collect()
    assert len({r["shard"] for r in few}) == 3
    assert shard_rows(df.drop("shard").limit(0), "doc_id", "source", 7).count() == 0


def level_by_resharing(sizes, weights, most):
    """Give out the sum by weight; what a full source can't take goes to the others, until all fits."""
    target, full, left = {}, set(), sum(sizes.values())
    while left > 1e-9 and len(full) < len(sizes):
        total = sum(weights[s] for s in sizes if s not in full)
        share = {s: left * weights[s] / total for s in sizes if s not in full}
        over = [s for s in share if share[s] > most * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s], left = most * sizes[s], left - most * sizes[s]
            full.add(s)
    return {s: target.get(s, 0.0) for s in sizes}


def test_mix_meets_its_targets_and_repeats_itself(spark):
    count = {"a": 40, "b": 900, "c": 3000, "d": 20, None: 500, "z": 3}
    rows = [(f"{s}{i}", s, 0 if s == "z" else 5 + i % 50) for s, n in count.items() for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id string, source string, words long")
    mix = lambda: mix_sources(df, "doc_id", "source", F.col("words"), [5, 2, 1]).collect()
    out = mix()
    assert len(out) == len(rows)
    order = sorted(s for s in count if s) + [None]
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in order}
    targets = level_by_resharing(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, 3)
    for s in order:
        own = [r for r in out if r["source"] == s]
        assert all(abs(r["target"] - targets[s]) < 1e-6 * max(1, targets[s]) and r["source_size"] == sizes[s] for r in own)
        assert abs(sum(r["copies"] * r["size"] for r in own) - targets[s]) <= 60
        assert all(0 <= r["copies"] <= 3 for r in own)
    assert sorted((r["doc_id"], r["copies"]) for r in mix()) == sorted((r["doc_id"], r["copies"]) for r in out)
    assert mix_sources(df.limit(0), "doc_id", "source", F.col("words"), [1]).count() == 0
