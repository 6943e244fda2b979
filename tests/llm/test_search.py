import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from factorlab.llm.near_duplicates import near_duplicates, near_pairs
from factorlab.llm.neighbours import nearest_neighbours


def plain_simhash(text, n=4):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """Smallest index reachable, by comparing all pairs again and again."""
    found = list(range(len(prints)))
    while True:
        new = [min(found[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= distance) for p in prints]
        if new == found:
            return found
        found = new


def test_near_duplicates_match_all_pairs(spark):
    random.seed(4)
    base = [[f"w{random.randint(0, 400)}" for _ in range(120)] for _ in range(15)]
    texts = [None, "", " \n", "One", "one", "a b c", "a b c"]
    for words in base:
        for _ in range(6):
            copy = list(words)
            for _ in range(random.randint(0, 2)):
                copy[random.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    got = {r["doc_id"]: r for r in near_duplicates(rows).collect()}
    prints = [plain_simhash(t) for t in texts]
    assert [got[i]["fingerprint"] & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == groups(prints, 4)
    assert near_duplicates(rows.limit(0)).count() == 0


def test_every_pair_within_the_distance_is_found(spark):
    random.seed(6)
    prints = {random.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for n in range(1, 7):
            prints.add(p ^ sum(1 << b for b in random.sample(range(64), n)))
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    want = {(min(a, b), max(a, b)) for a in signed for b in signed if 0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    found = near_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4).collect()
    assert {(r["a"], r["b"]) for r in found} == want


def test_neighbours_are_those_of_a_full_search(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.normal(size=(600, 32))
    vectors[50:90] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [None] * 32), (1020, [float("inf")] * 32), (1040, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    search = lambda df: nearest_neighbours(df, F.col("vec_id") % 20 == 0, "vec_id", "embedding", k=10, probes=24).collect()
    found, hits = search(df), 0
    assert {r["query_id"] for r in found} == set(range(0, 600, 20)) and len(found) == 300
    for q in range(0, 600, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert [(-s, v) for _, v, s in own] == sorted((-s, v) for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 300
    long = spark.createDataFrame([(2000, [1.0] * 33), (2001, [2.0] * 33)], df.schema)  # longer than the others
    assert sorted(search(df.union(long)))[:300] == sorted(found)
    assert [r["vec_id"] for r in search(long)] == [2001]
    few = search(df.where("vec_id < 6"))  # fewer rows than asked for: all of them
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3, 4, 5]
    assert search(df.limit(0)) == []
