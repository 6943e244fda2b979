import random

import numpy as np
from pyspark.sql import functions as F

from factorlab.llm.toxicity import BlockMaxIndex, rising_fit, score_toxicity

DOCS = "doc_id long, text string, score string"


def test_search_finds_what_comparing_all_examples_finds():
    random_ = np.random.default_rng(7)
    table = random_.random((2000, 30)) * (random_.random((2000, 30)) < 0.1)
    table[700:1100] = table[5]  # ties over several blocks
    example, term = np.nonzero(table)
    index = BlockMaxIndex(example, term, table[example, term], 30)
    for _ in range(60):
        terms = np.sort(random_.choice(30, random_.integers(0, 6), replace=False))
        weights = random_.random(len(terms))
        without = random_.choice(2000, 3)
        scores = table[:, terms] @ weights
        scores[without] = 0
        best = [i for i in np.lexsort((np.arange(2000), -np.round(scores, 12))) if scores[i] > 0][:15]
        found, value = index.search(terms, weights, 15, without)
        assert found.tolist() == best
        np.testing.assert_allclose(value, scores[best])
    assert len(BlockMaxIndex(*[np.zeros(0, np.int64)] * 2, np.zeros(0), 4).search(np.array([1]), np.ones(1), 3, without)[0]) == 0


def test_calibration_rises_and_keeps_the_mean():
    votes, worth = rising_fit(np.array([0.1, 0.2, 0.2, 0.6, 0.9]), np.array([0, 1, 0, 0, 1]))
    assert (np.diff(votes) > 0).all() and (np.diff(worth) >= 0).all()
    assert worth.tolist() == [0, 1 / 3, 1]


def corpus(n):
    """Made up for the test: nonsense words, of which two mark the texts with label 1."""
    random.seed(n)
    words = ["".join(random.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(n):
        label = int(i % 5 == 0)
        text = random.choices(words, k=random.randint(20, 60)) + random.sample(["zzblot", "zzgrim", "zzmurk"], 2) * label
        random.shuffle(text)
        rows.append((i, " ".join(text).title() + ".", label))
    return rows


def test_held_out_texts_get_their_labels(spark):
    rows = corpus(600)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], DOCS).repartition(5)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    got = {r["key"]: r for r in score_toxicity(docs, labels, "doc_id", "text", "toxic", F.col("doc_id") % 3 != 1).collect()}
    assert len(got) == 600
    held_out = [(got[i]["score"], y) for i, _, y in rows if i % 3 == 1]
    assert sum((s >= 0.3) == y for s, y in held_out) >= 0.98 * len(held_out)
    for i, _, y in rows:
        assert all(e["key"] != i and e["key"] % 3 != 1 and e["label"] == rows[e["key"]][2] for e in got[i]["evidence"])
        if y:
            assert sorted((-e["cosine"], e["key"]) for e in got[i]["evidence"]) == [(-e["cosine"], e["key"]) for e in got[i]["evidence"]]


def test_odd_rows(spark):
    rows = corpus(200)
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "123 !?", "x"), (None, rows[0][1], "x"), (1003, rows[5][1], "x"), (1003, rows[5][1], "x"),
           (1004, "zzblot " * 200_000, "x")]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + odd, DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (1, None), (9999, 1), (0, 1)], "doc_id long, toxic int")
    ask = lambda docs, labels: score_toxicity(docs, labels, "doc_id", "text", "toxic", F.lit(True)).collect()
    got = ask(docs, labels)
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in got)
    score = {r["key"]: r["score"] for r in got}
    assert score[1000] == score[1001] == score[1002] < 0.1
    assert min(score[None], score[1003], score[1004]) > 0.9
    assert ask(docs.limit(0), labels) == []
    assert {r["score"] for r in ask(docs, labels.limit(0))} == {0.0}
