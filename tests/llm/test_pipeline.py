"""The stages of the corpus pipeline on small tables with missing and repeated ids."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=random.randint(2, 9))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)


def test_different_texts_stay_whatever_their_ids(spark):
    docs = table(spark, [(None, prose(1), "a"), (None, prose(2), "a"), (7, prose(3), "b"), (7, prose(4), None)])
    for stage in (cp.keep_good, cp.keep_one_of_each_group, cp.cut_repeated_passages):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(r["text"] for r in kept.collect()) == sorted(prose(n) for n in (1, 2, 3, 4))


def test_one_of_each_group_of_copies_stays(spark):
    text = prose(5, 200)
    docs = table(spark, [(1, text, "a"), (2, text, "b"), (2, text, "b"), (3, prose(6), "a"), (4, None, "a"), (5, "", "a")])
    kept = cp.keep_one_of_each_group(spark, docs, "")
    assert sorted(len(r["text"] or "") for r in kept.collect()) == [0, len(prose(6)), len(text)]


def test_shared_passages_are_cut_and_empty_documents_go(spark):
    shared = prose(7, 60)
    docs = table(spark, [(1, "one " + shared, "a"), (2, shared + " two", "a"), (3, shared, "a"), (4, None, "a")])
    kept = {r["doc_id"]: (r["text"], r["n_chars"]) for r in cp.cut_repeated_passages(spark, docs, "").collect()}
    assert {i: len(t) for i, (t, _) in kept.items()} == {i: n for i, (_, n) in kept.items()}
    assert set(kept) <= {1, 2} and all(len(t) < 10 for t, _ in kept.values())


def test_mixing_repeats_whole_documents(spark):
    docs = table(spark, [(i, prose(i, 50), "ab"[i % 2]) for i in range(40)])
    taken = cp.mix(spark, docs, "")
    assert taken.columns == docs.columns
    share = {r["source"]: r["count"] for r in taken.groupBy("source").count().collect()}
    assert share["a"] > 1.8 * share["b"] and taken.exceptAll(docs.unionAll(docs).unionAll(docs)).isEmpty()


@pytest.mark.parametrize("stage", [s for _, s in cp.STAGES])
def test_every_stage_takes_an_empty_table(spark, stage):
    assert stage(spark, table(spark, [(1, "x", "a")]).where(F.lit(False)), "").count() == 0
