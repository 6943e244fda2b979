import random

import pytest

from factorlab.llm.exact_substrings import remove_repeats
from factorlab.llm.suffix_runs import front_code, merge_runs, read_run


def brute_force(texts, length):
    seen = {}
    for i, t in enumerate(texts):
        for at in range(len(t) - length + 1):
            seen.setdefault(t[at:at + length], []).append((i, at))
    gone = [set() for _ in texts]
    for places in seen.values():
        if len(places) > 1:
            for i, at in places:
                gone[i].update(range(at, at + length))
    return [bytes(b for at, b in enumerate(t) if at not in gone[i]) for i, t in enumerate(texts)]


@pytest.mark.parametrize("length", [12, 30])
def test_removes_what_a_search_for_every_string_finds(spark, length):
    random.seed(length)
    parts = ["".join(random.choice("abcé") for _ in range(random.randint(5, 60))) for _ in range(12)]
    texts = ["".join(random.choices(parts, k=random.randint(0, 6))) for _ in range(60)]
    texts += [None, "", "a" * 90, "a" * 91, texts[3], texts[3], "ab" * 40, "short"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["key"]: r for r in remove_repeats(rows, "doc_id", "text", length).collect()}
    plain = [(t or "").encode() for t in texts]
    expected = brute_force(plain, length)
    assert len(got) == len(texts)
    for i, t in enumerate(plain):
        assert bytes(got[i]["kept"]) == expected[i], (i, t)
        assert got[i]["n_bytes"] - sum(s["end"] - s["start"] for s in got[i]["spans"]) == len(expected[i])


@pytest.mark.parametrize("parts", [1, 8, 200])
def test_any_number_of_parts_finds_one_shared_passage(spark, parts):
    random.seed(5)
    passage = "".join(random.choices("abcdefgh ", k=500))
    rows = spark.createDataFrame([(1, "Before. " + passage), (2, passage + " And behind.")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = {r["key"]: bytes(r["kept"]) for r in remove_repeats(rows, "doc_id", "text").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {1: b"Before. ", 2: b" And behind."}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0


def test_merged_runs_are_sorted_and_know_their_shared_prefixes():
    random.seed(1)
    runs = [sorted("".join(random.choices("ab", k=random.randint(0, 9))).encode() for _ in range(n)) for n in (0, 7, 1, 30, 12)]
    coded = [read_run(*front_code(r)) for r in runs]
    assert [c[0] for c in coded] == runs
    merged = [(runs[r][at], shared) for r, at, shared in merge_runs(coded)]
    assert [s for s, _ in merged] == sorted(s for r in runs for s in r)
    for (a, _), (b, shared) in zip(merged, merged[1:]):
        assert a[:shared] == b[:shared] and a[shared:shared + 1] != b[shared:shared + 1] or a == b[:shared] == b
