import re
from collections import Counter

from factorlab.llm.quality_rules import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    grams = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered))


def test_statistics_match_a_plain_count(spark):
    texts = [None, "", " \t\n\x0b\f\r ", "a b c a b c", "a a a a a", "a b a b a b c", "x\nx\n\n x\nx", "é ü ß <#>   𝔘",
             "one", "one two", " lead and trail ", "w " * 4000, "v" * 50_000]
    rows = spark.createDataFrame([(i, t, "h", 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, kept int")
    got = {r["doc_id"]: r for r in apply_quality_rules(rows).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected(t), t
        assert r["base_failed"] and r["kept"] is False


def test_lines_that_a_host_repeats_go_and_depleted_documents_fail(spark):
    body = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    menu = " ".join(f"m{k}" for k in range(200))
    rows = [(i, f"Home  About\n{body(i)}", None if i % 2 else "a") for i in range(80)]
    rows += [(100 + i, f"{menu}\n{body(100 + i)}", "b") for i in range(40)] + [(200 + i, body(7), "c") for i in range(50)]
    got = {r["doc_id"]: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows)
    assert all(got[i]["kept"] and got[i]["clean_text"] == body(i) for i in range(80))
    assert not any(got[100 + i]["kept"] or got[100 + i]["base_failed"] for i in range(40))
    assert all(got[200 + i]["kept"] and got[200 + i]["clean_text"] == body(7) for i in range(50))  # copies are no boilerplate


def test_the_limit_does_not_rise_with_the_host(spark):
    body = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    footer = lambda i: "\nAll rights reserved" if i < 39 else "\nSee also" if i < 59 else ""
    rows = [(i, body(i) + footer(i), "a") for i in range(400)]  # 39 of 400 is just below a tenth
    got = {r["doc_id"]: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i]["clean_text"] == body(i) for i in range(39))
    assert all(got[i]["clean_text"] == body(i) + footer(i) for i in range(39, 400))


def test_empty_table(spark):
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
