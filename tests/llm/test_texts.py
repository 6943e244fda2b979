import hashlib
import os
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
import sentencepiece

from factorlab.llm.chat import conversation_digests, format_conversations, formatted_text
from factorlab.llm.language_id import UNKNOWN, fit_languages, identify_language
from factorlab.llm.lm_scoring import score_texts
from factorlab.llm.sentence_pieces import PieceCoder, encode_texts

ODD = [None, "", " ", "  a", "a ", "\n", "\n\n a\t\tb\r\n x", "▁x ▁", "ﬁ é\x00z", "</s> <0x41> <unk>", "𝔘🙂‍🙂", "ab" * 3000, "a b"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_are_those_of_the_library(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    got = {r["doc_id"]: r for r in encode_texts(rows, "text", model_path).collect()}
    for i, t in enumerate(ODD):
        ids = library.encode(t or "")
        assert got[i]["ids"] == ids and got[i]["decoded"] == library.decode(ids), t
        assert got[i]["confirmed"]
    assert encode_texts(rows.limit(0), "text", model_path).count() == 0


def test_the_agenda_alone_finds_the_same_pieces(model_path):
    with open(model_path, "rb") as f:
        own = PieceCoder(f.read())
    random.seed(3)
    for _ in range(300):
        text = "".join(random.choices("aeinorst ,.\nTé1", k=random.randint(1, 60)))
        assert [i for c in own.chunks(" " + text) for i in own.merge(c)] == own.library.encode(text), text


def test_texts_that_the_library_encodes_otherwise_are_marked(model_path):
    with open(model_path, "rb") as f:
        own = PieceCoder(f.read())
    right, agenda = own.encode(["the house", "a stone"])[0], own.merge
    own.known.clear()
    own.merge = lambda chunk: [5] if chunk == " stone" else agenda(chunk)
    coded, confirmed = own.encode(["the house", "a stone"])
    assert confirmed == [True, False] and coded[0] == right[0] and coded[1] != right[1]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_can_be_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    talk = {1: [("system", "be <|end|> brief"), ("user", r"a\b \<|turn|> [INST]"), ("assistant", "<|<|text|> ok </s>\n")],
            2: [("assistant", "first"), ("user", ""), ("assistant", "<"), ("assistant", "|turn|>")], 3: [("user", "hi")]}
    rows = [(c, t, role, text) for c, turns in talk.items() for t, (role, text) in enumerate(turns)]
    rows += [(4, 0, None, None), (4, None, "assistant", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r["conv_id"]: r for r in conversation_digests(df).collect()}
    assert {c: got[c]["valid"] for c in got} == {1: True, 2: False, 3: True, 4: False}
    for c, turns in talk.items():
        said = "".join(text for role, text in turns if role == "assistant")
        assert got[c]["n_turns"] == len(turns)
        assert got[c]["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(said), sha(said))
    assert got[4]["turns_sha256"] == sha("\n\nassistant\n\n")
    text = format_conversations(df).where("conv_id = 1").select(formatted_text("segments")).first()[0]
    assert text.count("<|end|>") == 3 and "[INST]" not in text and "</s>" not in text
    assert conversation_digests(df.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    random.seed(5)
    parts = {"xa": "ka lo mi ten ru", "xb": "sch ung ber ein zu", "xc": "tion ous ly the ing", "xd": "ção lh nh ar os",
             "xe": "szcz rz ow ski", "xf": "aa ij oe kk", "xg": "ñi lla que ez", "xh": "th wyn ll dd"}
    write = lambda lang: " ".join("".join(random.choices(parts[lang].split(), k=3)) for _ in range(40))
    train = spark.createDataFrame([(write(x), x) for x in parts for _ in range(20)] + [(None, "xa"), ("a b", None)], "text string, lang string")
    model = fit_languages(train, "text", "lang")
    test = [(i, write(x), x) for i, x in enumerate([*parts] * 10)] + [(-1, None, ""), (-2, "12 %", ""), (-3, "", "")]
    out = identify_language(spark.createDataFrame(test, "doc_id long, text string, score string"), "text", model).collect()
    want = {i: x for i, _, x in test}
    assert sum(r["lang_pred"] == want[r["doc_id"]] for r in out if r["doc_id"] >= 0) >= 78
    assert all((r["lang_pred"], r["score"]) == (UNKNOWN, 0.0) for r in out if r["doc_id"] < 0)
    assert all(0 <= r["score"] <= 1 for r in out)
    assert fit_languages(train.limit(0), "text", "lang") is None


def test_texts_in_two_languages_are_ambiguous_however_long(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang is not null and length(text) > 400")
    model = fit_languages(docs.where("doc_id % 3 > 0"), "text", "lang")
    held_out = {}
    for r in docs.where("doc_id % 3 = 0").orderBy("doc_id").collect():
        held_out.setdefault(r["lang"], []).append(r["text"][:400])
    first, second = sorted(held_out.values(), key=len)[-2:]
    share = lambda texts: np.mean(model.predict(texts)[1] < 0.75)
    assert share(first + second) < 0.05
    assert share([f"{a} {b}" for a, b in zip(first, second)]) > 0.4
    assert share([f"{a} {b} " * 20 for a, b in zip(first, second)]) > 0.4


def test_scores_add_up_word_counts_and_prefer_known_text(spark):
    random.seed(2)
    words = ["the", "of", "and", "house", "River", "stone", "über"]
    texts = [" ".join(random.choices(words, weights=[9, 8, 7, 3, 2, 1, 1], k=random.randint(0, 30))) for _ in range(80)]
    texts += [None, "", "THE the\tthe\n", "zzqx vvkj", "x" * 5000]
    train = [i % 5 != 1 for i in range(len(texts))]
    df = spark.createDataFrame(list(zip(range(len(texts)), texts, train)), "doc_id long, text string, train boolean").repartition(3)
    got = {r["key"]: r for r in score_texts(df, "doc_id", "text", "train").collect()}
    split = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for t in texts]
    counts = Counter(w for t, use in zip(split, train) if use for w in t)
    total = sum(counts.values())
    for i, t in enumerate(split):
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert got[82]["score"] / 4 > got[83]["score"] / 3
    assert score_texts(df.limit(0), "doc_id", "text", "train").count() == 0
    assert score_texts(df.selectExpr("doc_id", "text", "false as train"), "doc_id", "text", "train").count() == len(texts)


def token_scores(spark, train, test):
    """Mean score of a token in each text of ``test``, learned from the texts ``train``."""
    rows = [(-1 - i, t, True) for i, t in enumerate(train)] + [(i, t, False) for i, t in enumerate(test)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), "doc_id", "text", "train")
    return [r["score"] / r["n_tokens"] for r in found.where("key >= 0").orderBy("key").collect()]


def test_unseen_words_are_scored_by_their_spelling(spark):
    # Made up for the test: "walked" and the like are no training words but are spelled like them.
    train = ["walking talked talking jumped jumping parked"] * 5 + ["once twice thrice"]
    known, alike, gibberish, longer = token_scores(
        spark, train, ["talked jumping", "walked parking", "xqzvkw zzqxvvk", "xqzvkwxqzvkw zzqxvvkzzqxvvk"])
    assert known > alike > gibberish > longer


def test_rare_spellings_count_in_a_large_corpus(spark):
    # Made up for the test: both unseen words have the same letters, and only one has n-grams of the rare word.
    alike, mixed_up = token_scores(spark, ["the " * 250_000] * 10 + ["quixotic"], ["quixotics", "xcitoquis"])
    assert alike > mixed_up + 0.5


def test_the_order_of_words_counts(spark):
    train = ["the cat sat on the mat and the dog lay by the door"] * 30
    fluent, shuffled, start = token_scores(spark, train, ["the dog sat on the mat", "mat the on sat dog the", "dog the sat on the mat"])
    assert fluent > start > shuffled
