"""The compact trie against plain search, and the language model on it against one in dictionaries."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from factorlab.llm import lm_scoring as lm
from factorlab.llm.ngram_trie import RisingNumbers, TrieLevel, frequencies, quantised


@pytest.mark.parametrize("top", [1, 10, 300, 1 << 20, 1 << 55])
def test_rising_numbers_are_found_as_in_a_plain_array(top):
    rng = np.random.default_rng(top % 97)
    for n in (0, 1, 2, 15, 16, 17, 3000):
        values = np.sort(rng.integers(0, top, n).astype(np.uint64))
        packed = RisingNumbers(values)
        assert (packed.at(np.arange(n)) == values).all()
        wanted = np.concatenate([rng.integers(0, top + 5, 300).astype(np.uint64), values, values + np.uint64(1)])
        assert (packed.successor(wanted) == np.searchsorted(values, wanted)).all()


@pytest.mark.parametrize("last_bits, top", [(8, 1 << 10), (8, 1 << 48), (28, 1 << 30), (28, 1 << 56)])
def test_a_level_gives_the_values_of_its_ngrams_only(last_bits, top):
    rng = np.random.default_rng(last_bits)
    for n in (0, 1, 100_000):
        keys = np.unique(rng.integers(0, top, n).astype(np.uint64))
        values = rng.integers(1, 1000, len(keys))
        asked = np.unique(np.concatenate([rng.integers(0, top, 1000).astype(np.uint64), keys[::3]]))
        known = dict(zip(keys.tolist(), values.tolist()))
        assert TrieLevel(keys, values, last_bits).find(asked).tolist() == [known.get(k, 0) for k in asked.tolist()]


def test_frequencies_are_close_after_quantising():
    counts = np.array([1, 2, 3, 77, 10 ** 6 + 1, 10 ** 15])
    assert np.abs(frequencies(quantised(counts)) / counts - 1).max() < 0.0004
    assert frequencies(np.zeros(1, np.uint16)).tolist() == [0.0]


def plain_scores(train: list[str], texts: list[str]) -> list[float]:
    """The model with every count in a dictionary."""
    split = lambda t: [w.encode() for w in t.split()] + [lm.END]
    words, pairs, spelling = Counter(), Counter(), Counter()
    for text in map(split, train):
        words.update(text)
        pairs.update(zip([lm.END, *text], text))
        for s in (b" " + w + b" " for w in text):
            spelling.update((n, s[i + 1 - n:i + 1]) for i in range(1, len(s)) for n in range(min(i + 1, lm.SPELLING_ORDER) + 1))
    tokens = sum(words.values())

    def spelled(word: bytes) -> float:
        s, product = b" " + word + b" ", 1.0
        for i in range(1, len(s)):
            p = 1 / 256
            for n in range(1, min(i + 1, lm.SPELLING_ORDER) + 1):
                p = (spelling[n, s[i + 1 - n:i + 1]] + lm.SPELLING_PRIOR * p) / (spelling[n - 1, s[i + 1 - n:i]] + lm.SPELLING_PRIOR)
            product *= p
        return product

    def score(before: bytes, word: bytes) -> float:
        alone = (max(words[word] - lm.DISCOUNT, 0) + lm.DISCOUNT * len(words) * spelled(word)) / tokens
        return log10((pairs[before, word] + lm.PRIOR * alone) / (words[before] + lm.PRIOR))

    return [sum(score(a, b) for a, b in zip([lm.END, *t], t)) for t in map(split, texts)]


def test_scores_are_those_of_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_TOKENS", 500)
    random.seed(11)
    # Made up for the test: words of few letters, so that many n-grams repeat, in texts over several blocks.
    vocabulary = ["".join(random.choices("abcdé", k=random.randint(1, 9))) for _ in range(150)]
    write = lambda: " ".join(random.choices(vocabulary, weights=range(1, 151), k=random.randint(0, 60)))
    train, held_out = [write() for _ in range(120)], [write() + " aaab zzz" for _ in range(20)] + ["", "a" * 25]
    rows = [(i, t, i < len(train)) for i, t in enumerate(train + held_out)]
    found = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(3),
                           "doc_id", "text", "train").orderBy("key").collect()
    assert len(found) == len(rows)
    # Quantising moves the logarithm of each frequency by 0.00015 at most; a probability comes from two.
    for r, text, expected in zip(found, train + held_out, plain_scores(train, train + held_out)):
        assert r["score"] == pytest.approx(expected, abs=0.0003 * (len(text.encode()) + 2 * r["n_tokens"]))
