"""Tell a text's language by error-correcting output codes.

Every language has a codeword. One binary classifier per bit, on hashed letter
trigrams, says whether a text belongs to the languages with a one there. The
answers are compared with all codewords, each bit weighted by how well it separates
its two sides; the codeword with the smallest loss wins even if some bits are wrong.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
BUCKETS = 1 << 15
#: A text is taken to be as certain as this many of its trigrams are on average, however long it is. With three,
#: two thirds of held-out texts in two languages come out as ambiguous, and none in one language.
EVIDENCE = 3
#: Documents that are handled at a time, which bounds a worker's memory.
SLICE = 500


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Each character's own number if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the trigrams of all texts, where each text's begin, and whether it has a letter.

    Trigrams are over lower-case letters; anything else counts as a gap, and a gap
    stands before and behind each text.
    """
    lower = [f"  {t.lower()} " for t in texts]
    codes = letter_codes()[np.frombuffer("".join(lower).encode("utf-32-le", "replace"), np.uint32)]
    ends = np.cumsum([len(t) for t in lower])
    starts = np.concatenate(([0], ends[:-1]))
    mixed = codes * np.uint32(0x9E3779B1)
    mixed[1:] ^= codes[:-1] * np.uint32(0x85EBCA77)
    mixed[2:] ^= codes[:-2] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x27D4EB2F)
    buckets = (mixed >> np.uint32(17)).astype(np.int64)
    buckets[codes == 0] = BUCKETS  # only trigrams that end in a letter count
    return buckets, starts, np.maximum.reduceat(codes, starts) > 0


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A matrix of +1 and -1, one row a language: all splits for up to six, else random ones far apart."""
    if languages <= 6:
        splits = np.arange(1, max(2, 1 << (languages - 1)))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1)
    bits, random = int(np.ceil(10 * np.log2(languages))), np.random.default_rng(seed)
    tries = [random.choice((-1, 1), (languages, bits)) for _ in range(50)]
    nearest = [np.max(np.abs(c @ c.T) - bits * np.eye(languages)) for c in tries]
    return tries[int(np.argmin(nearest))]


def count_trigrams(docs: DataFrame, text: str, language: str) -> DataFrame:
    """Trigram counts by language over all rows: (language, bucket, n)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                texts, names = (c.to_pylist() for c in whole.slice(at, SLICE).columns)
                buckets, starts, _ = trigrams(texts)
                for name, found in zip(names, np.split(buckets, starts[1:])):
                    counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    np.add.at(counts[name], found, 1)
        for name, n in counts.items():
            used = np.flatnonzero(n[:BUCKETS])
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used),
                                              pa.array(n[used])], names=["language", "bucket", "n"])

    rows = docs.select(F.col(text), F.col(language)).dropna()
    return rows.mapInArrow(run, "language string, bucket long, n long").groupBy("language", "bucket").agg(
        F.sum("n").alias("n"))


class LanguageCodes:
    """The bit classifiers and the codewords, fitted to trigram counts."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.words = languages, codewords(len(languages))
        share = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
        sides = [(self.words == side).astype(float) for side in (1, -1)]
        one, other = (share.T @ s / np.maximum(s.sum(axis=0), 1) + 1e-12 for s in sides)
        odds = np.log(one) - np.log(other)
        apart = ((one - other) * odds).sum(axis=0)
        self.reliability = apart / max(apart.mean(), 1e-12)
        self.odds = np.vstack([odds, np.zeros(odds.shape[1])]).astype(np.float32)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each text."""
        buckets, starts, lettered = trigrams(texts)
        bits = np.add.reduceat(self.odds[buckets], starts, axis=0)
        best = self.loss(bits).argmin(axis=1)
        # With all trigrams even a text in two languages would look certain.
        counted = np.add.reduceat((buckets < BUCKETS).astype(np.int64), starts)
        loss = self.loss(bits * np.minimum(1, EVIDENCE / np.maximum(counted, 1))[:, None])
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance = chance[np.arange(len(best)), best] / chance.sum(axis=1)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
        return names, np.where(lettered, chance, 0.0)

    def loss(self, bits: np.ndarray) -> np.ndarray:
        """How badly each text's bits fit each codeword."""
        wrong = -self.words[None, :, :] * bits[:, None, :]
        return (np.logaddexp(0, wrong) * self.reliability).sum(axis=2) / self.reliability.sum()


def fit_languages(docs: DataFrame, text: str, language: str) -> LanguageCodes | None:
    """Learn from all rows with text and language; None if there is none.

    What reaches the driver is one row per language and trigram bucket at most.
    """
    rows = count_trigrams(docs, text, language).collect()
    if not rows:
        return None
    languages = sorted({r["language"] for r in rows})
    counts = np.zeros((len(languages), BUCKETS))
    at = {name: i for i, name in enumerate(languages)}
    for r in rows:
        counts[at[r["language"]], r["bucket"]] = r["n"]
    return LanguageCodes(languages, counts)


def identify_language(docs: DataFrame, text: str, model: LanguageCodes | None, unsure: float = 0.75) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous`` for a score below ``unsure``.

    The whole text counts, and nothing else. A null text or one without letters is
    ``und`` with score 0, as is every text if the model is None. Columns of these names
    are replaced; the others pass through.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                texts = [t or "" for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
                names, scores = model.predict(texts) if model else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(names, pa.string()),
                     pa.array(scores, pa.float64())], names=[*kept, "lang_pred", "score"])

    return docs.mapInArrow(run, schema).withColumn("ambiguous", F.col("score") < unsure)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of them are held out from learning."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = fit_languages(docs.where("not held_out"), "text", "lang")
    return identify_language(docs.select("doc_id", "held_out", "text"), "text", model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")
