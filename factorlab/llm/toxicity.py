"""Toxicity from the nearest labelled examples.

Documents are compared by the cosine of their TF-IDF vectors over the words that mark
toxic texts. An inverted index over the examples also knows, for each word and block of
examples, the greatest weight there. So the best a block can offer is known before it is
read, and search ends, still exact, when no block can beat what was found. Neighbours
vote by their nearness, and what such votes were worth among the examples themselves turns
them into a probability.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.session import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
#: Examples in a block of the index.
BLOCK = 256
#: Searches that a task remembers: many documents hold the same few telling words.
REMEMBERED = 100_000


def count_terms(docs: DataFrame, numbers: dict[str, int] | None) -> DataFrame:
    """(``key``, ``term``, ``times``): the words of each text, lower-cased, and how often each stands there.

    ``numbers`` limits them to the words that it holds, and gives the number of each instead.
    """
    kind = "string" if numbers is None else "int"
    shared = None if numbers is None else docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value if shared else None
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = (m.group() for m in WORD.finditer((text.as_py() or "").lower()))
                found.append(Counter(words if known is None else (known[w] for w in words if w in known)))
            yield pa.RecordBatch.from_arrays([
                batch["key"], pa.array([list(c) for c in found], pa.list_(pa.string() if known is None else pa.int32())),
                pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))], ["key", "term", "times"])

    return docs.select("key", "text").mapInArrow(run, f"key long, term array<{kind}>, times array<int>")


def telling_terms(examples: DataFrame, least: float) -> list[str]:
    """Words that mark label 1: most of the different texts with them have it, and the chi-squared statistic is ``least`` or more."""
    each = examples.dropDuplicates(["text", "label"])
    texts = each.agg(F.count("*"), F.sum("label")).first()
    n, ones = texts[0], texts[1] or 0
    terms = count_terms(each.select(F.col("label").cast("long").alias("key"), "text"), None)
    counts = terms.select(F.col("key").alias("label"), F.explode("term").alias("term")).groupBy("term").agg(
        F.count("*").cast("double").alias("with"), F.sum("label").cast("double").alias("both"))
    away = F.col("both") * n - F.col("with") * ones
    spread = F.col("with") * (n - F.col("with")) * float(ones * (n - ones))
    found = counts.where((2 * F.col("both") > F.col("with")) & (spread > 0) & (away * away * n >= least * spread)).select("term")
    return sorted(r[0] for r in found.toLocalIterator())


class BlockMaxIndex:
    """Examples by term, in blocks whose greatest weights are known."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int):
        order = np.lexsort((example, term))
        self.example, self.weight, term = example[order], weight[order], term[order]
        block = self.example // BLOCK
        self.blocks = int(block.max(initial=-1)) + 1
        first = np.flatnonzero(np.diff(term * self.blocks + block, prepend=-1))
        self.block, self.edges = block[first], np.append(first, len(order))
        self.most = np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.runs = np.searchsorted(term[first], np.arange(terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, without: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the greatest products, not those in ``without``: (examples, products).

        Only products above zero count; of equal ones the smaller example comes first.
        Blocks are read by falling bound, twice as many at each step.
        """
        best, value = np.zeros(0, np.int64), np.zeros(0)
        if not len(terms):
            return best, value
        runs = np.concatenate([np.arange(self.runs[t], self.runs[t + 1]) for t in terms])
        weight = np.repeat(weights, self.runs[terms + 1] - self.runs[terms])
        bound = np.bincount(self.block[runs], weight * self.most[runs], self.blocks)
        blocks = np.argsort(-bound, kind="stable")[:np.count_nonzero(bound)]
        turn = np.zeros(self.blocks, np.int64)  # when each block is read
        turn[blocks] = np.arange(len(blocks))
        order = np.argsort(turn[self.block[runs]], kind="stable")
        runs, weight = runs[order], weight[order]
        edges = np.searchsorted(turn[self.block[runs]], np.arange(len(blocks) + 1))
        at, some = 0, 1
        while at < len(blocks) and (len(best) < k or bound[blocks[at]] >= value[-1] - 1e-12):
            end = min(at + some, len(blocks))
            own = slice(edges[at], edges[end])
            start, size = self.edges[runs[own]], self.edges[runs[own] + 1] - self.edges[runs[own]]
            entry = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            hit, place = np.unique(self.example[entry], return_inverse=True)
            score = np.bincount(place, np.repeat(weight[own], size) * self.weight[entry])
            score[np.isin(hit, without)] = 0
            best, value = np.append(best, hit[score > 0]), np.append(value, score[score > 0])
            order = np.lexsort((best, -np.round(value, 12)))[:k]
            best, value = best[order], value[order]
            at, some = end, 2 * some
        return best, value


def rising_fit(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising function of the votes that is closest to the labels, as points to interpolate between."""
    pools: list[list[float]] = []  # sum of labels, sum of votes, count
    each, place, count = np.unique(votes, return_inverse=True, return_counts=True)
    for ones, vote, n in zip(np.bincount(place, labels, len(each)), each, count):
        pools.append([ones, vote * n, n])
        while len(pools) > 1 and pools[-2][0] * pools[-1][2] >= pools[-1][0] * pools[-2][2]:
            pools[-2:] = [[a + b for a, b in zip(*pools[-2:])]]
    return np.array([v / n for _, v, n in pools]), np.array([y / n for y, _, n in pools])


class Neighbourhood:
    """Labelled examples that can be searched with the telling words of any text."""

    def __init__(self, examples: pd.DataFrame, rarity: np.ndarray):
        self.rarity, self.key, self.label = rarity, examples["key"].to_numpy(), examples["label"].to_numpy(float)
        vectors = [self.vector(*row) for row in zip(examples["term"], examples["times"])]
        rows = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        nothing = (np.zeros(0, np.int64), np.zeros(0))
        term, weight = (np.concatenate(x) for x in zip(nothing, *vectors))
        self.index, self.remembered = BlockMaxIndex(rows, term, weight, len(rarity)), {}

    def vector(self, term: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The TF-IDF vector of length one: its terms, rising, and their weights."""
        order = np.argsort(term)
        term = np.asarray(term, np.int64)[order]
        weight = (1 + np.log(np.asarray(times, float)[order])) * self.rarity[term]
        return term, weight / max(np.linalg.norm(weight), np.finfo(float).tiny)

    def neighbours(self, key: int | None, term: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples nearest to a text, itself left out, and their cosines."""
        own = np.flatnonzero(self.key == key) if key is not None else np.zeros(0, np.int64)
        terms, weights = self.vector(term, times)
        known = None if len(own) else (terms.tobytes(), weights.tobytes())
        if known in self.remembered:
            return self.remembered[known]
        found = self.index.search(terms, weights, k, own)
        if known and len(self.remembered) < REMEMBERED:
            self.remembered[known] = found
        return found


def ask_neighbours(rows: DataFrame, examples: Neighbourhood, k: int, judge: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(``key``, ``score``, ``evidence``): what ``judge`` makes of the share of label 1 among the nearest examples.

    Each counts by one over its distance, that is one less the cosine, and a tenth. The
    share is NaN without any neighbour.
    """
    shared = rows.sparkSession.sparkContext.broadcast(examples)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            votes, evidence = np.full(len(batch), np.nan), []
            for i, (key, term, times) in enumerate(zip(batch["key"], batch["term"], batch["times"])):
                found, cosine = known.neighbours(None if pd.isna(key) else key, term, times, k)
                if len(found):
                    votes[i] = np.average(known.label[found], weights=1 / (1.1 - np.minimum(cosine, 1)))
                evidence.append([{"key": key, "cosine": c, "label": label} for key, c, label in zip(
                    known.key[found].tolist(), cosine.tolist(), known.label[found].astype(int).tolist())])
            yield pd.DataFrame({"key": batch["key"], "score": judge(votes), "evidence": evidence})

    return rows.mapInPandas(run, "key long, score double, evidence array<struct<key: long, cosine: double, label: int>>")


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, learn: Column, examples: int = 20_000,
                   k: int = 15, least: float = 25.0) -> DataFrame:
    """(``key``, ``score``, ``evidence``) for every document: the probability of label 1, and the examples it rests on.

    Learns from the rows of ``labels`` (``key``, ``label`` 0 or 1) that ``learn`` selects and
    that have a document: at most ``examples`` of them, those with the smallest hash of their
    key. Words count if most of their texts have label 1 and the chi-squared statistic is
    ``least`` or more; how rare a word is, is counted over all documents. A document is never evidence
    for itself.

    Null, empty and wordless texts, and texts without telling words, have no neighbours;
    their score is the share of label 1 among such examples. Without any examples all
    scores are 0. Repeated rows come back as often as they came. ``key`` is a whole number.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    chosen = cut_lineage(labels.where(learn & F.col(label).isin(0, 1)).select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label")).dropna().dropDuplicates(["key"]).orderBy(
        F.xxhash64("key"), "key").limit(examples))
    sample = cut_lineage(texts.join(F.broadcast(chosen), "key"))
    terms = telling_terms(sample, least)
    counted = cut_lineage(count_terms(texts, {t: i for i, t in enumerate(terms)}))
    total = counted.count()
    rarity = np.full(len(terms), np.log1p(total))
    for term, n in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # one row a telling word
        rarity[term] = np.log1p(total / n)
    known = counted.join(F.broadcast(chosen), "key").dropDuplicates(["key"])
    index = Neighbourhood(known.toPandas().sort_values("key"), rarity)
    judged = ask_neighbours(known, index, k, lambda votes: votes).join(chosen, "key").select("score", "label").toPandas()
    alone = judged["score"].isna()
    base = (judged["label"][alone].sum() + judged["label"].mean()) / (alone.sum() + 1) if len(judged) else 0.0
    votes, worth = rising_fit(judged["score"][~alone].to_numpy(), judged["label"][~alone].to_numpy())
    if not len(votes):
        votes, worth = np.zeros(1), np.array([base])
    return ask_neighbours(counted, index, k, lambda v: np.where(np.isnan(v), base, np.interp(v, votes, worth)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; labels of those whose id has checksum 2 modulo 4 are not learned from."""
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{n}.parquet")) for n in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_toxicity(docs, labels, "doc_id", "text", "toxic", ~held_out)
    return scored.withColumnRenamed("key", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
