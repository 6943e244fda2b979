"""Score texts with a language model learned from the corpus itself.

Documents are handled in blocks. A block counts the n-grams of its training texts, and sends
each distinct one once to the part that owns it. There the counts of all blocks meet in a trie
(``ngram_trie``), which answers every block with the frequencies of its n-grams. The blocks work
out the probabilities and add them up by document. All n-grams are kept, and no task holds those
of the whole corpus: a part owns n-grams, not contexts, so what follows a frequent word is spread
over all parts. An n-gram that a third of all texts hold is still one entry in each block.

A word's probability in its context is smoothed by that in the next shorter one. Without a
context it is the word's discounted share of the training words; what the discount frees is
spread over all spellings by the n-grams of the words' bytes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.exact_substrings import ODD, mixed
from factorlab.llm.ngram_trie import TrieLevel, frequencies, quantised
from factorlab.llm.suffix_runs import pack, unpack
from factorlab.session import cut_lineage

#: Tokens after which a block is closed.
BLOCK_TOKENS = 2_000_000
#: A part owns as many n-grams as this many blocks hold, or fewer, so parts do not grow with the corpus.
PART_BLOCKS = 4
#: The end of a text counts as a token; no word is a line break.
END = b"\n"
#: Taken off each word's count and left to its spelling.
DISCOUNT = 0.75
#: Bits of a word's hash, and of its context's, in the key of an n-gram.
WORD_BITS = 28
#: Words of the longest n-grams.
ORDER = 2
#: How many occurrences of a context of words the estimate from the next shorter one weighs as much as.
PRIOR = 300.0
#: Bytes of the longest n-grams within words.
SPELLING_ORDER = 6
#: The same as ``PRIOR`` for a context of bytes.
SPELLING_PRIOR = 20.0


def planes(values: np.ndarray) -> np.ndarray:
    """The numbers' first bytes, then their second ones and so on, which compress better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)


def joined(data: np.ndarray, kind: type) -> np.ndarray:
    """Undo ``planes``."""
    return np.ascontiguousarray(data.T).view(kind).ravel()


class Grams:
    """Distinct n-grams: their keys, how often training texts hold each, and which of them stands where.

    The lowest bits of a key are the n-gram's last element, the others its context.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, where: np.ndarray):
        self.keys, self.counts, self.where = keys, counts, where.astype(np.int32)

    def by_part(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of parts, and of keys within each, and where each part begins in it."""
        order = np.argsort(self.keys)
        owner = mixed((self.keys[order] + np.uint64(1)) * np.uint64(ODD)) >> np.uint64(32)
        owner = (owner * np.uint64(parts) >> np.uint64(32)).astype(np.uint16 if parts <= 1 << 16 else np.uint32)
        return order[np.argsort(owner, kind="stable")], np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=parts))))

    def packed(self, parts: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(keys, counts) for each part."""
        order, edges = self.by_part(parts)
        keys, counts = self.keys[order], self.counts[order].astype(np.int64)
        return [(planes(np.diff(keys[a:b], prepend=np.uint64(0))), planes(counts[a:b])) for a, b in zip(edges, edges[1:])]

    def placed(self, answers: list[np.ndarray], exact: bool = False) -> np.ndarray:
        """What all parts answered, in the order of ``keys``."""
        values = np.concatenate([joined(a, np.int64 if exact else np.uint16) for a in answers])
        found = np.empty_like(values)
        found[self.by_part(len(answers))[0]] = values
        return found if exact else frequencies(found)


class Block:
    """Texts as numbers of their distinct words. ``lengths`` and ``train`` are by text, ``tokens`` those of all texts in a row.

    The n-grams of each length are made when their turn comes, so that a block never holds them all.
    """

    def __init__(self, words: list[bytes], tokens: np.ndarray, lengths: np.ndarray, train: np.ndarray):
        self.words, self.tokens, self.lengths = words, tokens, lengths
        self.learned = np.repeat(train, lengths)
        # Place in the text. Its first word has the end before it as context, in a block's first text the block's last end.
        self.place = (np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)

    def word_levels(self) -> Iterator[Grams]:
        """N-grams of one word, of two and so on; ``where`` is by token, without those too near to a text's start."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        size, short = len(hashes), np.uint64(64 - WORD_BITS)
        yield Grams(hashes >> np.uint64(8), np.bincount(self.tokens, self.learned, size), np.arange(size))
        context, before = self.tokens, hashes
        for n in range(2, ORDER + 1):
            at = self.place >= n - 2
            which, distinct = pd.factorize(np.roll(context, 1)[at] * np.int64(size) + self.tokens[at])
            first, last = np.divmod(distinct, size)
            keys = before[first] >> short << np.uint64(WORD_BITS) | hashes[last] >> short
            grams = Grams(keys, np.bincount(which, self.learned[at], len(distinct)), which)
            if n < ORDER:
                before = mixed(mixed(before[first] * np.uint64(ODD) + np.uint64(n)) + hashes[last])
                context = np.zeros(len(self.tokens), np.int64)
                context[at] = which
            del which, distinct, first, last, keys
            yield grams

    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words in a row, each between two spaces: the bytes, each one's place in its word, and where words start."""
        data = np.frombuffer(b" " + b"  ".join(self.words) + b" ", np.uint8)
        sizes = np.fromiter(map(len, self.words), np.int64, len(self.words)) + 2
        starts = np.cumsum(sizes) - sizes
        return data, (np.arange(len(data)) - np.repeat(starts, sizes)).astype(np.int32), starts

    def byte_levels(self) -> Iterator[Grams]:
        """N-grams of no byte, of one and so on within words; ``where`` is by byte, without those too near to a word's start."""
        data, offset, starts = self.spelling()
        # The space before a word is only ever a context.
        weight = np.repeat(np.bincount(self.tokens, self.learned, len(starts)), np.diff(starts, append=len(data))) * (offset > 0)
        code = np.zeros(len(data), np.uint64)
        for n in range(SPELLING_ORDER + 1):
            if n:
                code[n - 1:] |= data[:len(data) - n + 1].astype(np.uint64) << np.uint64(8 * (n - 1))
            ends = offset >= n - 1
            which, distinct = pd.factorize(code[ends])
            yield Grams(distinct, np.bincount(which, weight[ends], len(distinct)), which)

    def spelled(self, answers: list[list[np.ndarray]]) -> np.ndarray:
        """Log probability of each word's bytes and the space that ends it, from the answers for ``byte_levels``."""
        _, offset, starts = self.spelling()
        probability, context = np.full(len(offset), 1 / 256), np.zeros(len(offset))
        for n, grams in enumerate(self.byte_levels()):
            ends, here = offset >= n - 1, np.zeros(len(offset))
            here[ends] = grams.placed(answers[n])[grams.where]
            if n:
                before = np.roll(context, 1)[ends]
                probability[ends] = (here[ends] + SPELLING_PRIOR * probability[ends]) / (before + SPELLING_PRIOR)
            context = here
        return np.add.reduceat(np.log10(probability) * (offset > 0), starts)

    def scores(self, answers: list[list[np.ndarray]], tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
        """How often training texts hold each token's word, and the token's log probability."""
        spelled, levels = self.spelled(answers[ORDER:]), self.word_levels()
        seen = next(levels).placed(answers[0], exact=True)
        # In logarithms, as the spelling of a long word may be less likely than a number can tell.
        with np.errstate(divide="ignore"):
            own = np.log(np.maximum(seen - DISCOUNT, 0) / max(tokens, 1))
        freed = np.log(DISCOUNT * distinct / tokens) if tokens else 0.0
        score = np.logaddexp(own, freed + spelled * np.log(10))[self.tokens]
        seen = context = seen[self.tokens]
        for n, grams in enumerate(levels, start=2):
            at, here = self.place >= n - 2, np.zeros(len(score))
            here[at] = grams.placed(answers[n - 1])[grams.where]
            with np.errstate(divide="ignore"):
                score[at] = np.logaddexp(np.log(here[at]), np.log(PRIOR) + score[at]) - np.log(np.roll(context, 1)[at] + PRIOR)
            context = here
        return seen, score / np.log(10)


def split_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of (key, text, train): one row each, with the keys and what makes a ``Block``."""
    def close(index: dict[bytes, int], rows: list[tuple[int, bool, np.ndarray]]) -> pa.RecordBatch:
        keys, train, tokens = zip(*rows)
        data = pack((np.array(keys, object), b" ".join(index), planes(np.concatenate(tokens)),
                     np.array([len(t) for t in tokens]), np.array(train, bool)))
        return pa.RecordBatch.from_pydict({"block": [uuid.uuid4().hex], "data": pa.array([data], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[bytes, int] = {}
        rows, tokens = [], 0
        for batch in batches:
            for key, text, train in zip(*batch.columns):
                number = index.setdefault
                found = (text.as_py() or "").encode("utf-8", "replace").lower().split()
                found.append(END)
                rows.append((key.as_py(), train.as_py(), np.array([number(w, len(index)) for w in found], np.uint32)))
                tokens += len(found)
                if tokens >= BLOCK_TOKENS:
                    yield close(index, rows)
                    index, rows, tokens = {}, [], 0
        if rows:
            yield close(index, rows)

    return docs.mapInArrow(run, "block string, data binary")


def open_block(data: bytes) -> tuple[np.ndarray, Block]:
    """The keys of a block's texts, and the block."""
    keys, words, tokens, lengths, train = unpack(data)
    return keys, Block(words.split(b" "), joined(tokens, np.uint32).astype(np.int32), lengths, train)


def send_ngrams(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block and part, the n-grams that the part owns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*batch.columns):
                _, block = open_block(data.as_py())
                levels = [grams.packed(parts) for grams in chain(block.word_levels(), block.byte_levels())]
                sent = [pack(own) for own in zip(*levels)]
                yield pa.RecordBatch.from_pydict({
                    "block": [name.as_py()] * parts, "part": pa.array(range(parts), pa.int32()),
                    "data": pa.array(sent, pa.binary())})

    return blocks.mapInArrow(run, "block string, part int, data binary")


def build_level(lists: list[tuple[np.ndarray, np.ndarray]], last_bits: int, exact: bool) -> TrieLevel:
    """Add up the (keys, counts) of all blocks. Only n-grams of training texts enter the trie."""
    trained = [(keys[counts > 0], counts[counts > 0]) for keys, counts in lists]
    keys, counts = (np.concatenate(x) for x in zip(*trained))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    counts = np.add.reduceat(counts, first) if len(first) else counts
    return TrieLevel(keys[first], counts if exact else quantised(counts), last_bits)


def answer_blocks(part: pa.Table) -> pa.Table:
    """Answer each block from the trie of all blocks' n-grams.

    Single words are counted exactly, other n-grams have quantised frequencies. The first row
    tells the part's training tokens and distinct words.
    """
    lists, answers, totals = [unpack(d.as_py()) for d in part["data"]], [], None
    for n, level in enumerate(zip(*lists)):
        level = [(np.cumsum(joined(k, np.uint64), dtype=np.uint64), joined(c, np.int64)) for k, c in level]
        trie = build_level(level, WORD_BITS if n < ORDER else 8, exact=n == 0)
        totals = totals or (int(trie.values.sum()), len(trie.values))
        answers.append([planes(trie.find(keys)) for keys, _ in level])
    rest = [0] * (len(lists) - 1)
    return pa.table({"block": part["block"], "part": part["part"], "tokens": pa.array([totals[0], *rest], pa.int64()),
                     "words": pa.array([totals[1], *rest], pa.int64()),
                     "data": pa.array([pack(x) for x in zip(*answers)], pa.binary())})


def score_texts(docs: DataFrame, key: str, text: str, train: str) -> DataFrame:
    """Score every text by a model learned from the rows whose column ``train`` is true.

    ``key`` is a whole number and comes back as ``key``. A text is its words, without
    regard to the case of A to Z, and one end; null counts as empty and has only the end.
    ``score`` is the model's log10 probability of the text. ``base_score`` is that of plain
    smoothed word counts, ``n_known`` the number of tokens seen in training, and
    ``train_tokens`` how many tokens were. Repeated rows are scored, and learned from, each
    time. Without training rows every byte is as likely as any other. An empty table gives an empty table.
    """
    blocks = cut_lineage(split_blocks(docs.select(F.col(key).cast("long"), text, F.coalesce(train, F.lit(False)))))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // PART_BLOCKS)
    answers = cut_lineage(send_ngrams(blocks, parts).groupBy("part").applyInArrow(
        answer_blocks, "block string, part int, tokens long, words long, data binary"))
    tokens, distinct = (n or 0 for n in answers.agg(F.sum("tokens"), F.sum("words")).first())
    scale = np.log10(tokens + 0.5 * (distinct + 1))

    def add_up(own: pa.Table, answers: pa.Table) -> pa.Table:
        keys, block = open_block(own["data"][0].as_py())
        found = [unpack(d.as_py()) for d in answers.sort_by("part")["data"]]
        seen, score = block.scores(list(zip(*found)), tokens, distinct)
        first = np.cumsum(block.lengths) - block.lengths
        by_text = lambda values: np.add.reduceat(values, first)
        return pa.table({
            "key": pa.array(keys, pa.int64()), "n_tokens": pa.array(block.lengths, pa.int64()),
            "n_known": pa.array(by_text((seen > 0).astype(np.int64)), pa.int64()),
            "base_score": by_text(np.log10(seen + 0.5) - scale), "score": by_text(score)})

    return blocks.groupBy("block").cogroup(answers.select("block", "part", "data").groupBy("block")).applyInArrow(
        add_up, "key long, n_tokens long, n_known long, base_score double, score double").withColumn(
        "train_tokens", F.lit(tokens).cast("long"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of them are held out from learning."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs.withColumn("train", ~held_out), "doc_id", "text", "train").select(
        F.col("key").alias("doc_id"), (F.crc32(F.col("key").cast("string")) % 5 == 1).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")
