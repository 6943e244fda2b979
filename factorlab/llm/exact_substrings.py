"""Remove passages that stand anywhere else in the corpus, found by a distributed suffix sort.

Two equal strings of the given length hold the same anchor: the sub-string in them
with the smallest hash. So only suffixes that start at anchors need to be sorted, and
only at anchors that occur twice. The strings around one anchor for which it is the
anchor overlap, so they travel as one. Blocks of documents send such suffixes as
front-coded sorted runs; loser trees merge the runs of all blocks and leave the prefix
that neighbours share. From it and the bytes in front of the anchor follows, for
each string, whether it occurs again.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.suffix_runs import front_code, merge_runs, pack, read_run, unpack
from factorlab.session import cut_lineage

#: Bytes of text after which a block of documents is closed.
BLOCK_BYTES = 16_000_000
ODD = 0xBF58476D1CE4E5B9
#: The bits that hold a place in a text.
PLACE = np.uint64((1 << 31) - 1)


def mixed(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, place, first, last): each anchor and the first and last string start that it stands for."""
    if len(data) < length:
        nothing = np.zeros(0, np.int64)
        return nothing.astype(np.uint64), nothing, nothing, nothing
    size = 1 << max(0, (length // 3).bit_length() - 1)  # bytes of an anchor, a power of two
    hashes, width = mixed((data.astype(np.uint64) + np.uint64(1)) * np.uint64(ODD)), 1
    while width < size:
        hashes = mixed(hashes[:-width] * np.uint64(ODD + 2 * width) + hashes[width:])
        width *= 2
    # The place stands in the low bits, so of equal hashes the leftmost is the smallest.
    least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    inside, width = length - size + 1, 1
    while width * 2 <= inside:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if rest := inside - width:
        least = np.minimum(least[:-rest], least[rest:])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    place = (least[first] & PLACE).astype(np.int64)
    return hashes[place], place, first, last


def repeated_strings(fronts: list[bytes], shared: np.ndarray, low: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes from anchors on: the least and most bytes before the anchor from which a string starts
    that another row has too, or -1.

    ``fronts`` are the bytes before each anchor; a row's strings start from ``low`` of them to all of them before
    it. ``shared`` is the prefix that each suffix shares with the one before.
    """
    high = np.array([len(f) for f in fronts])
    least, most = np.full(len(fronts), -1), np.full(len(fronts), -1)
    data, ends = np.frombuffer(b"".join(fronts), np.uint8), np.cumsum(high)
    front = np.zeros(len(fronts), np.uint64)
    for before in range(int(high.max(initial=-1)) + 1):
        if before:
            longer = np.flatnonzero(high >= before)
            front[longer] = mixed(front[longer] * np.uint64(ODD) + data[ends[longer] - before] + np.uint64(1))
        rows = np.flatnonzero((low <= before) & (high >= before))
        if not len(rows):
            continue
        # Rows with the same number have the same bytes from the anchor to the end of the string.
        behind = np.cumsum(shared < length - before)[rows].astype(np.uint64)
        key = front[rows] ^ mixed(behind * np.uint64(ODD))
        order = np.argsort(key)
        same = np.concatenate([[False], key[order[1:]] == key[order[:-1]], [False]])
        again = rows[order[same[1:] | same[:-1]]]
        most[again] = before
        least[again] = np.where(least[again] < 0, before, least[again])
    return least, most


class Block:
    """The different texts of a block and their anchors, in an order that depends on the texts alone."""

    def __init__(self, texts: Iterable[bytes], length: int, parts: int):
        counts = Counter(texts)
        self.length, self.texts = length, sorted(counts)
        found = [anchors(np.frombuffer(t, np.uint8), length) for t in self.texts]
        self.edges = np.cumsum([0, *(len(f[0]) for f in found)])
        self.text = np.repeat(np.arange(len(found)), np.diff(self.edges))
        self.copies = np.array([counts[t] for t in self.texts], np.int64)[self.text]
        self.hash, self.place, self.first, self.last = (np.concatenate([f[i] for f in found]) for i in range(4))
        self.part = (self.hash % np.uint64(parts)).astype(np.int64)

    def hashes(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct anchors of one part, and whether each occurs twice in this block."""
        own = self.part == part
        found, where = np.unique(self.hash[own], return_inverse=True)
        return found, np.bincount(where, self.copies[own], len(found)) > 1

    def suffixes(self, repeated: np.ndarray) -> tuple[np.ndarray, list[tuple[bytes, bytes]], np.ndarray]:
        """The anchors with a hash in ``repeated``; their distinct (suffix, bytes in front), sorted; and which is whose."""
        rows = np.flatnonzero(np.isin(self.hash, repeated))
        texts, length = self.texts, self.length
        each = [(texts[t][p:b + length], texts[t][a:p]) for t, p, a, b in zip(
            *(x[rows].tolist() for x in (self.text, self.place, self.first, self.last)))]
        kept = sorted(set(each))
        number = {x: i for i, x in enumerate(kept)}
        return rows, kept, np.array([number[x] for x in each], np.int64)


#: ``kind`` 0: a text; 1: hashes or which of them repeat; 2: a run of suffixes or where their strings repeat.
SCHEMA = pa.schema([("block", pa.string()), ("part", pa.int32()), ("kind", pa.int32()), ("key", pa.int64()),
                    ("data", pa.binary())])
COLUMNS = "block string, part int, kind int, key long, data binary"


def table(block: list[str] | str, part: list[int], kind: int, data: list[bytes], key: list[int] | None = None) -> pa.Table:
    names = [block] * len(data) if isinstance(block, str) else block
    return pa.table([names, part, [kind] * len(data), key or [None] * len(data), data], schema=SCHEMA)


def split_blocks(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """Blocks of (key, text): a row for each text, and one for each part with the hashes of its anchors."""
    def close(keys: list[int], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        name, block = uuid.uuid4().hex, Block(texts, length, parts)
        for at in range(0, len(texts), 2000):
            some = [pack(t) for t in texts[at:at + 2000]]
            yield from table(name, [None] * len(some), 0, some, keys[at:at + 2000]).to_batches()
        yield from table(name, list(range(parts)), 1, [pack(block.hashes(p)) for p in range(parts)]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size = [], [], 0
        for batch in batches:
            for key, text in zip(*batch.columns):
                keys.append(key.as_py())
                texts.append((text.as_py() or "").encode("utf-8", "replace"))
                size += len(texts[-1]) + 100
                if size >= BLOCK_BYTES:
                    yield from close(keys, texts)
                    keys, texts, size = [], [], 0
        if keys:
            yield from close(keys, texts)

    return docs.mapInArrow(run, COLUMNS)


def find_repeated(part: pa.Table) -> pa.Table:
    """For each block's hashes in one part, the ones that occur twice or more over all blocks."""
    lists = [unpack(d.as_py()) for d in part["data"]]
    found, where = np.unique(np.concatenate([h for h, _ in lists]), return_inverse=True)
    again = found[np.bincount(where, np.concatenate([1 + twice for _, twice in lists]), len(found)) > 1]
    answers = [pack(h[np.isin(h, again)]) for h, _ in lists]
    return table(part["block"].to_pylist(), part["part"].to_pylist(), 1, answers)


def merge_part(part: pa.Table, length: int) -> pa.Table:
    """Merge the runs of all blocks in one part, and tell each block where strings of its suffixes repeat."""
    runs = [unpack(d.as_py()) for d in part["data"]]
    merged = list(merge_runs([read_run(*coded) for coded, _, _ in runs]))
    run, place, shared = (np.array(x, np.int64) for x in zip(*merged))
    fronts = [f for _, fronts, _ in runs for f in fronts]
    starts = np.cumsum([0, *(len(fronts) for _, fronts, _ in runs)])
    row = starts[run] + place
    sizes = np.concatenate([sizes for _, _, sizes in runs])[row]
    least, most = repeated_strings([fronts[r] for r in row.tolist()], shared, length - sizes, length)
    out = np.empty((2, len(row)), np.int16 if length < 30_000 else np.int64)
    out[:, row] = least, most
    answers = [pack(out[:, a:b]) for a, b in zip(starts, starts[1:])]
    return table(part["block"].to_pylist(), part["part"].to_pylist(), 2, answers)


def remove_repeats(docs: DataFrame, key: str, text: str, length: int = 200) -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, ``kept`` (binary) and ``spans`` of removed (start, end).

    A text is its UTF-8 bytes; null is empty. Every byte goes that lies in a string of
    ``length`` bytes which also starts anywhere else, in the same text or another. All
    strings are judged on the texts as they came, so no copy of a passage stays. Repeated
    rows are copies of each other. ``key`` is a whole number, and the column comes back as
    ``key``. An empty table gives an empty table.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = cut_lineage(split_blocks(docs.select(F.col(key).cast("long"), text), length, parts))
    texts = blocks.where("kind = 0")

    def open_block(rows: pa.Table, answers: pa.Table) -> tuple[list[bytes], Block, tuple]:
        own = [unpack(d.as_py()) for d in rows["data"]]
        block = Block(own, length, parts)
        repeated = [unpack(d.as_py()) for d, kind in zip(answers["data"], answers["kind"]) if kind.as_py() == 1]
        return own, block, block.suffixes(np.concatenate(repeated))

    def send(rows: pa.Table, answers: pa.Table) -> pa.Table:
        _, block, (anchor, kept, number) = open_block(rows, answers)
        part = np.zeros(len(kept), np.int64)
        part[number] = block.part[anchor]
        used, runs = np.unique(part), []
        for p in used:
            own = [kept[i] for i in np.flatnonzero(part == p)]
            runs.append(pack((front_code([s for s, _ in own]), [f for _, f in own], np.array([len(s) for s, _ in own]))))
        return table(rows["block"][0].as_py(), used.tolist(), 2, runs)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own, block, (anchor, kept, number) = open_block(rows, answers)
        part = np.zeros(len(kept), np.int64)
        part[number] = block.part[anchor]
        least, most = np.full(len(kept), -1), np.full(len(kept), -1)
        for p, kind, data in zip(answers["part"], answers["kind"], answers["data"]):
            if kind.as_py() == 2:
                least[part == p.as_py()], most[part == p.as_py()] = unpack(data.as_py())
        # What this block itself holds twice repeats as a whole.
        twice = np.bincount(number, block.copies[anchor], len(kept)) > 1
        low = np.where(twice[number], block.place[anchor] - block.last[anchor], least[number])
        high = np.where(twice[number], block.place[anchor] - block.first[anchor], most[number])
        hit = low >= 0
        start, end = block.place[anchor][hit] - high[hit], block.place[anchor][hit] - low[hit] + length
        where = block.text[anchor][hit]
        edges = np.searchsorted(where, np.arange(len(block.texts) + 1))
        found = {t: _join_spans(start[a:b], end[a:b]) for t, a, b in zip(block.texts, edges, edges[1:])}
        return pa.table({
            "key": rows["key"], "n_bytes": pa.array([len(t) for t in own], pa.int64()),
            "kept": pa.array([_outside(t, found[t]) for t in own], pa.binary()),
            "spans": pa.array([[{"start": a, "end": b} for a, b in found[t]] for t in own],
                              pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    repeated = cut_lineage(blocks.where("kind = 1").groupBy("part").applyInArrow(find_repeated, COLUMNS))
    runs = texts.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(send, COLUMNS)
    marks = runs.groupBy("part").applyInArrow(lambda part: merge_part(part, length), COLUMNS)
    return texts.groupBy("block").cogroup(marks.unionByName(repeated).groupBy("block")).applyInArrow(
        cut, "key long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>")


def _join_spans(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Unite overlapping and touching spans."""
    if not len(start):
        return []
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
    return list(zip(start[new].tolist(), end[np.append(new[1:], len(start)) - 1].tolist()))


def _outside(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing all repeated passages of 200 bytes leaves of each document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(docs, "doc_id", "text").select(
        F.col("key").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
