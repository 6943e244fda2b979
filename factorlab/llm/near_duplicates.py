"""Near-duplicate texts by SimHash, linked by pigeonring filtering.

Texts with many word shingles in common get fingerprints that differ in few bits. A
fingerprint is cut into a ring of segments. If two fingerprints differ in no more
bits than allowed, then from some segment on, every chain of consecutive segments
stays within its share of that allowance. Chains of two segments are found by key;
the longer ones weed out candidates before the full distance is taken.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorlab.llm.components import connected_components
from factorlab.session import cut_lineage

BITS = 64


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends.tolist()[min(shingle, len(words)) - 1:]
    hashes = np.array([xxhash.xxh64_intdigest(line[s:e], 42) for s, e in zip(starts, last)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text: str, shingle: int, name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of ``text`` as a signed 64-bit number, replacing a column of that name."""
    kept = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            prints = np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(prints, pa.int64())],
                names=[*kept, name])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), T.StructField(name, T.LongType())]))


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, length) of the segments: one more than the allowed distance."""
    cuts = [round(i * BITS / (distance + 1)) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def near_pairs(prints: DataFrame, distance: int, name: str = "fingerprint") -> DataFrame:
    """Pairs (``a``, ``b``) of different fingerprints in at most ``distance`` bits, from distinct ``prints``.

    With one segment more than differing bits allowed, the first segment of the chain
    that must exist is equal and the first two differ in one bit at most. So each
    fingerprint is listed under its pairs of neighbouring segments, and looked up under
    the same keys and those with one zero bit of the second segment set.
    """
    ring = segments(distance)
    listed, looked_up = [], []
    for i, (first, length) in enumerate(ring):
        second, width = ring[(i + 1) % len(ring)]
        own = ((1 << length) - 1) << first
        mask = own | ((1 << width) - 1) << second
        signed = [int(np.uint64(m).astype(np.int64)) for m in (mask, *(1 << (second + k) for k in range(width)))]
        key = F.col(name).bitwiseAND(F.lit(signed[0]))
        listed.append(F.struct(F.lit(i).alias("at"), key.alias("key")))
        looked_up.append(F.array(F.struct(F.lit(i).alias("at"), key.alias("key")), *(
            F.when(key.bitwiseAND(F.lit(bit)) == 0, F.struct(F.lit(i).alias("at"), key.bitwiseOR(F.lit(bit)).alias("key")))
            for bit in signed[1:])))
    index = prints.select(F.col(name).alias("b"), F.explode(F.array(*listed)).alias("x")).select("b", "x.at", "x.key")
    probes = prints.select(F.col(name).alias("a"), F.explode(F.array_compact(F.flatten(F.array(*looked_up)))).alias("x"))
    pairs = probes.select("a", "x.at", "x.key").join(index, ["at", "key"]).where("a != b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    return pairs.where(_chain_holds(differing, ring, distance)).where(F.bit_count(differing) <= distance).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _chain_holds(differing: Column, ring: list[tuple[int, int]], distance: int) -> Column:
    """Whether the chains of three and more segments from segment ``at`` on stay within their shares."""
    counts = F.array(*(F.bit_count(F.shiftrightunsigned(differing, first).bitwiseAND(F.lit((1 << length) - 1)))
                       for first, length in ring))
    holds = F.lit(True)
    for n in range(3, len(ring)):
        chain = sum((F.get(counts, F.pmod(F.col("at") + k, F.lit(len(ring)))) for k in range(n)), F.lit(0))
        holds &= chain <= n * distance // len(ring)
    return holds


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """One row per document: its key, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key reachable over links between fingerprints that
    differ in at most ``distance`` bits. Equal fingerprints are linked first and searched
    once. Null, empty and blank texts have fingerprint 0 and link like any other. An empty
    table gives an empty table.
    """
    marked = cut_lineage(add_fingerprints(docs.select(key, text), text, shingle).select(key, "fingerprint"))
    prints = cut_lineage(marked.groupBy("fingerprint").agg(F.min(key).alias("first")))
    pairs = near_pairs(prints.select("fingerprint"), distance)
    first = [prints.select(F.col("fingerprint").alias(c), F.col("first").alias(f"first_{c}")) for c in "ab"]
    links = pairs.join(first[0], "a").join(first[1], "b")
    found = connected_components(links, "first_a", "first_b")
    named = prints.join(found, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
