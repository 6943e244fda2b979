"""Vectors as short codes: each part of a vector becomes the number of the nearest entry in a codebook.

All arithmetic is in whole numbers and exact. Fast matrix products exist for floating
point only, so integers are broken into limbs that are small enough for every sum of
products to stay below 2^53; the products of the limbs are put together again as 64-bit
integers. Distances are therefore never rounded, and the first of equally near entries wins.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.vectors import finite, for_each_length
from factorlab.session import cut_lineage

#: Whole numbers beyond this are taken as this, so that sums of squared distances fit 64 bits.
LIMIT = 1 << 28


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole numbers as floating-point limbs of ``bits`` bits, lowest first; the last one carries the sign."""
    out = []
    while len(values) and (values.min(initial=0) < -(1 << bits) or values.max(initial=0) >= 1 << bits):
        out.append((values & ((1 << bits) - 1)).astype(float))
        values = values >> bits
    return [*out, values.astype(float)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for 64-bit integers whose result fits 64 bits, by floating-point products without rounding."""
    bits = (53 - max(1, a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    low, high = limbs(a, bits), limbs(b, bits)
    for i, x in enumerate(low):
        for j, y in enumerate(high):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first of its nearest codebook entries, and the squared distance to it."""
    far = (book * book).sum(axis=1) - 2 * exact_product(rows, book)
    code = far.argmin(axis=1)
    return code, (rows * rows).sum(axis=1) + far[np.arange(len(rows)), code]


def split(vectors: pd.Series, parts: int) -> np.ndarray:
    """(part, row, place): the parts of the vectors; zeros fill up what is missing to equal parts."""
    x = np.stack(vectors.to_list()).astype(np.int64)
    width = -(-x.shape[1] // parts)
    return np.pad(x, ((0, 0), (0, width * parts - x.shape[1]))).reshape(len(x), parts, width).swapaxes(0, 1)


def improve(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the rounded-down mean of what is nearest to it."""
    parts, _, width = books.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for p, own in enumerate(split(batch["x"], parts) if len(batch) else ()):
                code, _ = nearest_entries(own, books[p])
                np.add.at(total[p], code, own)
                count[p] += np.bincount(code, minlength=books.shape[1])
        p, entry = np.nonzero(count)
        if len(p):
            yield pd.DataFrame({"part": p, "entry": entry, "n": count[p, entry], "total": list(total[p, entry])})

    sums = rows.mapInPandas(run, "part int, entry int, n long, total array<long>").groupBy("part", "entry").agg(
        F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)])
    new = books.copy()
    for part, entry, n, *total in sums.collect():  # one row an entry
        new[part, entry] = np.array(total, np.int64) // n
    return new


def _encode(rows: DataFrame, parts: int, entries: int, rounds: int) -> DataFrame:
    """Codes for vectors of one length."""
    first = rows.orderBy(F.asc_nulls_last("key"), "x").limit(entries).select("x").toPandas()["x"]
    if first.empty:
        return rows.select("key", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error"),
                           F.lit(None).cast("string").alias("codebooks"), "kept")
    books = split(first, parts)
    for _ in range(rounds):
        books = improve(rows, books)
    books_text = ",".join(map(str, books.ravel().tolist()))
    digest = hashlib.sha256(books_text.encode()).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = [nearest_entries(own, books[p]) for p, own in enumerate(split(batch["x"], parts))]
                yield pd.DataFrame({"key": batch["key"], "code": list(np.stack([c for c, _ in found], axis=1).astype(np.int32)),
                                    "error": sum(e for _, e in found), "codebooks": digest, "kept": batch["kept"]})

    kept = rows.schema["kept"].dataType.simpleString()
    return rows.select("key", "x", "kept").mapInPandas(
        run, f"key long, code array<int>, error long, codebooks string, kept {kept}")


def encode_vectors(vectors: DataFrame, key: str, vector: str, keep: Column | None = None, scale: int = 1024, parts: int = 4,
                   entries: int = 256, rounds: int = 4) -> DataFrame:
    """(``key``, ``code``, ``error``, ``codebooks``, ``kept``): each vector as one codebook entry for each of its parts.

    Each number becomes a whole one, ``floor(scale * x)``, within plus and minus ``LIMIT``.
    The codebooks start as the parts of the ``entries`` vectors with the smallest keys. In
    each round every part goes to the nearest entry, the first of equally near ones, and
    each entry becomes the mean of its parts, rounded down; one without parts stays.
    ``error`` is the squared distance to the entries, ``codebooks`` the SHA-256 of all their
    numbers, ``kept`` the column given as ``keep``.

    Vectors that are null or hold null or non-finite numbers are left out. Each vector
    length has its own codebooks. Repeated rows and keys count as often as they come. Fewer
    rows than ``entries`` make a smaller codebook; an empty table gives an empty table.
    """
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("long"))
    rows = cut_lineage(vectors.where(finite(F.col(vector))).select(
        F.col(key).cast("long").alias("key"), whole.alias("x"), (F.lit(None) if keep is None else keep).alias("kept")))
    return for_each_length(rows, "x", lambda own, _: _encode(own, parts, entries, rounds))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` in four bytes, with its error and that of all vectors with its label."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    codes = cut_lineage(encode_vectors(vectors, "vec_id", "embedding", F.col("label")))
    labels = codes.groupBy(F.col("kept").alias("label")).agg(F.sum("error").alias("label_error"))
    code = F.concat_ws("", F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    return codes.join(labels, F.col("kept").eqNullSafe(F.col("label"))).select(
        F.col("key").alias("vec_id"), code.alias("code"), "error", "label_error", F.col("codebooks").alias("codebooks_sha256"))
