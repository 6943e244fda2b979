"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs, then a Hadamard transform, three times) turns
a unit vector; its hash is the signed axis that is nearest. Several rotations make
several tables. A query looks into the buckets of its nearest axes in each table, and
what it finds there is ranked by exact inner products.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.llm.vectors import for_each_length, usable
from factorlab.session import cut_lineage

#: Vectors of a bucket that one task compares at a time, and queries likewise.
BLOCK = 4096


def rotate(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """The vectors after the pseudo-rotation of ``table``; their length is padded to a power of two."""
    size = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    random = np.random.default_rng([seed, table])
    for _ in range(3):
        out *= random.choice((-1.0, 1.0), size)
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def _buckets(rows: DataFrame, tables: int, axes: int, seed: int) -> DataFrame:
    """Each (id, vector) once for each table and each of its nearest ``axes``."""
    def run(batches):
        for batch in batches:
            vectors = np.stack(batch["vector"].to_list())
            for table in range(tables):
                turned = rotate(vectors, table, seed)
                turned = np.hstack([turned, -turned])
                nearest = np.argsort(-turned, axis=1, kind="stable")[:, :axes]
                n = nearest.shape[1]
                yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), n), "vector": np.repeat(batch["vector"].to_numpy(), n),
                                    "bucket": table * turned.shape[1] + nearest.ravel()})

    return rows.mapInPandas(run, "id long, vector array<double>, bucket long")


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of ``rows`` for each query, without the query itself."""
    found = []
    if len(queries) and len(rows):
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"].to_list())
        for at in range(0, len(queries), BLOCK):
            own, turned = queries["id"].to_numpy()[at:at + BLOCK], np.stack(queries["vector"].to_list()[at:at + BLOCK])
            scores = turned @ vectors.T
            scores[own[:, None] == ids[None, :]] = -np.inf
            n = min(k, len(ids))
            least = np.partition(scores, len(ids) - n, axis=1)[:, len(ids) - n]
            # Matrix products may round equal sums differently: take what is as good but for
            # rounding, and sum each of those products in the same order.
            q, r = np.nonzero((scores >= least[:, None] - 1e-9 * np.abs(least[:, None])) & (scores > -np.inf))
            exact = (turned[q] * vectors[r]).sum(axis=1)
            order = np.lexsort((ids[r], -exact, q))
            q, r, exact = q[order], r[order], exact[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            found.append(pd.DataFrame({"query_id": own[q], "vec_id": ids[r], "score": exact})[place < k])
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _search(queries: DataFrame, rows: DataFrame, k: int, tables: int, probes: int, seed: int) -> DataFrame:
    """The ``k`` best rows that each query finds in the buckets of its ``probes`` nearest axes per table."""
    listed = _buckets(rows, tables, 1, seed)
    # Full buckets are cut into blocks, and each query goes to all blocks of a bucket.
    blocks = cut_lineage(listed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    listed = listed.join(F.broadcast(blocks), "bucket").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    asked = _buckets(queries, tables, probes, seed).join(F.broadcast(blocks), "bucket").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = asked.groupBy("bucket", "block").cogroup(listed.groupBy("bucket", "block")).applyInPandas(
        lambda q, r: _best(q, r, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: Column, key: str, vector: str, k: int = 20, tables: int = 6,
                       probes: int = 16, seed: int = 0) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the nearest rows for each row that ``queries`` selects.

    Nearest is the largest inner product of the vectors as they are, ties going to the
    smaller key. All rows but the query's own are candidates, if their vectors are as long
    as the query's. Vectors that are null, zero, or hold null or non-finite parts take no
    part. Rows with the same key are one row and its copies: none is found by another. A
    query that finds fewer than ``k`` rows in its buckets is compared with all rows, so
    small tables give all they have. An empty table gives an empty table.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          queries.alias("asked")).where(usable(F.col("vector")))
    return for_each_length(rows, "vector", lambda own, length: _nearest(own, length, k, tables, probes, seed))


def _nearest(rows: DataFrame, length: int, k: int, tables: int, probes: int, seed: int) -> DataFrame:
    """The neighbours among vectors of one length."""
    asked, rows = rows.where("asked").drop("asked"), rows.drop("asked")
    best = cut_lineage(_search(asked, rows, k, tables, probes, seed))
    full = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = cut_lineage(asked.join(full, "id", "left_anti"))
    if not short.isEmpty():
        again = _search(short, rows, k, 1, 2 << int(length - 1).bit_length(), seed)
        best = best.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(again)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, "vec_id", "embedding")
