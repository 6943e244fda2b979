"""Deal rows into shards of equal length that all have the mixture of the whole table.

Within each source the rows are put into a random order that depends on the seed
alone. A row's fractional rank says how far through its source it stands. Sorted by
that fraction, any stretch of the table holds the sources in proportion, so equal
cuts give shards that each match the mixture.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.ranking import running_total
from factorlab.llm.text import text_bytes
from factorlab.session import cut_lineage

#: Buckets into which a source, and then the interleaved table, is cut for ranking.
BUCKETS = 4096


def shard_rows(rows: DataFrame, key: str, source: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard from 0 without gaps.

    Shard lengths differ by at most one row, and so does each source's part of them
    (give or take one for every source that ties). ``rows`` should be narrow: all its
    columns are shuffled. Null sources form a source of their own; equal keys are
    ordered by their remaining columns. An empty table gives an empty table.
    """
    lead = F.xxhash64(F.lit(seed), F.col(key))
    rest = [F.col(c) for c in rows.columns if c not in (key, source)]
    shuffled = rows.withColumns({"__lead": lead, "__bucket": F.pmod(F.shiftright(lead, 32), F.lit(BUCKETS))})
    ranked = running_total(shuffled, [source], "__bucket", [F.col("__lead"), F.col(key), *rest], F.lit(1), "__rank")
    sizes = rows.groupBy(F.col(source).alias("__source")).agg(F.count("*").alias("__size"))
    ranked = ranked.join(sizes, F.col(source).eqNullSafe(F.col("__source"))).withColumn(
        "__fraction", (F.col("__rank") + 0.5) / F.col("__size"))
    ranked = cut_lineage(ranked.withColumn("__bucket", F.floor(F.col("__fraction") * BUCKETS))
                         .drop("__source", "__size", "__rank"))
    placed = running_total(ranked, [], "__bucket", [F.col("__fraction"), F.col("__lead"), F.col(key), *rest],
                           F.lit(1), "__place")
    total = ranked.count()
    return (placed.withColumn("shard", F.expr(f"(__place * {shards}L + {shards - 1}L) div {max(total, 1)}L"))
            .withColumn("slot", F.col("__place") - F.expr(f"(shard * {max(total, 1)}L) div {shards}L"))
            .withColumn("shard", F.col("shard").cast("int"))
            .drop("__lead", "__bucket", "__fraction", "__place"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal ``documents`` into 24 shards whose row counts differ by at most one."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    rows = docs.select("doc_id", "source", (text_bytes(F.col("text")) + 8).alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_rows(rows, "doc_id", "source", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
