"""Mix sources to target weights by systematic sampling.

Every document of a source is expected to be taken equally often. Those
expectations are summed up along the source, one random offset is added, and a
document is emitted once for each whole number that the sum passes at it. Since
documents stand in order of size, long and short ones are taken in proportion and
the words taken come near the target.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.llm.ranking import running_total
from factorlab.llm.text import count_words

#: One copy, in the whole-number units in which expectations are summed.
COPY = 1 << 24
#: Buckets per size class and source, so that no task orders a large source alone.
SPREAD = 64


def source_targets(sizes: DataFrame, source: str, size: str, weights: list[float], most: float) -> DataFrame:
    """One row per source with its ``__size`` and ``__target``.

    Sources in code-point order, null last, take the ``weights`` in turn and share the
    sum of all sizes. No target exceeds ``most`` times its source's size: the excess
    goes to the others by weight. Sources that reach their limit are those with the
    least room per weight, so one pass in that order finds the common level.
    """
    totals = sizes.groupBy(F.col(source).alias("__source")).agg(F.sum(size).alias("__size"))
    place = F.row_number().over(Window.orderBy(F.col("__source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(place, F.lit(len(weights))))
    limited = totals.withColumn("__weight", weight).withColumn("__room", most * F.col("__size") / F.col("__weight"))
    order = Window.orderBy("__room", F.col("__source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("__size").over(everything) - most * F.coalesce(F.sum("__size").over(before), F.lit(0))) / F.sum(
        "__weight").over(onwards)
    # The level fits once the source at hand has room for it; it then holds for all that follow.
    common = F.min(F.when(F.col("__level") <= F.col("__room"), F.struct("__room", "__level"))).over(everything)["__level"]
    return limited.withColumn("__level", level).select(
        "__source", "__size",
        F.least(most * F.col("__size"), F.coalesce(common * F.col("__weight"), most * F.col("__size")))
        .cast("double").alias("__target"))


def mix_sources(docs: DataFrame, key: str, source: str, size: Column, weights: list[float], most: float = 3.0,
                seed: int = 0) -> DataFrame:
    """Add how many ``copies`` (0 to ``most``, a whole number) of each document the mix takes.

    Also adds the document's ``size``, and its source's ``source_size`` and ``target``.
    Columns of these names are replaced. Null sources form one source. A source of size
    0 has target 0 and is not taken. Equal keys are interchangeable. Reruns with the
    same seed take the same documents. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    sized = docs.withColumn("size", size)
    targets = source_targets(sized, source, "size", weights, most)
    rate = F.when(F.col("__size") > 0, F.floor(F.col("__target") / F.col("__size") * COPY)).otherwise(0).cast("long")
    sized = sized.join(targets.withColumn("__rate", rate), F.col(source).eqNullSafe(F.col("__source")))
    lead = F.xxhash64(F.lit(seed), F.col(key))
    octave = F.floor(F.log2(F.col("size") + 1) * 4)
    sized = sized.withColumns({"__lead": lead, "__bucket": octave * SPREAD + F.pmod(lead, F.lit(SPREAD))})
    summed = running_total(sized, [source], "__bucket", [F.col("size"), F.col("__lead"), F.col(key)],
                           F.col("__rate"), "__sum")
    start = F.col("__sum") + F.pmod(F.xxhash64(F.lit(seed + 1), F.col(source)), F.lit(COPY))
    return (summed.withColumn("__start", start)
            .withColumn("copies", F.expr(f"(__start + __rate) div {COPY}L - __start div {COPY}L"))
            .withColumns({"source_size": F.col("__size").cast("long"), "target": F.col("__target")})
            .drop("__source", "__size", "__target", "__rate", "__lead", "__bucket", "__sum", "__start"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of ``documents`` that a mix with weights 5, 2, 1 over the sources takes."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_sources(sizes, "doc_id", "source", F.col("size"), [5, 2, 1]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
