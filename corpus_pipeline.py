"""From raw documents to encoded training texts, in five stages.

Each stage takes what the one before it kept. ``run`` writes every stage's result
below the shared checkpoint folder, so a lost executor costs one stage at most.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/encoded")
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.exact_substrings import remove_repeats
from factorlab.llm.mixing import mix_sources
from factorlab.llm.near_duplicates import near_duplicates
from factorlab.llm.quality_rules import apply_quality_rules
from factorlab.llm.sentence_pieces import encode_texts
from factorlab.llm.text import count_words
from factorlab.session import checkpoint_root

#: Weights that the sources take in turn, in order of their names.
WEIGHTS = [5, 2, 1]


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text and its length in characters."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out boilerplate lines, and documents that fail the quality rules."""
    judged = apply_quality_rules(docs).where("kept")
    return with_text(judged, F.col("clean_text")).select(docs.columns)


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with ``__row``, a hash of all their columns: rows that differ have different keys, whatever their ids."""
    return docs.withColumn("__row", F.xxhash64(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicates, keep one.

    Rows count, not ids: documents without an id, or with the same one, are told apart.
    Null and blank texts are near-duplicates of each other. An empty table stays empty.
    """
    rows = keyed(docs)
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__row")).distinct()
    return rows.join(first, "__row").dropDuplicates(["__row"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere too, and documents of which nothing is left.

    A character that is cut in two becomes the replacement character. Rows count, not
    ids, as for near-duplicates. An empty table stays empty.
    """
    rows = keyed(docs)
    # Equal rows have equal texts, of which the same is left.
    left = remove_repeats(rows, "__row", "text").where(F.octet_length("kept") > 0).dropDuplicates(["key"]).select(
        F.col("key").alias("__row"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
    return with_text(rows.drop("text").join(left, "__row"), F.col("text")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that the sources' words match their weights; some come several times."""
    mixed = mix_sources(docs, "doc_id", "source", count_words(F.col("text")), WEIGHTS).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the ids of each text's pieces."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, "text", model).drop("decoded")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, data_dir)
