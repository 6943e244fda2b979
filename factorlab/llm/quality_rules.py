"""Quality rules: word statistics of a document and lines that a host repeats across its documents.

A host prints the same menu, notice or footer on many pages. Such a line says
nothing about the page it stands on. The operator counts in how many different
documents of a host each line occurs, removes lines above the limit, and rejects
documents of which too little is left.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlab.llm.text import BLANK_RUN, BLANKS, let, without, words
from factorlab.session import cut_lineage

SYMBOLS = "#*$%&|<>"
#: At most so many removed lines are sent to every task; a larger table is joined by host.
BROADCAST_LINES = 5_000_000
#: Into so many groups a host's removed lines are dealt, so that a look-up does not pass through all of them.
GROUPS = 1024


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and spacing; null for a line without a word."""
    plain = F.btrim(line, F.lit(BLANKS))
    return F.when(F.length(plain) > 0, F.xxhash64(F.regexp_replace(F.lower(plain), BLANK_RUN, " ")))


def line_group(line: Column) -> Column:
    return F.pmod(line, F.lit(GROUPS)).cast("int")


def repeated_lines(docs: DataFrame, text: str, host: str, max_documents: int) -> DataFrame:
    """For each host, the keys of the lines that stand in too many of its documents, by ``line_group``.

    Equal texts count as one document, so that copies of a page do not make its
    lines look like boilerplate. A host without a name is a host like any other.
    """
    each = docs.select(
        F.col(host).alias("host"), F.xxhash64(text).alias("content"),
        F.array_distinct(F.transform(F.split(text, "\n"), line_key)).alias("lines"))
    seen = each.select("host", "content", F.explode("lines").alias("line")).where("line is not null").distinct()
    lines = seen.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents)
    groups = lines.groupBy("host", line_group(F.col("line")).alias("group")).agg(F.collect_list("line").alias("lines"))
    return groups.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("group", "lines"))).alias("lines"),
                                      F.sum(F.size("lines")).alias("n"))


def count_repeated_words(word: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more in the array ``word``."""
    windows = F.when(F.size(word) > 2, F.transform(
        F.sequence(F.lit(0), F.size(word) - 3),
        lambda i: F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2))))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda at, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, j: (F.get(ordered, j - 1)["hash"] == x["hash"])
                         | (F.get(ordered, j + 1)["hash"] == x["hash"]))
        return let(F.sort_array(F.transform(again, lambda x: x["at"])), covered)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(ordered, repeated)).otherwise(0)

    return F.coalesce(let(windows, count), F.lit(0))


def apply_quality_rules(docs: DataFrame, text: str = "text", host: str = "source", max_documents: int = 20,
                        min_left: float = 0.3, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Judge every document and add the columns the verdict rests on.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    describe the text as it came. ``base_failed`` is true for fewer than ``min_words``
    words or a share of repeated words above ``max_repeated``. ``clean_text`` lacks the
    lines that stand in more than ``max_documents`` of the host's documents, however many
    it has. ``kept`` is false if ``base_failed``, or if less than ``min_left`` of the words
    remain.

    Null and blank texts have no words and fail. Any other columns pass through; the
    names above replace columns of the same name. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    removed = cut_lineage(repeated_lines(docs, text, host, max_documents))
    few = (removed.agg(F.sum("n")).first()[0] or 0) <= BROADCAST_LINES
    removed = removed.select(F.col("host").alias("__host"), F.col("lines").alias("__removed"))
    if few:
        removed = F.broadcast(removed)
    judged = docs.join(removed, F.col(host).eqNullSafe(F.col("__host")), "left").drop("__host")
    full = F.coalesce(F.col(text), F.lit(""))
    found = let(words(full), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), count_repeated_words(w).cast("long").alias("n_repeat_words")))
    with_word = F.filter(F.split(full, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)

    def is_removed(key: Column) -> Column:
        return F.coalesce(F.array_contains(F.try_element_at("__removed", line_group(key)), key), F.lit(False))

    clean = F.when(F.col("__removed").isNull(), F.col(text)).otherwise(F.array_join(F.filter(
        F.split(text, "\n"),
        lambda line: ~let(line_key(line), is_removed)), "\n"))
    judged = judged.withColumns({
        "__found": found,
        "word_chars": F.length(without(full, BLANKS)).cast("long"),
        "n_symbols": (F.length(full) - F.length(without(full, SYMBOLS))).cast("long"),
        "n_dup_lines": let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "clean_text": clean,
    })
    judged = judged.withColumns({"n_words": F.col("__found.n_words"), "n_repeat_words": F.col("__found.n_repeat_words")})
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.when(F.col("__removed").isNull(), F.col("n_words")).otherwise(F.size(words(F.col("clean_text"))))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= min_left * F.col("n_words")))
            .drop("__found", "__removed"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics and the verdict for every document of ``documents``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
