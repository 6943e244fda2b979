"""Catalog operators: vendor item codes and the factor dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quarter suffixes, newest first.
QUARTER_TAGS = ["_TQ", "_LQ", "_2LQ", "_3LQ"]


def resolve_items(item_catalog: DataFrame) -> DataFrame:
    """One row per item code with its physical columns ordered newest first."""
    name = F.trim("DB_col_name")
    klass = F.lit(len(QUARTER_TAGS) + 1)
    for i, tag in reversed(list(enumerate(QUARTER_TAGS, start=1))):
        klass = F.when(name.contains(tag), F.lit(i)).otherwise(klass)
    keyed = item_catalog.select("Item_Code", "logical_name", "unit",
                                F.struct(klass.alias("k"), name.alias("c")).alias("kc"))
    out = keyed.groupBy("Item_Code").agg(
        F.min("logical_name").alias("logical_name"), F.min("unit").alias("unit"),
        F.array_sort(F.collect_set("kc")).alias("kc"))
    cols = F.transform("kc", lambda x: x["c"])
    return out.select("Item_Code", "logical_name", "unit", cols.alias("columns"),
                      F.size(cols).cast("int").alias("n_columns"))


def search_factors(factor_catalog: DataFrame, keyword: str) -> DataFrame:
    """Factors whose name or any description contains ``keyword`` (case-insensitive),
    with their smallest group, that row's description and their group count."""
    kw = F.lit(keyword.lower())
    hit = F.lower("factor").contains(kw) | F.lower("description").contains(kw)
    per = factor_catalog.groupBy("factor").agg(
        F.max(hit.cast("int")).alias("hit"),
        F.min("factor_group").alias("factor_group"),
        F.min_by("description", "factor_group").alias("description"),
        F.count_distinct("factor_group").alias("n_groups"))
    return per.where("hit = 1").drop("hit")


def factors_in_group(factor_catalog: DataFrame, group: str) -> DataFrame:
    return factor_catalog.where(F.col("factor_group") == group).select("factor").distinct()
