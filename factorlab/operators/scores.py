"""Model score panels and score-based selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_score(col: str = "score"):
    """The score when it is neither null nor NaN."""
    return F.when(~F.isnan(col), F.col(col))


def score_panel(model_scores: DataFrame, model: str) -> DataFrame:
    """(Dates, Symbol, score, n_scored) of one model; NaN becomes null."""
    s = model_scores.where(F.col("model") == F.lit(model)).select(
        "Dates", "Symbol", valid_score().alias("score"))
    return s.withColumn("n_scored", F.count("score").over(Window.partitionBy("Dates")))


def scored(model_scores: DataFrame, model: str) -> DataFrame:
    """Rows of one model with a usable (non-null, non-NaN) score."""
    return (model_scores.where(F.col("model") == F.lit(model))
            .select("Dates", "Symbol", valid_score().alias("score"))
            .where(F.col("score").isNotNull()))
