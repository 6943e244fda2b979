"""Benchmark-aware weights: the best score within bounds, and repair of weights that contradict the scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions.expr import safe_div
from factorlab.operators.asof import asof_fill
from factorlab.operators.calendar import calendar_table
from factorlab.operators.linear_program import best_weights
from factorlab.operators.scores import scored
from factorlab.plans.attribution import active_table
from factorlab.plans.construction import group_bounds_table, stock_bounds_table
from factorlab.plans.cross_section import member_groups
from factorlab.plans.scores import condition_score_table
from factorlab.plans.timeseries import period_return_table
from factorlab.sources.tables import Tables


def bands(stocks: pd.DataFrame) -> list[tuple[np.ndarray, float, float]]:
    """The sector and size groups of one date's stocks with their least and largest weight."""
    groups = []
    for name in ("sector", "size_class"):
        for value, own in stocks.groupby(name):
            groups.append(((stocks[name] == value).to_numpy(), own[f"{name}_lo"].iloc[0], own[f"{name}_hi"].iloc[0]))
    return groups


def best_score(stocks: pd.DataFrame) -> pd.DataFrame:
    """Solve one date: its stocks with bounds, score, and the bands of their sector and size group."""
    score, lower, upper = (stocks[c].to_numpy(float) for c in ("score", "lower", "upper"))
    weights = best_weights(score, lower, upper, stocks["b"].sum(), bands(stocks))
    value = None if weights is None else float(score @ weights)
    return pd.DataFrame({"Dates": [stocks["Dates"].iloc[0]], "status": ["infeasible" if value is None else "optimal"],
                         "objective": [np.nan if value is None else value]})


def bounded_members(tb: Tables, scores: DataFrame, bound_scores: DataFrame | None = None) -> DataFrame:
    """Index members per month end with bounds, score (0 without one) and the bands of their sector and size group.

    ``bound_scores`` tell which members may be left out; without them, those of the default model do.
    """
    keys = ["Dates", "Symbol"]
    stocks = stock_bounds_table(tb, scores=bound_scores).select(*keys, "lower", "upper", "b").join(
        member_groups(tb).select(*keys, "sector", "size_class"), keys)
    limits = group_bounds_table(tb)
    for dimension, name in (("sector", "sector"), ("size", "size_class")):
        own = limits.where(F.col("dimension") == dimension).select(
            "Dates", F.col("grp").alias(name), F.col("lo").alias(f"{name}_lo"), F.col("hi").alias(f"{name}_hi"))
        stocks = stocks.join(own, ["Dates", name])
    return stocks.join(scores, keys, "left").fillna(0.0, ["score"])


def optimize_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month end, the best score-weighted sum of weights within stock bounds and group bands.

    Each date is a small problem of its own, with one variable per index member.
    """
    tb = Tables(spark, data_dir)
    scores = condition_score_table(tb).select("Dates", "Symbol", F.col("conditioned").alias("score"))
    solved = bounded_members(tb, scores).groupBy("Dates").applyInPandas(best_score, "Dates date, status string, objective double")
    return solved.withColumn("objective", F.when(F.col("status") == "optimal", F.col("objective")))


def most_active_return_per_risk(score: np.ndarray, b: np.ndarray, lower: np.ndarray, upper: np.ndarray,
                                groups: list[tuple[np.ndarray, float, float]], returns: np.ndarray,
                                steps: int = 200) -> np.ndarray | None:
    """Weights with the most score per risk of their difference from ``b``; None if none are feasible.

    ``returns`` has a row per session and a column per stock. From the weights with the best
    score on, each step goes toward the weights that are best along the ratio's slope.
    """
    weights = best_weights(score, lower, upper, b.sum(), groups)
    if weights is None:
        return None
    moves = returns - returns.mean(axis=0)
    along = np.linspace(0, 1, 101)[1:] ** 2
    for _ in range(steps):
        active = weights - b
        path = moves @ active
        gain, risk = score @ active, np.sqrt(np.mean(path ** 2))
        if gain <= 0 or risk < 1e-12:
            break
        slope = score / risk - gain * (moves.T @ path) / len(path) / risk ** 3
        toward = best_weights(slope / np.abs(slope).max(), lower, upper, b.sum(), groups)
        if toward is None:
            break
        tried = active + along[:, None] * (toward - weights)
        risks = np.sqrt(np.mean((moves @ tried.T) ** 2, axis=0))
        ratios = np.where(risks > 1e-12, tried @ score / np.maximum(risks, 1e-12), -np.inf)
        if ratios.max() <= gain / risk * (1 + 1e-7):
            break
        weights = b + tried[ratios.argmax()]
    return weights


def best_active(stocks: pd.DataFrame) -> pd.DataFrame:
    """Solve one date; ``t`` and ``ret_1`` hold each stock's past sessions and returns."""
    stocks = stocks.sort_values("Symbol")
    past = [t if t is not None else [] for t in stocks["t"]]
    sessions = np.unique(np.concatenate([np.zeros(0, int), *past])).astype(int)
    returns = np.zeros((max(len(sessions), 1), len(stocks)))
    for column, (t, values) in enumerate(zip(past, stocks["ret_1"])):
        if len(t):
            returns[np.searchsorted(sessions, t), column] = values
    score, b, lower, upper = (stocks[c].to_numpy(float) for c in ("score", "b", "lower", "upper"))
    weights = most_active_return_per_risk(score, b, lower, upper, bands(stocks), returns)
    total = b.sum() or 1.0
    return stocks[["Dates", "Symbol", "score"]].assign(
        status="infeasible" if weights is None else "optimal", b=b / total, weight=(b if weights is None else weights) / total)


def active_optimum_table(tb: Tables, model: str = "gbm_m", lookback: int = 250) -> DataFrame:
    cal, keys = calendar_table(tb.prices), ["Dates", "Symbol"]
    scores = scored(tb.model_scores, model)
    stocks = bounded_members(tb, scores).join(F.broadcast(scores.select("Dates").distinct()), "Dates")
    # Sessions that each month end looks back on: as many rows a year as 12 times the lookback.
    seen = cal.where("is_month_end").select(
        "Dates", F.explode(F.sequence(F.greatest(F.col("t") - lookback + 1, F.lit(1)), "t")).alias("t"))
    past = period_return_table(tb, cal).select("Symbol", "t", "ret_1").where("ret_1 is not null")
    past = past.join(F.broadcast(seen), "t").join(stocks.select(keys), keys, "left_semi").groupBy(keys).agg(
        F.sort_array(F.collect_list(F.struct("t", "ret_1"))).alias("past")).select(*keys, "past.t", "past.ret_1")
    return stocks.join(past, keys, "left").groupBy("Dates").applyInPandas(
        best_active, "Dates date, Symbol string, score double, status string, b double, weight double")


def optimize_active(spark: SparkSession, data_dir: str, model: str = "gbm_m", lookback: int = 250) -> DataFrame:
    """Long-only weights per month end with the most score per unit of active risk, within stock, sector and size bands.

    Risk is that of the last ``lookback`` sessions. Weights ``b`` of the benchmark and ``weight``
    sum to one each; a date without feasible weights is 'infeasible' and holds the benchmark.
    """
    return active_optimum_table(Tables(spark, data_dir), model, lookback)


def repair_signs(weights: DataFrame, k: int = 20) -> DataFrame:
    """Move weight from badly to well scored names, per (portfolio, as_of).

    Of the ``k`` lowest scores, names above their benchmark weight ``b`` return to it. What
    that frees goes to those of the ``k`` highest scores that are below theirs, in proportion
    to what they lack. Without such a name nothing moves, so the total never changes.
    """
    group = Window.partitionBy("portfolio", "as_of")
    low = F.row_number().over(group.orderBy(F.col("score").asc_nulls_last(), "code"))
    high = F.row_number().over(group.orderBy(F.col("score").desc_nulls_last(), "code"))
    scored, over = F.col("score").isNotNull(), F.col("w") - F.col("b")
    ranked = weights.select("*", low.alias("low"), high.alias("high"))
    ranked = ranked.withColumns({
        "excess": F.when(scored & (F.col("low") <= k) & (F.col("high") > k) & (over > 0), over).otherwise(0.0),
        "gap": F.when(scored & (F.col("high") <= k) & (over < 0), -over).otherwise(0.0)})
    share = F.coalesce(safe_div("gap", F.sum("gap").over(group)), F.lit(0.0))
    moved = F.when(F.sum("gap").over(group) > 0, share * F.sum("excess").over(group) - F.col("excess")).otherwise(0.0)
    return ranked.select("portfolio", "as_of", "code", "score", "b", F.col("w").alias("weight_before"),
                         (F.col("w") + moved).alias("weight"))


def sign_repair(spark: SparkSession, data_dir: str, model: str = "gbm_m", k: int = 20) -> DataFrame:
    """Holdings whose over- and underweights no longer contradict the latest scores."""
    tb = Tables(spark, data_dir)
    scores = tb.model_scores.where((F.col("model") == model) & ~F.isnan("score")).select(
        F.col("Symbol").alias("code"), F.col("Dates").alias("as_of"), "score")
    return repair_signs(asof_fill(active_table(tb), scores, ["code"], "as_of", ["score"]), k)
