"""Portfolios that follow the factors which paid in the market regime of the day."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.operators.calendar import calendar_table, sessions
from factorlab.operators.clean import latest_prices
from factorlab.operators.linear_program import best_weights
from factorlab.plans.construction import esg_score_table
from factorlab.plans.optimisation import bands, bounded_members
from factorlab.plans.panels import regime_per_session
from factorlab.plans.scores import factor_baskets
from factorlab.plans.timeseries import forward_label_table
from factorlab.session import cut_lineage
from factorlab.sources.tables import Tables

#: Members below this ESG rank, or with a lower average traded amount, get no score.
LAST_ESG_RANK, LEAST_AMOUNT = 150, 1e9


def regime_factor_weights(returns: DataFrame, months: DataFrame) -> DataFrame:
    """(``Dates``, ``factor``, ``weight``): how much each factor counts on each date; the weights of a date add up to one.

    ``returns`` has what each ``factor`` returned from ``Dates`` to the next of ``months``
    (``Dates``, ``regime``). A factor counts by its mean return after earlier dates of the
    same regime, as far as it was known on the date, if that is above zero. Where no factor
    has one, all count alike.
    """
    month = months.select("Dates", "regime", F.lead("Dates").over(Window.orderBy("Dates")).alias("known"))
    past = returns.join(F.broadcast(month), "Dates").select("factor", "regime", "known", "ret")
    # One row a month and factor, so this join stays as small as the calendar.
    shown = months.join(past, (months["regime"] == past["regime"]) & (past["known"] <= months["Dates"])).groupBy(
        months["Dates"], "factor").agg(F.greatest(F.avg("ret"), F.lit(0.0)).alias("mean"))
    every = months.select("Dates").join(F.broadcast(returns.select("factor").distinct()))
    total = F.sum("mean").over(Window.partitionBy("Dates"))
    alike = 1 / F.count("*").over(Window.partitionBy("Dates"))
    return every.join(shown, ["Dates", "factor"], "left").fillna(0.0, ["mean"]).select(
        "Dates", "factor", F.when(total > 0, F.col("mean") / total).otherwise(alike).alias("weight"))


def best_portfolio(stocks: pd.DataFrame) -> pd.DataFrame:
    """The weights of one date's members with the best score; none if the bounds allow none."""
    weights = best_weights(*(stocks[c].to_numpy(float) for c in ("score", "lower", "upper")), stocks["b"].sum(), bands(stocks))
    found = stocks[["Dates", "Symbol", "score"]]
    return found.iloc[:0].assign(weight=0.0) if weights is None else found.assign(weight=weights)


def regime_factor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights in percent of index members per month end, from factors that paid in the regime of that date.

    A member's score is the sum of its factor z-scores, each times the factor's weight. It is
    zero for members with a poor ESG rank or little trading. The solver then finds the best
    score within stock bounds and the bands of sectors and size classes.
    """
    tb, keys = Tables(spark, data_dir), ["Dates", "Symbol"]
    months = calendar_table(tb.prices).where("is_month_end").select("Dates").join(
        regime_per_session(sessions(tb.prices), tb.regimes).select("Dates", "regime"), "Dates", "left").fillna(3, ["regime"])
    months = cut_lineage(months)
    baskets = cut_lineage(factor_baskets(spark, data_dir, top=10_000).select(*keys, "factor", "z", "rank"))
    returns = baskets.where("rank <= 20").join(forward_label_table(tb), keys).groupBy("Dates", "factor").agg(
        F.avg("target_return_1m").alias("ret"))
    scores = baskets.join(F.broadcast(regime_factor_weights(returns, months)), ["Dates", "factor"]).groupBy(*keys).agg(
        F.sum(F.col("z") * F.col("weight")).alias("score"))
    traded = latest_prices(tb.prices, ["Amt_Avg_20D"]).select(*keys, "Amt_Avg_20D")
    fine = (F.col("esg_rank") <= LAST_ESG_RANK) & (F.col("Amt_Avg_20D") > LEAST_AMOUNT)
    scores = cut_lineage(scores.join(esg_score_table(tb).select(*keys, "esg_rank"), keys, "left").join(traded, keys, "left").select(
        *keys, F.when(fine, F.col("score")).otherwise(0.0).alias("score")))
    return bounded_members(tb, scores, scores).groupBy("Dates").applyInPandas(
        best_portfolio, "Dates date, Symbol string, score double, weight double")
