"""Portfolio construction jobs: signal weights, benchmark-aware weights,
bounds and post-optimisation repairs.

All work is per (date) or per (portfolio, date) group; a group holds one
date's investable universe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions.expr import safe_div
from factorlab.operators.asof import asof_fill
from factorlab.operators.calendar import sessions
from factorlab.operators.clean import latest_prices
from factorlab.operators.market import index_snapshots
from factorlab.operators.portfolio import normalize_holdings
from factorlab.operators.scores import scored
from factorlab.plans.cross_section import centered_pct_rank_table, member_groups, top_bottom
from factorlab.sources.tables import Tables

# Industry groups treated as financials (bank, insurer, broker).
FINANCIAL_GROUPS = ["은행", "보험", "증권"]
HALTED = "거래정지"


def long_short_table(tb: Tables, model: str = "gbm_m") -> DataFrame:
    s = scored(tb.model_scores, model)
    wd = Window.partitionBy("Dates")
    std = F.stddev_pop("score").over(wd)
    s = s.withColumn("z", F.when(std > 0, (F.col("score") - F.avg("score").over(wd)) / std).otherwise(F.lit(0.0)))
    hi = F.avg("z").over(wd) + 2 * F.stddev_samp("z").over(wd)
    s = s.withColumn("v1", F.when(F.col("z") > hi, F.lit(2.0)).otherwise(F.col("z")))
    lo = F.avg("v1").over(wd) - 2 * F.stddev_samp("v1").over(wd)
    s = s.withColumn("v2", F.when(F.col("v1") < lo, F.lit(-2.0)).otherwise(F.col("v1")))
    return s.select("Dates", "Symbol", safe_div("v2", F.sum(F.abs("v2")).over(wd)).alias("weight"))


def long_short_weights(spark: SparkSession, data_dir: str, model: str = "gbm_m") -> DataFrame:
    """Long-short weights from population z-scores of model scores with two-step
    capping of outliers, scaled to unit gross exposure."""
    return long_short_table(Tables(spark, data_dir), model)


LONG_SHORT_WEIGHTS_SQL = """
WITH s AS (SELECT Dates, Symbol, score FROM model_scores
           WHERE model = 'gbm_m' AND score IS NOT NULL AND NOT isnan(score)),
z AS (SELECT *, CASE WHEN stddev_pop(score) OVER w > 0 THEN (score - avg(score) OVER w) / stddev_pop(score) OVER w
                     ELSE 0 END AS z FROM s WINDOW w AS (PARTITION BY Dates)),
a AS (SELECT *, CASE WHEN z > avg(z) OVER w + 2 * stddev_samp(z) OVER w THEN 2.0 ELSE z END AS v1
      FROM z WINDOW w AS (PARTITION BY Dates)),
b AS (SELECT *, CASE WHEN v1 < avg(v1) OVER w - 2 * stddev_samp(v1) OVER w THEN -2.0 ELSE v1 END AS v2
      FROM a WINDOW w AS (PARTITION BY Dates))
SELECT Dates, Symbol, v2 / NULLIF(sum(abs(v2)) OVER (PARTITION BY Dates), 0) AS weight FROM b
"""


def dollar_neutral(spark: SparkSession, data_dir: str, model: str = "gbm_m") -> DataFrame:
    """Long-short weights made dollar neutral with legs of +0.5 and -0.5."""
    ls = long_short_table(Tables(spark, data_dir), model)
    wd = Window.partitionBy("Dates")
    d = F.col("weight") - F.avg("weight").over(wd)
    ls = ls.withColumn("d", d)
    pos = F.sum(F.when(F.col("d") > 0, F.col("d"))).over(wd)
    neg = F.sum(F.when(F.col("d") < 0, F.col("d"))).over(wd)
    w = (F.when(F.col("d") > 0, 0.5 * F.col("d") / pos)
         .when(F.col("d") < 0, -0.5 * F.col("d") / neg)
         .when(F.col("d") == 0, F.lit(0.0)))
    return ls.select("Dates", "Symbol", w.alias("weight"))


def leg_weights(spark: SparkSession, data_dir: str, model: str = "gbm_m") -> DataFrame:
    """Each leg of the long-short book equally weighted at +/-1 over its count."""
    ls = long_short_table(Tables(spark, data_dir), model)
    wd = Window.partitionBy("Dates")
    n_pos = F.count(F.when(F.col("weight") > 0, 1)).over(wd)
    n_neg = F.count(F.when(F.col("weight") < 0, 1)).over(wd)
    side = F.when(F.col("weight") > 0, "long").when(F.col("weight") < 0, "short").otherwise("flat")
    w = F.when(F.col("weight") > 0, 1.0 / n_pos).when(F.col("weight") < 0, -1.0 / n_neg).otherwise(F.lit(0.0))
    return ls.select("Dates", "Symbol", side.alias("side"), w.alias("weight"))


def equal_weight(spark: SparkSession, data_dir: str, model: str = "gbm_m", long_k: int = 20) -> DataFrame:
    """Equal weights over each date's top-k names."""
    picks = top_bottom(Tables(spark, data_dir), model, long_k, 0).where("side = 'long'")
    return picks.select("Dates", "Symbol", (1.0 / F.count("*").over(Window.partitionBy("Dates"))).alias("weight"))


def _benchmark_picks(tb: Tables, model: str, k: int) -> DataFrame:
    """Members on each score date with b, anchor flag, pick flag and pick count."""
    dates = tb.model_scores.where(F.col("model") == F.lit(model)).select("Dates").distinct()
    mem = index_snapshots(tb.index_members).select(
        F.col("date").alias("Dates"), "Symbol", F.coalesce(F.col("idx_weight") / 100.0, F.lit(0.0)).alias("b"),
        "idx_cap").join(F.broadcast(dates), "Dates")
    sc = scored(tb.model_scores, model)
    j = mem.join(sc, ["Dates", "Symbol"], "left")
    wd = Window.partitionBy("Dates")
    wa = Window.partitionBy("Dates").orderBy(F.col("b").desc(), F.col("Symbol"))
    wp = Window.partitionBy("Dates").orderBy(F.col("score").desc_nulls_last(), F.col("Symbol"))
    j = j.withColumn("is_anchor", F.row_number().over(wa) == 1)
    j = j.withColumn("is_pick", F.col("score").isNotNull() & (F.row_number().over(wp) <= k))
    j = j.withColumn("n_picks", F.sum(F.col("is_pick").cast("int")).over(wd))
    return j.withColumn("b_anchor", F.max(F.when(F.col("is_anchor"), F.col("b"))).over(wd))


def anchored_equal_weight(spark: SparkSession, data_dir: str, model: str = "gbm_m", k: int = 20) -> DataFrame:
    """Top-k picks equally share what the anchor (largest member) leaves; the
    anchor keeps its benchmark weight."""
    j = _benchmark_picks(Tables(spark, data_dir), model, k)
    e = safe_div(1 - F.col("b_anchor"), F.col("n_picks"))
    w = (F.when(F.col("is_anchor") & F.col("is_pick"), F.col("b") + e)
         .when(F.col("is_anchor"), F.col("b")).when(F.col("is_pick"), e))
    return j.where(F.col("is_anchor") | F.col("is_pick")).select("Dates", "Symbol", w.alias("weight"), "is_anchor")


ANCHORED_EQUAL_WEIGHT_SQL = """
WITH d AS (SELECT DISTINCT Dates FROM model_scores WHERE model = 'gbm_m'),
m AS (SELECT DISTINCT CAST(strptime(base_date, '%Y%m%d') AS DATE) AS Dates, Symbol, coalesce(idx_weight / 100.0, 0) AS b
      FROM index_members WHERE index_code = 'TOP200' AND next_day = 'N'),
mm AS (SELECT m.* FROM m JOIN d USING (Dates)),
s AS (SELECT Dates, Symbol, score FROM model_scores WHERE model = 'gbm_m' AND score IS NOT NULL AND NOT isnan(score)),
j AS (SELECT mm.*, s.score,
        row_number() OVER (PARTITION BY mm.Dates ORDER BY b DESC, mm.Symbol) = 1 AS is_anchor,
        s.score IS NOT NULL AND row_number() OVER (PARTITION BY mm.Dates ORDER BY s.score DESC NULLS LAST, mm.Symbol) <= 20 AS is_pick
      FROM mm LEFT JOIN s USING (Dates, Symbol)),
k AS (SELECT *, sum(CAST(is_pick AS INT)) OVER (PARTITION BY Dates) AS n,
        max(CASE WHEN is_anchor THEN b END) OVER (PARTITION BY Dates) AS ba FROM j)
SELECT Dates, Symbol,
  CASE WHEN is_anchor AND is_pick THEN b + (1 - ba) / n WHEN is_anchor THEN b ELSE (1 - ba) / n END AS weight,
  is_anchor
FROM k WHERE is_anchor OR is_pick
"""


def benchmark_plus_residual(spark: SparkSession, data_dir: str, model: str = "gbm_m", k: int = 20) -> DataFrame:
    """Picks and anchor keep benchmark weight; the remainder goes equally to the picks."""
    j = _benchmark_picks(Tables(spark, data_dir), model, k)
    held = j.where(F.col("is_anchor") | F.col("is_pick"))
    wd = Window.partitionBy("Dates")
    r = 1 - F.sum("b").over(wd)
    w = F.when(F.col("is_pick"), F.col("b") + safe_div(r, F.col("n_picks"))).otherwise(F.col("b"))
    return held.select("Dates", "Symbol", w.alias("weight"))


def sector_neutral(spark: SparkSession, data_dir: str, model: str = "gbm_m", k: int = 20,
                   anchor_weight: float = 0.3) -> DataFrame:
    """Each sector gets its benchmark share, split among its picks by market cap;
    the anchor is fixed, then weights are renormalised."""
    tb = Tables(spark, data_dir)
    j = _benchmark_picks(tb, model, k)
    j = asof_fill(j, tb.listings.select("Dates", "Symbol", "FG_Sector_Idx"), ["Symbol"], "Dates", ["FG_Sector_Idx"])
    ws = Window.partitionBy("Dates", "FG_Sector_Idx")
    budget = F.sum("b").over(ws) - F.coalesce(F.max(F.when(F.col("is_anchor"), F.col("b"))).over(ws), F.lit(0.0))
    pick = F.col("is_pick") & ~F.col("is_anchor")
    n_sector_picks = F.sum(pick.cast("int")).over(ws)
    cap_sum = F.sum(F.when(pick, F.col("idx_cap"))).over(ws)
    w = (F.when(F.col("is_anchor"), F.lit(anchor_weight))
         .when(n_sector_picks > 0, F.when(pick, budget * safe_div("idx_cap", cap_sum)).otherwise(F.lit(0.0)))
         .otherwise(F.col("b")))
    j = j.withColumn("w", w)
    wd = Window.partitionBy("Dates")
    j = j.withColumn("weight", safe_div("w", F.sum("w").over(wd)))
    return j.where(F.col("weight") > 0).select("Dates", "Symbol", "weight")


def tilted_weights(tb: Tables, model: str, strength: Column) -> DataFrame:
    """(Dates, Symbol, strength, weight): the benchmark tilted by the centred score percentile, floored by sign."""
    dates = tb.model_scores.where(F.col("model") == F.lit(model)).select("Dates").distinct()
    mem = index_snapshots(tb.index_members).select(
        F.col("date").alias("Dates"), "Symbol", F.coalesce(F.col("idx_weight") / 100.0, F.lit(0.0)).alias("b")
    ).join(F.broadcast(dates), "Dates")
    sig = centered_pct_rank_table(tb, model).select("Dates", "Symbol", "centered")
    j = mem.join(sig, ["Dates", "Symbol"], "left").withColumn("signal", F.coalesce("centered", F.lit(0.0)))
    j = j.select("Dates", "Symbol", "b", "signal", strength)
    raw = F.col("b") + F.col("strength") * F.col("signal")
    w = F.when(F.col("signal") >= 0, F.greatest(raw, F.col("b"))).otherwise(F.greatest(raw, -F.col("b")))
    return j.select("Dates", "Symbol", "strength", w.alias("weight"))


def benchmark_tilt(spark: SparkSession, data_dir: str, model: str = "gbm_m", tau: float = 0.1) -> DataFrame:
    """Benchmark weights tilted by the centred score percentile, floored by sign."""
    j = tilted_weights(Tables(spark, data_dir), model, F.lit(tau).alias("strength"))
    wd = Window.partitionBy("Dates")
    return j.select("Dates", "Symbol", "weight",
                    F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("weight"))).over(wd), F.lit(0.0)).alias("long_total"),
                    F.coalesce(F.sum(F.when(F.col("weight") < 0, F.col("weight"))).over(wd), F.lit(0.0)).alias("short_total"))


# ---- bounds

# ESG points per grade, first and second rater.
ESG_POINTS_A = {"S": 50.0, "AA": 50.0, "A": 40.0, "BB": 30.0, "B": 30.0, "C": 20.0, "D": 10.0}
ESG_POINTS_B = {"AA": 50.0, "A": 40.0, "BB": 30.0, "B": 20.0, "C": 10.0}


def _points(col: str, table: dict[str, float]):
    m = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.try_element_at(m, F.col(col)), F.lit(0.0))


def esg_score_table(tb: Tables) -> DataFrame:
    from factorlab.operators.calendar import calendar_table
    from factorlab.plans.panels import esg_for_month_ends
    e = esg_for_month_ends(tb, calendar_table(tb.prices))
    esg = _points("grade_a", ESG_POINTS_A) + _points("grade_b", ESG_POINTS_B) + \
        0.01 * F.coalesce("idx_weight", F.lit(0.0))
    e = e.withColumn("esg", esg)
    rank = F.rank().over(Window.partitionBy("Dates").orderBy(F.col("esg").desc())).cast("int")
    return e.select("Dates", "Symbol", "esg", rank.alias("esg_rank"), "idx_weight", "idx_cap")


def esg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """ESG points of flagship members at month ends, with their rank."""
    return esg_score_table(Tables(spark, data_dir)).select("Dates", "Symbol", "esg", "esg_rank")


ESG_SCORE_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
me AS (SELECT max(Dates) AS Dates FROM s GROUP BY date_trunc('month', Dates)),
m AS (SELECT DISTINCT CAST(strptime(base_date, '%Y%m%d') AS DATE) AS Dates, Symbol, idx_weight
      FROM index_members WHERE index_code = 'TOP200' AND next_day = 'N'),
mm AS (SELECT m.* FROM m JOIN me USING (Dates)),
g AS (SELECT mm.Dates, mm.Symbol,
  coalesce(CASE g.grade_a WHEN 'S' THEN 50 WHEN 'AA' THEN 50 WHEN 'A' THEN 40 WHEN 'BB' THEN 30 WHEN 'B' THEN 30
           WHEN 'C' THEN 20 WHEN 'D' THEN 10 END, 0)
  + coalesce(CASE g.grade_b WHEN 'AA' THEN 50 WHEN 'A' THEN 40 WHEN 'BB' THEN 30 WHEN 'B' THEN 20 WHEN 'C' THEN 10 END, 0)
  + 0.01 * coalesce(mm.idx_weight, 0) AS esg
  FROM mm LEFT JOIN esg_grades g ON g.Symbol = mm.Symbol
    AND g.year = CASE WHEN month(mm.Dates) <= 6 THEN year(mm.Dates) - 1 ELSE year(mm.Dates) END
    AND g.half = CASE WHEN month(mm.Dates) <= 6 THEN 2 ELSE 1 END)
SELECT Dates, Symbol, CAST(esg AS DOUBLE) AS esg, CAST(rank() OVER (PARTITION BY Dates ORDER BY esg DESC) AS INT) AS esg_rank FROM g
"""


def stock_bounds_table(tb: Tables, model: str = "gbm_m", delta: float = 1.0, scores: DataFrame | None = None) -> DataFrame:
    """Bounds of index members at month ends, in percent; ``scores`` stand in for those of ``model``."""
    e = esg_score_table(tb)
    e = asof_fill(e, tb.listings.select("Dates", "Symbol", "FG_IndustryGroup27"), ["Symbol"], "Dates",
                  ["FG_IndustryGroup27"])
    px = latest_prices(tb.prices, ["TradeStop"]).select("Dates", "Symbol", "TradeStop")
    sc = tb.model_scores.where(F.col("model") == F.lit(model)) if scores is None else scores
    sc = sc.select("Dates", "Symbol", "score")
    j = e.join(px, ["Dates", "Symbol"], "left").join(sc, ["Dates", "Symbol"], "left")
    b = F.coalesce("idx_weight", F.lit(0.0))
    fin = F.coalesce(F.col("FG_IndustryGroup27").isin(FINANCIAL_GROUPS), F.lit(False))
    halted = F.coalesce(F.col("TradeStop") == F.lit(HALTED), F.lit(False))
    bad_score = F.col("score").isNull() | F.isnan("score") | (F.col("score") == 0)
    lower = F.greatest(b - delta, F.lit(0.0))
    lower = F.when(fin, b - 0.001).otherwise(lower)
    lower = F.when(halted | bad_score, F.lit(0.0)).otherwise(lower)
    upper = F.least(9 * b, b + delta)
    upper = F.when(fin, b - 0.001).otherwise(upper)
    upper = F.when(halted, F.lit(0.0)).otherwise(upper)
    j = j.withColumn("lower", lower)
    upper = F.when(F.col("esg_rank") > 150, F.col("lower")).otherwise(upper)
    return j.select("Dates", "Symbol", "lower", upper.alias("upper"), "esg_rank", b.alias("b"))


def stock_bounds(spark: SparkSession, data_dir: str, model: str = "gbm_m", delta: float = 1.0) -> DataFrame:
    """Per-stock lower and upper weight bounds in percent."""
    return stock_bounds_table(Tables(spark, data_dir), model, delta).select("Dates", "Symbol", "lower", "upper")


def group_bounds_table(tb: Tables, upper: float = 2.0, lower: float = -2.0) -> DataFrame:
    m = member_groups(tb).withColumn("bp", F.coalesce("idx_weight", F.lit(0.0)))
    long = m.select("Dates", "bp", F.explode(F.array(
        F.struct(F.lit("sector").alias("dimension"), F.col("sector").alias("grp")),
        F.struct(F.lit("size").alias("dimension"), F.col("size_class").alias("grp")))).alias("g"))
    agg = long.groupBy("Dates", "g.dimension", "g.grp").agg(F.bround(F.sum("bp"), 2).alias("B"))
    return agg.select("Dates", "dimension", "grp", "B",
                      F.bround(F.greatest(F.col("B") + lower, F.lit(0.0)), 2).alias("lo"),
                      F.bround(F.col("B") + upper, 2).alias("hi"))


def group_bounds(spark: SparkSession, data_dir: str, upper: float = 2.0, lower: float = -2.0) -> DataFrame:
    """Sector and size-class weight bands around benchmark totals, in percent."""
    return group_bounds_table(Tables(spark, data_dir), upper, lower)


# ---- repairs on holdings

def _holdings_with_b(tb: Tables) -> DataFrame:
    h = normalize_holdings(tb.holdings, sessions(tb.prices))
    snap = index_snapshots(tb.index_members).select(
        F.col("date").alias("as_of"), F.col("Symbol").alias("code"),
        F.coalesce(F.col("idx_weight") / 100.0, F.lit(0.0)).alias("b"))
    return h.join(snap, ["as_of", "code"], "left").withColumn("b", F.coalesce("b", F.lit(0.0)))


def prune_and_redistribute(spark: SparkSession, data_dir: str, floor: float = 0.001) -> DataFrame:
    """Drop holdings of at most 0.1% and spread their weight equally over the rest."""
    h = normalize_holdings(Tables(spark, data_dir).holdings, sessions(Tables(spark, data_dir).prices))
    wg = Window.partitionBy("portfolio", "as_of")
    dropped = F.sum(F.when(F.col("weight") <= floor, F.col("weight")).otherwise(F.lit(0.0))).over(wg)
    kept = F.sum(F.when(F.col("weight") > floor, 1).otherwise(0)).over(wg)
    h = h.select("*", dropped.alias("D"), kept.alias("n"))
    return h.where(F.col("weight") > floor).select(
        "portfolio", "as_of", "code", (F.col("weight") + F.col("D") / F.col("n")).alias("weight"))


def trend_screen_table(tb: Tables) -> DataFrame:
    from factorlab.plans.timeseries import trend_regression_table
    h = _holdings_with_b(tb).withColumn("active", F.col("weight") - F.col("b"))
    over = h.where(F.col("active") > 0.001)
    tr = trend_regression_table(tb)
    sl = tr.groupBy(F.col("Dates").alias("as_of"), F.col("Symbol").alias("code")).agg(
        F.max(F.when(F.col("window") == 252, F.col("slope"))).alias("s_long"),
        F.max(F.when(F.col("window") == 60, F.col("slope"))).alias("s_mid"),
        F.max(F.when(F.col("window") == 20, F.col("slope"))).alias("s_short"))
    j = over.join(sl, ["as_of", "code"], "left")
    flag = F.coalesce((F.col("s_long") < 0) & (F.col("s_mid") < 0), F.lit(False)) | \
        F.coalesce((F.col("s_long") > 0) & (F.col("s_short") < 0), F.lit(False))
    return j.select("portfolio", "as_of", "code", "active", flag.alias("flagged"))


def trend_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overweight holdings flagged when their price trends turn against them."""
    return trend_screen_table(Tables(spark, data_dir))


def reset_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged overweights go back to benchmark weight; the freed weight is spread
    over the other names in proportion to their shifted active weight."""
    tb = Tables(spark, data_dir)
    h = _holdings_with_b(tb)
    fl = trend_screen_table(tb).select("portfolio", "as_of", "code", "flagged")
    j = h.join(fl, ["portfolio", "as_of", "code"], "left").withColumn("flagged", F.coalesce("flagged", F.lit(False)))
    wg = Window.partitionBy("portfolio", "as_of")
    freed = F.sum(F.when(F.col("flagged"), F.col("weight") - F.col("b")).otherwise(F.lit(0.0))).over(wg)
    a = F.col("weight") - F.col("b")
    j = j.select("*", freed.alias("Fr"), F.min(F.when(~F.col("flagged"), a)).over(wg).alias("m"))
    j = j.withColumn("share", F.when(~F.col("flagged"), a + F.abs("m")))
    tot = F.sum("share").over(wg)
    n_other = F.sum(F.when(~F.col("flagged"), 1).otherwise(0)).over(wg)
    spread = F.when(tot != 0, F.col("Fr") * F.col("share") / tot).otherwise(F.col("Fr") / n_other)
    w = F.when(F.col("flagged"), F.col("b")).otherwise(F.col("weight") + spread)
    return j.select("portfolio", "as_of", "code", w.alias("weight"))


def waterfall_fill(spark: SparkSession, data_dir: str, band: float = 0.003) -> DataFrame:
    """Top overweights up to the band, largest active weight first, until the
    uninvested remainder is used."""
    h = _holdings_with_b(Tables(spark, data_dir)).withColumn("a", F.col("weight") - F.col("b"))
    wg = Window.partitionBy("portfolio", "as_of")
    h = h.withColumn("R", 1 - F.sum("weight").over(wg))
    room = F.when(F.col("a") > 0, F.greatest(F.lit(band) - F.col("a"), F.lit(0.0))).otherwise(F.lit(0.0))
    h = h.withColumn("room", room)
    wo = wg.orderBy(F.when(F.col("a") > 0, 0).otherwise(1), F.col("a").desc(), F.col("code")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("room").over(wo), F.lit(0.0))
    add = F.when((F.col("R") > 0) & (F.col("a") > 0),
                 F.least(F.col("room"), F.greatest(F.col("R") - taken, F.lit(0.0)))).otherwise(F.lit(0.0))
    h = h.withColumn("added", add)
    return h.select("portfolio", "as_of", "code", (F.col("weight") + F.col("added")).alias("weight"), "added")
