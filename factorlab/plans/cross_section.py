"""Per-date normalisation, ranking and score-selection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.functions.expr import clip, safe_div
from factorlab.operators import cross_section as cs
from factorlab.operators.asof import asof_fill
from factorlab.operators.clean import latest_prices
from factorlab.operators.factors import DAILY_FACTORS, market_daily_factors
from factorlab.operators.market import index_snapshots
from factorlab.operators.scores import scored
from factorlab.operators.selection import average_rank, competition_rank, top_k
from factorlab.sources.tables import Tables


def daily_factors_long(tb: Tables, with_count: bool = False) -> DataFrame:
    """Daily market factors unpivoted to (Dates, Symbol, factor, value)."""
    wide = market_daily_factors(tb.prices, tb.flows)
    carry = []
    if with_count:
        wide = wide.withColumn("n_ranked", sum((F.col(f).isNotNull().cast("int") for f in DAILY_FACTORS), F.lit(0)))
        carry = ["n_ranked"]
    return cs.to_long(wide, DAILY_FACTORS, carry=carry)


DAILY_LONG_SQL = """
WITH p AS (SELECT Dates, Symbol,
             CASE WHEN isfinite(MktCap) THEN MktCap END AS MktCap,
             CASE WHEN isfinite(trdVol_20avg) THEN trdVol_20avg END AS v20,
             CASE WHEN isfinite(trdVol_60avg) THEN trdVol_60avg END AS v60,
             CASE WHEN isfinite(high_52w) THEN high_52w END AS hi,
             CASE WHEN isfinite(low_52w) THEN low_52w END AS lo,
             CASE WHEN isfinite(AdjPrc) THEN AdjPrc END AS px,
             CASE WHEN isfinite(stdev20) THEN stdev20 END AS s20,
             CASE WHEN isfinite(stdev120) THEN stdev120 END AS s120
           FROM prices
           QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1),
f AS (SELECT DISTINCT Dates, Symbol, invTrst_20avg, invTrst_120avg FROM flows),
w AS (SELECT p.Dates, p.Symbol,
  CASE WHEN MktCap > 0 THEN ln(MktCap) END AS size,
  v20 / NULLIF(v60, 0) AS trading,
  (invTrst_20avg - invTrst_120avg) / NULLIF(MktCap, 0) AS invest_sentiment,
  hi / NULLIF(px, 0) AS high_to_price, lo / NULLIF(px, 0) AS low_to_price,
  s20 / NULLIF(s120, 0) AS vol_ratio
  FROM p LEFT JOIN f USING (Dates, Symbol)),
long AS (
  SELECT Dates, Symbol, 'size' AS factor, size AS value FROM w
  UNION ALL SELECT Dates, Symbol, 'trading', trading FROM w
  UNION ALL SELECT Dates, Symbol, 'invest_sentiment', invest_sentiment FROM w
  UNION ALL SELECT Dates, Symbol, 'high_to_price', high_to_price FROM w
  UNION ALL SELECT Dates, Symbol, 'low_to_price', low_to_price FROM w
  UNION ALL SELECT Dates, Symbol, 'vol_ratio', vol_ratio FROM w)
"""


def zscore_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table sample z-score of each daily factor, pooling all dates."""
    long = daily_factors_long(Tables(spark, data_dir))
    moments = long.groupBy("factor").agg(F.avg("value").alias("mu"), F.stddev_samp("value").alias("sd"))
    j = long.join(F.broadcast(moments), "factor")
    z = F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.col("value")).otherwise(
        (F.col("value") - F.col("mu")) / F.col("sd"))
    return j.select("Dates", "Symbol", "factor", z.alias("z"))


ZSCORE_GLOBAL_SQL = DAILY_LONG_SQL + """,
m AS (SELECT factor, avg(value) AS mu, stddev_samp(value) AS sd FROM long GROUP BY factor)
SELECT Dates, Symbol, factor,
  CASE WHEN sd IS NULL OR sd = 0 THEN value ELSE (value - mu) / sd END AS z
FROM long JOIN m USING (factor)
"""


def zscore_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date sample z-score of each daily factor, clipped to +/-3."""
    long = daily_factors_long(Tables(spark, data_dir))
    return long.select("Dates", "Symbol", "factor", cs.zscore_sample_clipped().alias("z"))


ZSCORE_CLIPPED_SQL = DAILY_LONG_SQL + """
SELECT Dates, Symbol, factor,
  CASE WHEN value IS NOT NULL THEN
    greatest(least((value - avg(value) OVER g) / NULLIF(stddev_samp(value) OVER g, 0), 3), -3) END AS z
FROM long WINDOW g AS (PARTITION BY Dates, factor)
"""


def zscore_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date population z-score of each daily factor, raw and clipped."""
    long = daily_factors_long(Tables(spark, data_dir))
    z = long.select("Dates", "Symbol", "factor", cs.zscore_population_zero().alias("z"))
    return z.withColumn("z_clipped", clip("z", -3, 3))


ZSCORE_POPULATION_SQL = DAILY_LONG_SQL + """,
z AS (SELECT Dates, Symbol, factor,
  CASE WHEN value IS NULL THEN NULL WHEN stddev_pop(value) OVER g > 0
       THEN (value - avg(value) OVER g) / stddev_pop(value) OVER g ELSE 0 END AS z
  FROM long WINDOW g AS (PARTITION BY Dates, factor))
SELECT Dates, Symbol, factor, z, CASE WHEN z IS NOT NULL THEN greatest(least(z, 3), -3) END AS z_clipped FROM z
"""


def quantile_impute(spark: SparkSession, data_dir: str, q: float = 0.2) -> DataFrame:
    """Missing daily factor values filled with the date's 20th percentile."""
    long = daily_factors_long(Tables(spark, data_dir))
    return long.select("Dates", "Symbol", "factor", cs.impute_quantile("value", q).alias("filled"))


QUANTILE_IMPUTE_SQL = DAILY_LONG_SQL + """
SELECT Dates, Symbol, factor,
  coalesce(value, quantile_cont(value, 0.2) OVER (PARTITION BY Dates, factor)) AS filled
FROM long
"""


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily factors clamped to their per-date 1st and 99th percentiles."""
    long = daily_factors_long(Tables(spark, data_dir))
    return long.select("Dates", "Symbol", "factor", cs.winsor("value").alias("clamped"))


WINSORIZE_SQL = DAILY_LONG_SQL + """
SELECT Dates, Symbol, factor,
  CASE WHEN value IS NOT NULL THEN
    least(greatest(value, quantile_cont(value, 0.01) OVER g), quantile_cont(value, 0.99) OVER g) END AS clamped
FROM long WINDOW g AS (PARTITION BY Dates, factor)
"""


def normalize_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, winsorize and standardise each daily factor per date."""
    long = daily_factors_long(Tables(spark, data_dir))
    return cs.normalize(long).select("Dates", "Symbol", "factor", "norm")


NORMALIZE_FACTORS_SQL = DAILY_LONG_SQL + """,
a AS (SELECT *, coalesce(value, quantile_cont(value, 0.2) OVER (PARTITION BY Dates, factor)) AS f FROM long),
b AS (SELECT *, least(greatest(f, quantile_cont(f, 0.01) OVER g), quantile_cont(f, 0.99) OVER g) AS c
      FROM a WINDOW g AS (PARTITION BY Dates, factor))
SELECT Dates, Symbol, factor,
  CASE WHEN c IS NULL THEN NULL WHEN stddev_pop(c) OVER g > 0
       THEN greatest(least((c - avg(c) OVER g) / stddev_pop(c) OVER g, 3), -3) ELSE 0 END AS norm
FROM b WINDOW g AS (PARTITION BY Dates, factor)
"""


def rank_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date ascending average rank of each daily factor."""
    long = daily_factors_long(Tables(spark, data_dir))
    return long.select("Dates", "Symbol", "factor", average_rank("value", ["Dates", "factor"]).alias("rank"))


RANK_AVERAGE_SQL = DAILY_LONG_SQL + """
SELECT Dates, Symbol, factor,
  CASE WHEN value IS NOT NULL THEN
    (rank() OVER (PARTITION BY Dates, factor ORDER BY value NULLS LAST)
     + (count(*) OVER (PARTITION BY Dates, factor, value) - 1) / 2.0) END AS rank
FROM long
"""


def rank_min_table(tb: Tables) -> DataFrame:
    long = daily_factors_long(tb, with_count=True)
    return long.select("Dates", "Symbol", "factor",
                       competition_rank("value", ["Dates", "factor"]).alias("rank"),
                       F.col("n_ranked").cast("int").alias("n_ranked"))


def rank_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date descending competition rank of each daily factor, with each
    row's count of ranked factors."""
    return rank_min_table(Tables(spark, data_dir))


RANK_MIN_SQL = DAILY_LONG_SQL + """
SELECT Dates, Symbol, factor,
  CAST(CASE WHEN value IS NOT NULL THEN rank() OVER (PARTITION BY Dates, factor ORDER BY value DESC NULLS LAST) END AS INT) AS rank,
  CAST(count(value) OVER (PARTITION BY Dates, Symbol) AS INT) AS n_ranked
FROM long
"""


def complete_case_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols with every daily factor ranked, their ranks re-ranked per date."""
    r = rank_min_table(Tables(spark, data_dir)).where(F.col("n_ranked") == len(DAILY_FACTORS))
    w = Window.partitionBy("Dates", "factor").orderBy("rank")
    return r.select("Dates", "Symbol", "factor", "rank", F.rank().over(w).cast("int").alias("rerank"))


def centered_pct_rank_table(tb: Tables, model: str = "gbm_m") -> DataFrame:
    s = tb.model_scores.where(F.col("model") == F.lit(model)).select(
        "Dates", "Symbol", F.when(~F.isnan("score"), F.col("score")).alias("score"))
    wd = Window.partitionBy("Dates")
    pct = safe_div(average_rank("score", ["Dates"]), F.count("score").over(wd))
    s = s.withColumn("pct", pct)
    return s.select("Dates", "Symbol", "pct", (F.col("pct") - F.avg("pct").over(wd)).alias("centered"))


def centered_pct_rank(spark: SparkSession, data_dir: str, model: str = "gbm_m") -> DataFrame:
    """Per-date average-rank percentile of model scores, centred to mean zero."""
    return centered_pct_rank_table(Tables(spark, data_dir), model)


CENTERED_PCT_RANK_SQL = """
WITH s AS (SELECT Dates, Symbol, CASE WHEN NOT isnan(score) THEN score END AS score
           FROM model_scores WHERE model = 'gbm_m'),
p AS (SELECT Dates, Symbol,
  CASE WHEN score IS NOT NULL THEN
    (rank() OVER (PARTITION BY Dates ORDER BY score NULLS LAST)
     + (count(*) OVER (PARTITION BY Dates, score) - 1) / 2.0) / count(score) OVER (PARTITION BY Dates) END AS pct
  FROM s)
SELECT Dates, Symbol, pct, pct - avg(pct) OVER (PARTITION BY Dates) AS centered FROM p
"""


def topk_minmax(spark: SparkSession, data_dir: str, model: str = "gbm_m", k: int = 75) -> DataFrame:
    """Top-k model scores per date rescaled to [0, 1] (1 when all equal)."""
    s = top_k(scored(Tables(spark, data_dir).model_scores, model), ["Dates"], "score", k)
    wd = Window.partitionBy("Dates")
    lo, hi = F.min("score").over(wd), F.max("score").over(wd)
    scaled = F.when(hi == lo, F.lit(1.0)).otherwise((F.col("score") - lo) / (hi - lo))
    return s.select("Dates", "Symbol", "score", scaled.alias("scaled"))


TOPK_MINMAX_SQL = """
WITH s AS (SELECT Dates, Symbol, score FROM model_scores
           WHERE model = 'gbm_m' AND score IS NOT NULL AND NOT isnan(score)
           QUALIFY row_number() OVER (PARTITION BY Dates ORDER BY score DESC, Symbol) <= 75)
SELECT Dates, Symbol, score,
  CASE WHEN max(score) OVER g = min(score) OVER g THEN 1.0
       ELSE (score - min(score) OVER g) / (max(score) OVER g - min(score) OVER g) END AS scaled
FROM s WINDOW g AS (PARTITION BY Dates)
"""


def top_bottom(tb: Tables, model: str = "gbm_m", long_k: int = 20, short_k: int = 20) -> DataFrame:
    if long_k < 0 or short_k < 0:
        raise ValueError("long_k and short_k must be non-negative")
    s = scored(tb.model_scores, model)
    lo = top_k(s, ["Dates"], "score", long_k).withColumn("side", F.lit("long"))
    sh = top_k(s, ["Dates"], "score", short_k, descending=False).withColumn("side", F.lit("short"))
    return lo.unionByName(sh).select("Dates", "side", "position", "Symbol", "score")


def top_bottom_k(spark: SparkSession, data_dir: str, model: str = "gbm_m", long_k: int = 20,
                 short_k: int = 20) -> DataFrame:
    """Highest and lowest k model scores per date with positions."""
    return top_bottom(Tables(spark, data_dir), model, long_k, short_k)


TOP_BOTTOM_K_SQL = """
WITH s AS (SELECT Dates, Symbol, score FROM model_scores
           WHERE model = 'gbm_m' AND score IS NOT NULL AND NOT isnan(score))
SELECT Dates, 'long' AS side, CAST(row_number() OVER (PARTITION BY Dates ORDER BY score DESC, Symbol) AS INT) AS position,
       Symbol, score FROM s QUALIFY position <= 20
UNION ALL
SELECT Dates, 'short', CAST(row_number() OVER (PARTITION BY Dates ORDER BY score ASC, Symbol) AS INT) AS position,
       Symbol, score FROM s QUALIFY position <= 20
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each daily factor
    over the whole history (exact quantiles, bucketed so no task holds a whole
    factor)."""
    long = daily_factors_long(Tables(spark, data_dir))
    factors = long.select("factor").distinct()
    moments = long.groupBy("factor").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = cs.exact_quantiles(long, ["factor"], "value", [0.25, 0.5, 0.75])
    out = factors.join(moments, "factor", "left").join(q, "factor", "left")
    return out.select("factor", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
                      F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75"), "max")


DESCRIBE_COLUMNS_SQL = DAILY_LONG_SQL + """
SELECT factor, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
  max(value) AS max
FROM long GROUP BY factor
"""


def percentile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol and daily factor, the share of all rows of the factor at or
    below the symbol's own mean (counted per part of the rows, no all-pairs join)."""
    long = daily_factors_long(Tables(spark, data_dir)).where(F.col("value").isNotNull())
    means = long.groupBy("Symbol", "factor").agg(F.avg("value").alias("sym_mean"), F.count("*").alias("n"))
    counted = cs.count_at_or_below(long.select("factor", "value"), means, ["factor"], "value", "sym_mean",
                                   keys=["Symbol", "factor"])
    total = F.sum("n").over(Window.partitionBy("factor"))
    return counted.select("Symbol", "factor", "sym_mean", (100.0 * F.col("n_le") / total).alias("pct"))


PERCENTILE_PROFILE_SQL = DAILY_LONG_SQL + """,
nn AS (SELECT * FROM long WHERE value IS NOT NULL),
m AS (SELECT Symbol, factor, avg(value) AS sym_mean FROM nn GROUP BY ALL)
SELECT m.Symbol, m.factor, m.sym_mean,
  100.0 * (SELECT count(*) FROM nn WHERE nn.factor = m.factor AND nn.value <= m.sym_mean)
        / (SELECT count(*) FROM nn WHERE nn.factor = m.factor) AS pct
FROM m
"""


def cap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's share of the session's total market capitalisation."""
    px = latest_prices(Tables(spark, data_dir).prices, ["MktCap"])
    total = F.sum("MktCap").over(Window.partitionBy("Dates"))
    return px.select("Dates", "Symbol", safe_div("MktCap", total).alias("share"))


CAP_SHARE_SQL = """
WITH p AS (SELECT Dates, Symbol, MktCap FROM prices
           QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1)
SELECT Dates, Symbol, MktCap / NULLIF(sum(MktCap) OVER (PARTITION BY Dates), 0) AS share FROM p
"""


def member_groups(tb: Tables) -> DataFrame:
    """Flagship snapshot rows (Dates, Symbol, b, idx_cap) with sector and size
    class as of the date ('unknown' when no label is known)."""
    snap = index_snapshots(tb.index_members).select(
        F.col("date").alias("Dates"), "Symbol", F.coalesce(F.col("idx_weight") / 100.0, F.lit(0.0)).alias("b"),
        "idx_weight", "idx_cap")
    lab = asof_fill(snap, tb.listings.select("Dates", "Symbol", "FG_Sector_Idx", "KSECapSize"),
                    ["Symbol"], "Dates", ["FG_Sector_Idx", "KSECapSize"])
    return lab.select("*", F.coalesce("FG_Sector_Idx", F.lit("unknown")).alias("sector"),
                      F.coalesce("KSECapSize", F.lit("unknown")).alias("size_class"))


def group_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark weight totals by sector and by size class per session."""
    m = member_groups(Tables(spark, data_dir))
    long = m.select("Dates", "b", F.explode(F.array(
        F.struct(F.lit("sector").alias("dimension"), F.col("sector").alias("grp")),
        F.struct(F.lit("size").alias("dimension"), F.col("size_class").alias("grp")))).alias("g"))
    agg = long.groupBy("Dates", "g.dimension", "g.grp").agg(F.sum("b").alias("total"), F.count("*").alias("members"))
    day = F.sum("total").over(Window.partitionBy("Dates", "dimension"))
    return agg.select("Dates", "dimension", "grp", "total", safe_div("total", day).alias("share"), "members")


def group_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's one-year volatility against its industry-group mean per session."""
    tb = Tables(spark, data_dir)
    px = latest_prices(tb.prices, ["VOL_1Y"]).drop("loaded_at")
    lab = asof_fill(px, tb.listings.select("Dates", "Symbol", "FG_IndustryGroup27"), ["Symbol"], "Dates",
                    ["FG_IndustryGroup27"])
    gm = F.avg("VOL_1Y").over(Window.partitionBy("Dates", "FG_IndustryGroup27"))
    return lab.select("Dates", "Symbol", F.col("FG_IndustryGroup27").alias("grp"), "VOL_1Y",
                      gm.alias("group_mean"), (F.col("VOL_1Y") > gm).alias("above"))


def weighted_score_table(tb: Tables, weights: dict[str, float] | None = None) -> DataFrame:
    weights = weights or {f: (2.0 if f == "high_to_price" else 1.0) for f in DAILY_FACTORS}
    z = cs.zscore_sample_clipped(moments=("mean", "std"))
    long = cs.with_moments(daily_factors_long(tb)).select("Dates", "Symbol", "factor", z.alias("z"))
    w = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv])
    wt = F.coalesce(F.try_element_at(w, F.col("factor")), F.lit(0.0))
    g = long.groupBy("Dates", "Symbol").agg(
        F.sum(wt * F.coalesce("z", F.lit(0.0))).alias("ASCORE"),
        F.sum(F.when(F.col("z").isNotNull(), wt)).alias("wsum"))
    return g.select("Dates", "Symbol", "ASCORE", safe_div("ASCORE", "wsum").alias("SCORE"))


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted sum and weighted mean of per-date factor z-scores per symbol."""
    return weighted_score_table(Tables(spark, data_dir))


def best_performer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbol with the highest one-session return on each session."""
    from factorlab.plans.timeseries import period_return_table
    r = period_return_table(Tables(spark, data_dir)).select("Dates", "Symbol", "ret_1")
    return top_k(r, ["Dates"], "ret_1", 1).select("Dates", "Symbol", "ret_1")


def extreme_rank_profile(spark: SparkSession, data_dir: str, model: str = "gbm_m", k: int = 10) -> DataFrame:
    """Factor ranks of the ten best and ten worst scored symbols on each score date."""
    tb = Tables(spark, data_dir)
    picks = top_bottom(tb, model, k, k).select("Dates", F.when(F.col("side") == "long", "best")
                                               .otherwise("worst").alias("side"), "Symbol")
    long = daily_factors_long(tb)
    ranks = long.select("Dates", "Symbol", "factor", average_rank("value", ["Dates", "factor"]).alias("rank"))
    ranks = ranks.join(picks.select("Dates").distinct(), "Dates", "left_semi")
    grid = picks.select("*", F.explode(F.array(*[F.lit(f) for f in DAILY_FACTORS])).alias("factor"))
    return grid.join(ranks, ["Dates", "Symbol", "factor"], "left").select("Dates", "side", "Symbol", "factor", "rank")
