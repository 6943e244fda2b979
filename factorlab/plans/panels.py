"""Panel assembly jobs: merges, universes, snapshots and as-of attachments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.operators import calendar as cal_ops
from factorlab.operators.asof import asof_fill, latest_date_on_or_before, snapshot_asof
from factorlab.operators.calendar import calendar_table
from factorlab.operators.clean import latest_prices
from factorlab.operators.market import index_snapshots, price_panel
from factorlab.operators.portfolio import average_holdings, daily_held_weights as held_weights
from factorlab.operators.scores import valid_score
from factorlab.sources.tables import Tables


def _typed_null(t: str):
    return F.lit(None).cast(t)


def market_panel_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices, flows, consensus and company panels merged to one row per key.

    Written as one union and one grouped aggregate rather than a chain of full
    outer joins: every source is shuffled once on (Dates, Symbol) and repeats
    collapse map-side.
    """
    tb = Tables(spark, data_dir)
    cols = {"px": "struct<AdjPrc:double,MktCap:double>", "loaded_at": "timestamp",
            "NetVol_Inst_20D": "double", "eps_fwd": "double", "OI_E3_ic": "double",
            "Name": "string", "KLCAIndustry": "string"}

    def side(df, **given):
        return df.select("Dates", "Symbol", *[
            (given[c] if c in given else _typed_null(t)).alias(c) for c, t in cols.items()])

    u = (side(tb.prices, px=F.struct("AdjPrc", "MktCap"), loaded_at=F.col("loaded_at"))
         .unionByName(side(tb.flows, NetVol_Inst_20D=F.col("NetVol_Inst_20D")))
         .unionByName(side(tb.consensus, eps_fwd=F.col("eps_fwd"), OI_E3_ic=F.col("OI_E3_ic")))
         .unionByName(side(tb.listings, Name=F.col("Name"), KLCAIndustry=F.col("KLCAIndustry"))))
    g = u.groupBy("Dates", "Symbol").agg(
        F.max_by("px", "loaded_at").alias("px"),
        F.min("NetVol_Inst_20D").alias("NetVol_Inst_20D"),
        F.min("eps_fwd").alias("eps_fwd"), F.min("OI_E3_ic").alias("OI_E3_ic"),
        F.min("Name").alias("Name"), F.min("KLCAIndustry").alias("KLCAIndustry"))
    return g.select("Dates", "Symbol", F.col("px.AdjPrc").alias("AdjPrc"), F.col("px.MktCap").alias("MktCap"),
                    "NetVol_Inst_20D", "eps_fwd", "OI_E3_ic", "Name", "KLCAIndustry")


MARKET_PANEL_MERGE_SQL = """
WITH p AS (SELECT Dates, Symbol, AdjPrc, MktCap FROM prices
           QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1),
f AS (SELECT Dates, Symbol, min(NetVol_Inst_20D) AS NetVol_Inst_20D FROM flows GROUP BY ALL),
c AS (SELECT Dates, Symbol, min(eps_fwd) AS eps_fwd, min(OI_E3_ic) AS OI_E3_ic FROM consensus GROUP BY ALL),
l AS (SELECT Dates, Symbol, min(Name) AS Name, min(KLCAIndustry) AS KLCAIndustry FROM listings GROUP BY ALL),
k AS (SELECT Dates, Symbol FROM p UNION SELECT Dates, Symbol FROM f
      UNION SELECT Dates, Symbol FROM c UNION SELECT Dates, Symbol FROM l)
SELECT k.Dates, k.Symbol, p.AdjPrc, p.MktCap, f.NetVol_Inst_20D, c.eps_fwd, c.OI_E3_ic, l.Name, l.KLCAIndustry
FROM k LEFT JOIN p USING (Dates, Symbol) LEFT JOIN f USING (Dates, Symbol)
LEFT JOIN c USING (Dates, Symbol) LEFT JOIN l USING (Dates, Symbol)
"""


def month_end_members(tb: Tables, cal: DataFrame | None = None) -> DataFrame:
    """Flagship members on each month-end session: (Dates, Symbol, idx_weight, idx_cap)."""
    cal = cal if cal is not None else calendar_table(tb.prices)
    me = cal.where("is_month_end").select("Dates")
    snap = index_snapshots(tb.index_members)
    return snap.join(F.broadcast(me), snap["date"] == me["Dates"]).select(
        "Dates", "Symbol", "idx_weight", "idx_cap")


def universe_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship members at month ends with sector, industry, liquidity and consensus."""
    tb = Tables(spark, data_dir)
    cal = calendar_table(tb.prices)
    mem = month_end_members(tb, cal).select("Dates", "Symbol", (F.col("idx_weight") / 100.0).alias("b"))
    mem = asof_fill(mem, tb.listings.select("Dates", "Symbol", "FG_Sector_Idx", "KLCAIndustry"),
                    ["Symbol"], "Dates", ["FG_Sector_Idx", "KLCAIndustry"])
    px = latest_prices(tb.prices, ["Amt_Avg_20D"]).select("Dates", "Symbol", F.col("Amt_Avg_20D").alias("amt20"))
    cons = tb.consensus.select("Dates", "Symbol", F.col("OI_E3_ic").alias("op_fy0")).dropDuplicates(["Dates", "Symbol"])
    out = mem.join(px, ["Dates", "Symbol"], "left").join(cons, ["Dates", "Symbol"], "left")
    return out.select("Dates", "Symbol", "b", F.col("FG_Sector_Idx").alias("sector"),
                      F.col("KLCAIndustry").alias("industry"), "amt20", "op_fy0")


UNIVERSE_ATTRIBUTES_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
me AS (SELECT max(Dates) AS Dates FROM s GROUP BY date_trunc('month', Dates)),
m AS (SELECT DISTINCT CAST(strptime(base_date, '%Y%m%d') AS DATE) AS Dates, Symbol, idx_weight / 100.0 AS b
      FROM index_members WHERE index_code = 'TOP200' AND next_day = 'N'),
mm AS (SELECT m.* FROM m JOIN me USING (Dates)),
p AS (SELECT Dates, Symbol, Amt_Avg_20D FROM prices
      QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1)
SELECT mm.Dates, mm.Symbol, mm.b,
  (SELECT arg_max(l.FG_Sector_Idx, l.Dates) FROM listings l
   WHERE l.Symbol = mm.Symbol AND l.Dates <= mm.Dates AND l.FG_Sector_Idx IS NOT NULL) AS sector,
  (SELECT arg_max(l.KLCAIndustry, l.Dates) FROM listings l
   WHERE l.Symbol = mm.Symbol AND l.Dates <= mm.Dates AND l.KLCAIndustry IS NOT NULL) AS industry,
  p.Amt_Avg_20D AS amt20, c.OI_E3_ic AS op_fy0
FROM mm LEFT JOIN p USING (Dates, Symbol) LEFT JOIN consensus c USING (Dates, Symbol)
"""


def weekly_panel(tb: Tables, cal: DataFrame, columns) -> DataFrame:
    """Latest prices on weekly dates (last session of each week) with ordinal w."""
    px = price_panel(tb.prices, columns, cal)
    return px.where("is_week_end")


def weekly_lagged_snapshots(spark: SparkSession, data_dir: str, warmup: int = 156) -> DataFrame:
    """Flagship members on each weekly date after a warm-up, paired with their
    prices 4, 12 and 48 weekly dates earlier."""
    tb = Tables(spark, data_dir)
    cal = calendar_table(tb.prices)
    wk = weekly_panel(tb, cal, ["AdjPrc"])
    ws = Window.partitionBy("Symbol").orderBy("w")

    def back(n):
        return F.first(F.struct(F.col("AdjPrc").alias("p"))).over(ws.rangeBetween(-n, -n))

    lagged = wk.select("Dates", "Symbol", "w", F.col("AdjPrc").alias("px"),
                       back(4).alias("b1"), back(12).alias("b3"), back(48).alias("b12"))
    lagged = lagged.where((F.col("w") > warmup) & F.col("b1").isNotNull() & F.col("b3").isNotNull()
                          & F.col("b12").isNotNull())
    snap = index_snapshots(tb.index_members).select(F.col("date").alias("Dates"), "Symbol")
    return lagged.join(snap, ["Dates", "Symbol"]).select(
        "Dates", "Symbol", "px", F.col("b1.p").alias("px_1m"), F.col("b3.p").alias("px_3m"),
        F.col("b12.p").alias("px_12m"))


WEEKLY_LAGGED_SNAPSHOTS_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
wk AS (SELECT max(Dates) AS Dates FROM s GROUP BY Dates + CAST(6 - dayofweek(Dates) AS INTEGER)),
wn AS (SELECT Dates, row_number() OVER (ORDER BY Dates) AS w FROM wk),
p AS (SELECT Dates, Symbol, AdjPrc FROM prices
      QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1),
pw AS (SELECT p.*, wn.w FROM p JOIN wn USING (Dates)),
m AS (SELECT DISTINCT CAST(strptime(base_date, '%Y%m%d') AS DATE) AS Dates, Symbol
      FROM index_members WHERE index_code = 'TOP200' AND next_day = 'N')
SELECT a.Dates, a.Symbol, a.AdjPrc AS px, b.AdjPrc AS px_1m, c.AdjPrc AS px_3m, d.AdjPrc AS px_12m
FROM pw a JOIN m USING (Dates, Symbol)
JOIN pw b ON b.Symbol = a.Symbol AND b.w = a.w - 4
JOIN pw c ON c.Symbol = a.Symbol AND c.w = a.w - 12
JOIN pw d ON d.Symbol = a.Symbol AND d.w = a.w - 48
WHERE a.w > 156
"""


def price_offset_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each month end: price now, one session ahead (within 21 days), 60 and
    180 calendar days back snapped to sessions, and consensus 60 days back."""
    tb = Tables(spark, data_dir)
    cal = calendar_table(tb.prices)
    spine = cal_ops.snap_to_trading_day(tb.prices, 20)
    me = cal.where("is_month_end").select(F.col("Dates").alias("d"))

    def snap(offset, col, name):
        s = spine.select(F.col("day").alias(f"day_{name}"), F.col(col).alias(name))
        return lambda df: df.join(F.broadcast(s), F.date_add("d", offset) == F.col(f"day_{name}"), "left").drop(f"day_{name}")

    for offset, col, name in [(1, "session_after", "s_next"), (-60, "session_before", "s_60"),
                              (-180, "session_before", "s_180")]:
        me = snap(offset, col, name)(me)
    px = latest_prices(tb.prices, ["AdjPrc"]).select("Dates", "Symbol", "AdjPrc")
    now = px.join(F.broadcast(me), px["Dates"] == me["d"]).select("Symbol", "d", F.col("AdjPrc").alias("p_now"), "s_next", "s_60", "s_180")
    req = now.select("Symbol", "d", "p_now", F.explode(F.array(
        F.struct(F.lit("next").alias("k"), F.col("s_next").alias("at")),
        F.struct(F.lit("60").alias("k"), F.col("s_60").alias("at")),
        F.struct(F.lit("180").alias("k"), F.col("s_180").alias("at")))).alias("r"))
    req = req.select("Symbol", "d", "p_now", "r.k", F.col("r.at").alias("Dates"))
    cons = tb.consensus.select("Dates", "Symbol", "OI_E3_ic").dropDuplicates(["Dates", "Symbol"])
    hit = req.join(px, ["Symbol", "Dates"], "left").join(cons, ["Symbol", "Dates"], "left")
    out = hit.groupBy("d", "Symbol").agg(
        F.first("p_now").alias("p_now"),
        F.max(F.when(F.col("k") == "next", F.col("AdjPrc"))).alias("p_next"),
        F.max(F.when(F.col("k") == "60", F.col("AdjPrc"))).alias("p_60"),
        F.max(F.when(F.col("k") == "180", F.col("AdjPrc"))).alias("p_180"),
        F.max(F.when(F.col("k") == "60", F.col("OI_E3_ic"))).alias("op_60"))
    return out.select(F.col("d").alias("Dates"), "Symbol", "p_now", "p_next", "p_60", "p_180", "op_60")


PRICE_OFFSET_LOOKUP_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
me AS (SELECT max(Dates) AS d FROM s GROUP BY date_trunc('month', Dates)),
sn AS (SELECT d,
  (SELECT min(Dates) FROM s WHERE Dates >= d + 1 AND Dates <= d + 21) AS s_next,
  (SELECT max(Dates) FROM s WHERE Dates > d - 80 AND Dates <= d - 60) AS s_60,
  (SELECT max(Dates) FROM s WHERE Dates > d - 200 AND Dates <= d - 180) AS s_180 FROM me),
p AS (SELECT Dates, Symbol, AdjPrc FROM prices
      QUALIFY row_number() OVER (PARTITION BY Dates, Symbol ORDER BY loaded_at DESC) = 1)
SELECT sn.d AS Dates, a.Symbol, a.AdjPrc AS p_now, b.AdjPrc AS p_next, c.AdjPrc AS p_60,
       e.AdjPrc AS p_180, k.OI_E3_ic AS op_60
FROM sn JOIN p a ON a.Dates = sn.d
LEFT JOIN p b ON b.Symbol = a.Symbol AND b.Dates = sn.s_next
LEFT JOIN p c ON c.Symbol = a.Symbol AND c.Dates = sn.s_60
LEFT JOIN p e ON e.Symbol = a.Symbol AND e.Dates = sn.s_180
LEFT JOIN consensus k ON k.Symbol = a.Symbol AND k.Dates = sn.s_60
"""


def benchmark_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session the whole latest flagship snapshot on or before it."""
    tb = Tables(spark, data_dir)
    snap = index_snapshots(tb.index_members).select(
        F.col("date").alias("snapshot_date"), "Symbol", (F.col("idx_weight") / 100.0).alias("b"))
    out = snapshot_asof(cal_ops.sessions(tb.prices), snap, "snapshot_date")
    return out.select("Dates", "snapshot_date", "Symbol", "b")


BENCHMARK_ASOF_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
snap AS (SELECT DISTINCT CAST(strptime(base_date, '%Y%m%d') AS DATE) AS snapshot_date, Symbol, idx_weight
         FROM index_members WHERE index_code = 'TOP200' AND next_day = 'N'),
m AS (SELECT Dates, (SELECT max(snapshot_date) FROM snap WHERE snapshot_date <= Dates) AS snapshot_date FROM s)
SELECT m.Dates, m.snapshot_date, snap.Symbol, snap.idx_weight / 100.0 AS b
FROM m JOIN snap USING (snapshot_date)
"""


def regime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market regime in force on each session, and the date it started."""
    tb = Tables(spark, data_dir)
    return regime_per_session(cal_ops.sessions(tb.prices), tb.regimes)


def regime_per_session(sessions: DataFrame, regimes: DataFrame) -> DataFrame:
    anchors = regimes.select(F.col("date").alias("anchor"))
    m = latest_date_on_or_before(sessions, anchors, "regime_since")
    m = m.where(F.col("regime_since").isNotNull())
    r = regimes.select(F.col("date").alias("regime_since"), "regime")
    return m.join(F.broadcast(r), "regime_since").select("Dates", "regime", "regime_since")


REGIME_DAILY_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
m AS (SELECT Dates, (SELECT max(date) FROM regimes WHERE date <= Dates) AS regime_since FROM s)
SELECT m.Dates, r.regime, m.regime_since FROM m JOIN regimes r ON r.date = m.regime_since
"""


def esg_for_month_ends(tb: Tables, cal: DataFrame) -> DataFrame:
    """Flagship month-end members with the ESG grades valid on that date."""
    mem = month_end_members(tb, cal)
    y, m = F.year("Dates"), F.month("Dates")
    mem = mem.withColumn("g_year", F.when(m <= 6, y - 1).otherwise(y)) \
             .withColumn("g_half", F.when(m <= 6, F.lit(2)).otherwise(F.lit(1)))
    g = tb.esg_grades.select(F.col("year").alias("g_year"), F.col("half").alias("g_half"), "Symbol",
                             "grade_a", "grade_b").dropDuplicates(["g_year", "g_half", "Symbol"])
    return mem.join(g, ["g_year", "g_half", "Symbol"], "left")


def esg_half_year_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """ESG grades valid at each month end attached to flagship members."""
    tb = Tables(spark, data_dir)
    out = esg_for_month_ends(tb, calendar_table(tb.prices))
    return out.select("Dates", "Symbol", "grade_a", "grade_b")


ESG_HALF_YEAR_JOIN_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
me AS (SELECT max(Dates) AS Dates FROM s GROUP BY date_trunc('month', Dates)),
m AS (SELECT DISTINCT CAST(strptime(base_date, '%Y%m%d') AS DATE) AS Dates, Symbol
      FROM index_members WHERE index_code = 'TOP200' AND next_day = 'N'),
mm AS (SELECT m.* FROM m JOIN me USING (Dates))
SELECT mm.Dates, mm.Symbol, g.grade_a, g.grade_b
FROM mm LEFT JOIN esg_grades g ON g.Symbol = mm.Symbol
  AND g.year = CASE WHEN month(mm.Dates) <= 6 THEN year(mm.Dates) - 1 ELSE year(mm.Dates) END
  AND g.half = CASE WHEN month(mm.Dates) <= 6 THEN 2 ELSE 1 END
"""


def _members_on_score_dates(tb: Tables, model: str) -> tuple[DataFrame, DataFrame]:
    scores = tb.model_scores.where(F.col("model") == F.lit(model)).select(
        "Dates", "Symbol", valid_score().alias("score"))
    dates = scores.select("Dates").distinct()
    snap = index_snapshots(tb.index_members).select(F.col("date").alias("Dates"), "Symbol", "idx_weight", "idx_cap")
    members = snap.join(F.broadcast(dates), "Dates")
    return scores, members


def score_benchmark_align(spark: SparkSession, data_dir: str, model: str = "gbm_m") -> DataFrame:
    """Model scores aligned to benchmark members, unscored members at zero."""
    tb = Tables(spark, data_dir)
    scores, members = _members_on_score_dates(tb, model)
    j = members.select("Dates", "Symbol", F.lit(True).alias("member")).join(
        scores.where(F.col("score").isNotNull()), ["Dates", "Symbol"], "full")
    j = j.withColumn("n_dropped", F.sum(F.when(F.col("member").isNull(), 1).otherwise(0))
                     .over(Window.partitionBy("Dates")))
    return j.where(F.col("member")).select(
        "Dates", "Symbol", F.coalesce("score", F.lit(0.0)).alias("score"),
        F.col("score").isNotNull().alias("scored"), F.col("n_dropped").cast("long").alias("n_dropped"))


SCORE_BENCHMARK_ALIGN_SQL = """
WITH sc AS (SELECT Dates, Symbol, score FROM model_scores WHERE model = 'gbm_m'),
ok AS (SELECT Dates, Symbol, score FROM sc WHERE score IS NOT NULL AND NOT isnan(score)),
m AS (SELECT DISTINCT CAST(strptime(base_date, '%Y%m%d') AS DATE) AS Dates, Symbol
      FROM index_members WHERE index_code = 'TOP200' AND next_day = 'N'),
mm AS (SELECT m.* FROM m WHERE Dates IN (SELECT Dates FROM sc)),
dropped AS (SELECT Dates, count(*) AS n FROM ok WHERE (Dates, Symbol) NOT IN (SELECT Dates, Symbol FROM mm) GROUP BY Dates)
SELECT mm.Dates, mm.Symbol, coalesce(ok.score, 0.0) AS score, ok.score IS NOT NULL AS scored,
       coalesce(dropped.n, 0) AS n_dropped
FROM mm LEFT JOIN ok USING (Dates, Symbol) LEFT JOIN dropped USING (Dates)
"""


def benchmark_unscored(spark: SparkSession, data_dir: str, model: str = "gbm_m") -> DataFrame:
    """Benchmark members without a usable model score on each score date."""
    tb = Tables(spark, data_dir)
    scores, members = _members_on_score_dates(tb, model)
    ok = scores.where(F.col("score").isNotNull()).select("Dates", "Symbol")
    return members.select("Dates", "Symbol").join(ok, ["Dates", "Symbol"], "left_anti")


BENCHMARK_UNSCORED_SQL = """
WITH sc AS (SELECT Dates, Symbol, score FROM model_scores WHERE model = 'gbm_m'),
m AS (SELECT DISTINCT CAST(strptime(base_date, '%Y%m%d') AS DATE) AS Dates, Symbol
      FROM index_members WHERE index_code = 'TOP200' AND next_day = 'N')
SELECT Dates, Symbol FROM m WHERE Dates IN (SELECT Dates FROM sc)
EXCEPT SELECT Dates, Symbol FROM sc WHERE score IS NOT NULL AND NOT isnan(score)
"""


def common_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols with a price, a consensus and a flagship row on each month end."""
    tb = Tables(spark, data_dir)
    cal = calendar_table(tb.prices)
    me = cal.where("is_month_end").select("Dates")
    px = tb.prices.select("Dates", "Symbol").join(F.broadcast(me), "Dates")
    cons = tb.consensus.select("Dates", "Symbol")
    mem = index_snapshots(tb.index_members).select(F.col("date").alias("Dates"), "Symbol")
    return px.join(cons, ["Dates", "Symbol"], "left_semi").join(mem, ["Dates", "Symbol"], "left_semi").distinct()


COMMON_SYMBOLS_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
me AS (SELECT max(Dates) AS Dates FROM s GROUP BY date_trunc('month', Dates))
SELECT DISTINCT p.Dates, p.Symbol FROM prices p JOIN me USING (Dates)
WHERE (p.Dates, p.Symbol) IN (SELECT Dates, Symbol FROM consensus)
  AND (p.Dates, p.Symbol) IN (SELECT CAST(strptime(base_date, '%Y%m%d') AS DATE), Symbol FROM index_members
                              WHERE index_code = 'TOP200' AND next_day = 'N')
"""


def daily_held_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights held on each session: the whole latest holdings file on or before it."""
    tb = Tables(spark, data_dir)
    cal = cal_ops.trading_calendar(tb.prices)
    held = held_weights(average_holdings(tb.holdings), cal)
    return held.select("portfolio", "Dates", "code", "weight", "rebalance_date")


DAILY_HELD_WEIGHTS_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
h AS (SELECT portfolio, dates, code, avg(weights) AS weight FROM holdings GROUP BY ALL),
hd AS (SELECT DISTINCT portfolio, dates FROM h),
m AS (SELECT p.portfolio, s.Dates,
        (SELECT max(dates) FROM hd WHERE hd.portfolio = p.portfolio AND hd.dates <= s.Dates) AS rebalance_date
      FROM (SELECT DISTINCT portfolio FROM hd) p, s)
SELECT m.portfolio, m.Dates, h.code, h.weight, m.rebalance_date
FROM m JOIN h ON h.portfolio = m.portfolio AND h.dates = m.rebalance_date
"""
