"""Calendar, catalog and delivered-panel cleaning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlab.operators import calendar as cal_ops
from factorlab.operators.catalog import resolve_items, search_factors
from factorlab.operators.clean import daily_labels, drop_all_null, recode_growth
from factorlab.operators.market import index_snapshots
from factorlab.sources.tables import FLOW_MEASURES, Tables

# ---------------------------------------------------------------- calendar


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading sessions (distinct price dates) with a dense 1-based ordinal."""
    return cal_ops.trading_calendar(Tables(spark, data_dir).prices)


TRADING_CALENDAR_SQL = """
SELECT Dates, CAST(row_number() OVER (ORDER BY Dates) AS INT) AS t
FROM (SELECT DISTINCT Dates FROM prices)
"""


def snap_to_trading_day(spark: SparkSession, data_dir: str, horizon: int = 20) -> DataFrame:
    """Every calendar day mapped to the next and the previous session within 20 days."""
    return cal_ops.snap_to_trading_day(Tables(spark, data_dir).prices, horizon)


SNAP_TO_TRADING_DAY_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(Dates) FROM s)::TIMESTAMP,
                                     (SELECT max(Dates) FROM s)::TIMESTAMP,
                                     INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day,
  (SELECT min(Dates) FROM s WHERE Dates >= day AND Dates <= day + 20) AS session_after,
  (SELECT max(Dates) FROM s WHERE Dates > day - 20 AND Dates <= day) AS session_before
FROM days
"""


def trading_day_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session -250, -60, -20, -1, 1 and 20 positions away from each session."""
    return cal_ops.trading_day_offset(Tables(spark, data_dir).prices)


TRADING_DAY_OFFSET_SQL = """
WITH cal AS (SELECT Dates, row_number() OVER (ORDER BY Dates) AS t FROM (SELECT DISTINCT Dates FROM prices)),
o AS (SELECT unnest([-250, -60, -20, -1, 1, 20]) AS dd)
SELECT c.Dates, CAST(o.dd AS INT) AS dd, c2.Dates AS shifted
FROM cal c CROSS JOIN o LEFT JOIN cal c2 ON c2.t = c.t + o.dd
"""


def month_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last session of each calendar month, with the month's session count."""
    return cal_ops.month_end_dates(Tables(spark, data_dir).prices)


MONTH_END_DATES_SQL = """
SELECT CAST(date_trunc('month', Dates) AS DATE) AS month, max(Dates) AS Dates,
       CAST(count(*) AS INT) AS n_sessions
FROM (SELECT DISTINCT Dates FROM prices) GROUP BY 1
"""


def week_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last session of each Sunday-to-Saturday week."""
    return cal_ops.week_end_dates(Tables(spark, data_dir).prices)


WEEK_END_DATES_SQL = """
SELECT CAST(Dates + CAST(6 - dayofweek(Dates) AS INTEGER) AS DATE) AS week_end, max(Dates) AS Dates
FROM (SELECT DISTINCT Dates FROM prices) GROUP BY 1
"""


def previous_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest Monday-to-Friday date strictly before each session."""
    s = cal_ops.sessions(Tables(spark, data_dir).prices)
    return s.select("Dates", cal_ops.previous_weekday(F.col("Dates")).alias("prev_weekday"))


PREVIOUS_WEEKDAY_SQL = """
SELECT Dates, CAST(Dates - CASE dayofweek(Dates) WHEN 1 THEN 3 WHEN 0 THEN 2 ELSE 1 END AS DATE) AS prev_weekday
FROM (SELECT DISTINCT Dates FROM prices)
"""


def fiscal_blend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of the next fiscal year's estimate per session (month/12, shifted
    one month on a month's last session)."""
    return cal_ops.fiscal_blend_ratio(Tables(spark, data_dir).prices)


FISCAL_BLEND_RATIO_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
me AS (SELECT max(Dates) AS d FROM s GROUP BY date_trunc('month', Dates))
SELECT Dates, CAST(CASE WHEN Dates IN (SELECT d FROM me) THEN ((month(Dates) + 1) % 13) / 12.0
                        ELSE month(Dates) / 12.0 END AS DOUBLE) AS rho
FROM s
"""

# ---------------------------------------------------------------- cleaning


def consensus_token_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPS-growth consensus text to numbers; status tokens to -999 / 999."""
    c = Tables(spark, data_dir).consensus
    return c.select("Dates", "Symbol", recode_growth("BPSG_E3").alias("bpsg"))


CONSENSUS_TOKEN_RECODE_SQL = r"""
SELECT Dates, Symbol,
  CASE WHEN BPSG_E3 IN ('적전', '적지') THEN -999.0
       WHEN BPSG_E3 = '흑전' THEN 999.0
       WHEN regexp_full_match(trim(BPSG_E3), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(BPSG_E3) AS DOUBLE)
  END::DOUBLE AS bpsg
FROM consensus
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price keys delivered more than once, with row and version counts."""
    p = Tables(spark, data_dir).prices
    agg = p.groupBy("Dates", "Symbol").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("loaded_at").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        (F.count_distinct("AdjPrc") > 1).alias("price_changed"))
    return agg.where("n_rows > 1")


DUPLICATE_KEY_REPORT_SQL = """
SELECT Dates, Symbol, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       count(DISTINCT AdjPrc) > 1 AS price_changed
FROM prices GROUP BY Dates, Symbol HAVING count(*) > 1
"""


def flows_drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investor-flow rows that carry at least one measure (repeats kept)."""
    return drop_all_null(Tables(spark, data_dir).flows, FLOW_MEASURES)


FLOWS_DROP_EMPTY_SQL = """
SELECT * FROM flows
WHERE NOT (NetVol_Inst_20D IS NULL AND invTrst_20avg IS NULL AND invTrst_60avg IS NULL
           AND invTrst_120avg IS NULL AND netamt_for20 IS NULL AND netamt_for60 IS NULL
           AND netamt_for120 IS NULL)
"""


def flagship_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship index members on each month-end listings date."""
    lst = Tables(spark, data_dir).listings
    me = cal_ops.month_end_dates(lst).select("Dates")
    members = (lst.where(F.col("KOSPI200YN") == "Y").select("Dates", "Symbol").distinct()
               .join(F.broadcast(me), "Dates"))
    return members.select(
        "Dates", "Symbol", F.lit(True).alias("ever_member"),
        F.min("Dates").over(Window.partitionBy("Symbol")).alias("first_member_date"))


FLAGSHIP_UNIVERSE_SQL = """
WITH me AS (SELECT max(Dates) AS Dates FROM (SELECT DISTINCT Dates FROM listings)
            GROUP BY date_trunc('month', Dates)),
m AS (SELECT DISTINCT l.Dates, l.Symbol FROM listings l JOIN me USING (Dates) WHERE l.KOSPI200YN = 'Y')
SELECT Dates, Symbol, true AS ever_member, min(Dates) OVER (PARTITION BY Symbol) AS first_member_date FROM m
"""


def label_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector and size labels carried forward over every listings date of each
    symbol's listed life."""
    lst = Tables(spark, data_dir).listings
    cal = cal_ops.trading_calendar(lst)
    d = daily_labels(lst, ["FG_Sector_Idx", "KSECapSize"]).join(F.broadcast(cal), "Dates")
    ws = Window.partitionBy("Symbol").orderBy("t")
    upto = ws.rowsBetween(Window.unboundedPreceding, 0)
    rows = d.select(
        "Symbol", "t",
        F.last("FG_Sector_Idx", ignorenulls=True).over(upto).alias("sector"),
        F.last("KSECapSize", ignorenulls=True).over(upto).alias("size_class"),
        F.lead("t").over(ws).alias("t_next"))
    grid = rows.select(
        "Symbol", F.explode(F.sequence("t", F.coalesce(F.col("t_next") - 1, F.col("t")))).alias("t"),
        "sector", "size_class")
    return grid.join(F.broadcast(cal), "t").select("Dates", "Symbol", "sector", "size_class")


LABEL_FORWARD_FILL_SQL = """
WITH cal AS (SELECT Dates FROM (SELECT DISTINCT Dates FROM listings)),
d AS (SELECT Dates, Symbol, min(FG_Sector_Idx) AS sec, min(KSECapSize) AS sz FROM listings GROUP BY ALL),
span AS (SELECT Symbol, min(Dates) AS lo, max(Dates) AS hi FROM d GROUP BY Symbol),
grid AS (SELECT s.Symbol, c.Dates FROM span s JOIN cal c ON c.Dates BETWEEN s.lo AND s.hi)
SELECT g.Dates, g.Symbol,
  last_value(d.sec IGNORE NULLS) OVER (PARTITION BY g.Symbol ORDER BY g.Dates
     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sector,
  last_value(d.sz IGNORE NULLS) OVER (PARTITION BY g.Symbol ORDER BY g.Dates
     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS size_class
FROM grid g LEFT JOIN d ON d.Symbol = g.Symbol AND d.Dates = g.Dates
"""

# Sector labels as delivered (Korean) -> English names.
SECTOR_NAMES_EN = {
    "에너지": "Energy",
    "소재": "Materials",
    "산업재": "Industrials",
    "경기관련소비재": "Consumer Discretionary",
    "필수소비재": "Consumer Staples",
    "건강관리": "Health Care",
    "금융": "Financials",
    "IT": "Information Technology",
    "커뮤니케이션서비스": "Communication Services",
}


def sector_label_translate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector labels with their English names and row counts."""
    lst = Tables(spark, data_dir).listings
    mapping = F.create_map(*[F.lit(x) for kv in SECTOR_NAMES_EN.items() for x in kv])
    counts = lst.groupBy(F.col("FG_Sector_Idx").alias("sector_kr")).agg(F.count("*").alias("n_rows"))
    return counts.select("sector_kr", F.try_element_at(mapping, F.col("sector_kr")).alias("sector_en"), "n_rows")


SECTOR_LABEL_TRANSLATE_SQL = """
SELECT FG_Sector_Idx AS sector_kr,
  CASE FG_Sector_Idx WHEN '에너지' THEN 'Energy' WHEN '소재' THEN 'Materials'
    WHEN '산업재' THEN 'Industrials' WHEN '경기관련소비재' THEN 'Consumer Discretionary'
    WHEN '필수소비재' THEN 'Consumer Staples' WHEN '건강관리' THEN 'Health Care'
    WHEN '금융' THEN 'Financials' WHEN 'IT' THEN 'Information Technology'
    WHEN '커뮤니케이션서비스' THEN 'Communication Services' END AS sector_en,
  count(*) AS n_rows
FROM listings GROUP BY FG_Sector_Idx
"""


def factor_catalog_search(spark: SparkSession, data_dir: str, keyword: str = "momentum") -> DataFrame:
    """Factors matching a keyword in name or description, one group each."""
    return search_factors(Tables(spark, data_dir).factor_catalog, keyword)


FACTOR_CATALOG_SEARCH_SQL = """
WITH m AS (SELECT DISTINCT factor FROM factor_catalog
           WHERE contains(lower(factor), 'momentum') OR contains(lower(description), 'momentum'))
SELECT f.factor, min(f.factor_group) AS factor_group,
       arg_min(f.description, f.factor_group) AS description,
       count(DISTINCT f.factor_group) AS n_groups
FROM factor_catalog f JOIN m USING (factor) GROUP BY f.factor
"""


def catalog_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor item code to logical name and physical columns, newest first."""
    return resolve_items(Tables(spark, data_dir).item_catalog)


CATALOG_RESOLVE_SQL = """
WITH c AS (SELECT DISTINCT Item_Code, trim(DB_col_name) AS col FROM item_catalog),
o AS (SELECT Item_Code, col,
        CASE WHEN contains(col, '_TQ') THEN 1 WHEN contains(col, '_LQ') THEN 2
             WHEN contains(col, '_2LQ') THEN 3 WHEN contains(col, '_3LQ') THEN 4 ELSE 5 END AS k
      FROM c),
a AS (SELECT Item_Code, list(col ORDER BY k, col) AS columns FROM o GROUP BY Item_Code),
b AS (SELECT Item_Code, min(logical_name) AS logical_name, min(unit) AS unit FROM item_catalog GROUP BY Item_Code)
SELECT b.Item_Code, logical_name, unit, columns, CAST(len(columns) AS INT) AS n_columns
FROM b JOIN a USING (Item_Code)
"""


def holdings_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings with repeated lines averaged, dated at the session before the trade date."""
    tb = Tables(spark, data_dir)
    from factorlab.operators.portfolio import normalize_holdings
    return normalize_holdings(tb.holdings, cal_ops.sessions(tb.prices))


HOLDINGS_NORMALIZE_SQL = """
WITH s AS (SELECT DISTINCT Dates FROM prices),
h AS (SELECT portfolio, dates, code, avg(weights) AS weight FROM holdings GROUP BY ALL),
m AS (SELECT d.dates, (SELECT max(Dates) FROM s WHERE s.Dates < d.dates) AS as_of
      FROM (SELECT DISTINCT dates FROM h) d)
SELECT h.portfolio, m.as_of, h.code, h.weight,
       sum(h.weight) OVER (PARTITION BY h.portfolio, m.as_of) AS weight_sum
FROM h JOIN m USING (dates) WHERE m.as_of IS NOT NULL
"""


def score_panel_load(spark: SparkSession, data_dir: str, model: str = "gbm_m") -> DataFrame:
    """One model's scores as a long (Dates, Symbol) panel, NaN as null."""
    from factorlab.operators.scores import score_panel
    return score_panel(Tables(spark, data_dir).model_scores, model)


SCORE_PANEL_LOAD_SQL = """
SELECT Dates, Symbol, CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
       count(CASE WHEN isnan(score) THEN NULL ELSE score END) OVER (PARTITION BY Dates) AS n_scored
FROM model_scores WHERE model = 'gbm_m'
"""


def benchmark_load(spark: SparkSession, data_dir: str, index_code: str = "TOP200",
                   next_day: str = "N") -> DataFrame:
    """One index's daily constituent snapshots with parsed dates."""
    snap = index_snapshots(Tables(spark, data_dir).index_members, index_code, next_day)
    return snap.select(F.col("date"), F.col("Symbol").alias("symbol"), "name", "close", "idx_weight",
                       "num_shares", "float_rate", "idx_num_shares", "idx_cap")


BENCHMARK_LOAD_SQL = """
SELECT DISTINCT CAST(strptime(base_date, '%Y%m%d') AS DATE) AS date, Symbol AS symbol, name, close,
       idx_weight, num_shares, float_rate, idx_num_shares, idx_cap
FROM index_members WHERE index_code = 'TOP200' AND next_day = 'N'
"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels per classification column and factors per catalog group."""
    tb = Tables(spark, data_dir)
    cols = ["KSECapSize", "FG_Sector_Idx", "FG_IndustryGroup_Idx", "FG_IndustryGroup27", "KLCAIndustry"]
    agg = tb.listings.agg(*[F.count_distinct(c).alias(f"n_{i}") for i, c in enumerate(cols)],
                          *[F.max(F.col(c).isNull()).alias(f"z_{i}") for i, c in enumerate(cols)])
    labels = agg.select(F.explode(F.array(*[
        F.struct(F.lit("label").alias("kind"), F.lit(c).alias("name"), F.col(f"n_{i}").alias("n"),
                 F.coalesce(F.col(f"z_{i}"), F.lit(False)).alias("has_null"))
        for i, c in enumerate(cols)])).alias("r")).select("r.*")
    groups = tb.factor_catalog.groupBy("factor_group").agg(F.count_distinct("factor").alias("n")).select(
        F.lit("group").alias("kind"), F.col("factor_group").alias("name"), "n", F.lit(False).alias("has_null"))
    return labels.unionByName(groups)


DISTINCT_COUNTS_SQL = """
SELECT 'label' AS kind, name, n, has_null FROM (
  SELECT 'KSECapSize' AS name, count(DISTINCT KSECapSize) AS n, bool_or(KSECapSize IS NULL) AS has_null FROM listings
  UNION ALL SELECT 'FG_Sector_Idx', count(DISTINCT FG_Sector_Idx), bool_or(FG_Sector_Idx IS NULL) FROM listings
  UNION ALL SELECT 'FG_IndustryGroup_Idx', count(DISTINCT FG_IndustryGroup_Idx), bool_or(FG_IndustryGroup_Idx IS NULL) FROM listings
  UNION ALL SELECT 'FG_IndustryGroup27', count(DISTINCT FG_IndustryGroup27), bool_or(FG_IndustryGroup27 IS NULL) FROM listings
  UNION ALL SELECT 'KLCAIndustry', count(DISTINCT KLCAIndustry), bool_or(KLCAIndustry IS NULL) FROM listings)
UNION ALL
SELECT 'group', factor_group, count(DISTINCT factor), false FROM factor_catalog GROUP BY factor_group
"""
