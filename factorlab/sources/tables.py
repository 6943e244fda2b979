"""Declared schemas of the research tables and a reader that enforces them.

Each table lives at ``<data_dir>/<name>.parquet``. Reading with a declared
schema keeps types stable across deliveries and lets Catalyst prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

D, S, DBL, I, L, TS = (T.DateType(), T.StringType(), T.DoubleType(),
                       T.IntegerType(), T.LongType(), T.TimestampType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRICE_MEASURES = [
    "AdjPrc", "close", "high", "low", "AdjPrc_High_60D", "high_52w", "low_52w",
    "MktCap", "MktCap_Comm_Pref",
]
PRICE_MEASURES_2 = [
    "Amt_Avg_20D", "Amt_Avg_60D", "trdVol_20avg", "trdVol_60avg", "stdev20",
    "stdev120", "BETA_1Y", "VOL_1Y", "DPS_Adj",
]

FLOW_MEASURES = [
    "NetVol_Inst_20D", "invTrst_20avg", "invTrst_60avg", "invTrst_120avg",
    "netamt_for20", "netamt_for60", "netamt_for120",
]

LISTING_LABELS = [
    "Name", "KOSPI200YN", "KOSPI100YN", "KSECapSize", "FG_Sector_Idx",
    "FG_IndustryGroup_Idx", "FG_IndustryGroup27", "KLCAIndustry",
]

CONSENSUS_MEASURES = [
    "OI_E3_ic", "OI_E3_NextYear_ic", "OI_E3_2yr_ic", "NIP_E3_ic",
    "NIP_E3_NextYear_ic",
]
CONSENSUS_PER_SHARE = [
    "eps_fwd", "eps_tr", "bps_fwd", "bps_tr", "sps_fwd", "sps_tr",
    "earning_fwd", "earning_tr", "cf_fwd",
]

SCHEMAS: dict[str, T.StructType] = {
    "prices": _schema(
        ("Dates", D), ("Symbol", S), *[(c, DBL) for c in PRICE_MEASURES],
        ("ListedShares", L), *[(c, DBL) for c in PRICE_MEASURES_2],
        ("TradeStop", S), ("loaded_at", TS)),
    "listings": _schema(("Dates", D), ("Symbol", S), *[(c, S) for c in LISTING_LABELS]),
    "flows": _schema(("Dates", D), ("Symbol", S), *[(c, DBL) for c in FLOW_MEASURES]),
    "statement_items": _schema(
        ("Dates", D), ("Symbol", S), ("Name", S), ("item", S), ("value", S),
        ("updated_at", TS)),
    "consensus": _schema(
        ("Dates", D), ("Symbol", S), *[(c, DBL) for c in CONSENSUS_MEASURES],
        ("Num_EPS_ESts_E3", I), ("BPSG_E3", S),
        *[(c, DBL) for c in CONSENSUS_PER_SHARE]),
    "index_members": _schema(
        ("base_date", S), ("index_code", S), ("next_day", S), ("Symbol", S),
        ("name", S), ("close", DBL), ("idx_weight", DBL), ("num_shares", L),
        ("float_rate", DBL), ("idx_num_shares", L), ("idx_cap", DBL)),
    "esg_grades": _schema(
        ("year", I), ("half", I), ("Symbol", S), ("Name", S), ("grade_a", S),
        ("grade_b", S)),
    "model_scores": _schema(("Dates", D), ("Symbol", S), ("model", S), ("score", DBL)),
    "holdings": _schema(("dates", D), ("code", S), ("weights", DBL), ("portfolio", S)),
    "regimes": _schema(("date", D), ("regime", I)),
    "item_catalog": _schema(
        ("Item_Code", S), ("DB_col_name", S), ("logical_name", S), ("unit", S)),
    "factor_catalog": _schema(
        ("factor", S), ("factor_group", S), ("description", S),
        ("higher_is_better", T.BooleanType())),
}

DATED_SOURCES = ["prices", "flows", "consensus", "listings", "statement_items"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one research table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).prices`` reads ``prices``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
