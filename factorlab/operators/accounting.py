"""Statement snapshots and trailing-twelve-month accounting aggregates.

A snapshot row carries each accounting item as a four-element array ordered
newest first: [TQ, LQ, 2LQ, 3LQ].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.functions.expr import safe_div
from factorlab.operators.clean import statement_value

QUARTERS = ["TQ", "LQ", "2LQ", "3LQ"]

# output array name -> (item prefix, source suffix)
STATEMENT_FAMILIES = {
    "sales": ("Sales", "ic"),
    "op_income": ("OI", "ic"),
    "book": ("CIE", "ic"),
    "net_income": ("NICI", "ic"),
    "cash_flow": ("CF", "ic"),
    "dep_amort": ("Dep_Amort", "fs1"),
    "int_inc": ("Int_Inc", "fs1"),
    "int_exp": ("Int_Exp", "fs1"),
    "assets": ("Assets", "fs1"),
    "total_equity": ("TA", "fs1"),
    "debt_ratio": ("LE", "fs1"),
}
DIVIDEND_ITEM = "Div_fs1"
MANUFACTURING = "제조업"


def _latest_item(item: str) -> Column:
    """Parsed value of ``item`` from its latest delivery in the group."""
    hit = F.col("item") == F.lit(item)
    return F.max_by(F.when(hit, F.col("__v")), F.when(hit, F.col("updated_at")))


def statement_snapshots(items: DataFrame) -> DataFrame:
    """One row per (Dates, Symbol) with four-quarter arrays per accounting item.

    A single grouped aggregate: for every item the value of its latest delivery
    (greatest ``updated_at``) is picked with a conditional ``max_by``, so there is
    one shuffle on (Dates, Symbol) and no pivot of the whole table.
    """
    v = items.select("Dates", "Symbol", "Name", "item", "updated_at", statement_value("value").alias("__v"))
    aggs = []
    for fam, (prefix, src) in STATEMENT_FAMILIES.items():
        for q in QUARTERS:
            aggs.append(_latest_item(f"{prefix}_{q}_{src}").alias(f"{fam}_{q}"))
    aggs.append(_latest_item(DIVIDEND_ITEM).alias("dividend"))
    name = F.min(F.struct((-F.unix_micros("updated_at")).alias("k"), F.col("Name").alias("n")))["n"]
    g = v.groupBy("Dates", "Symbol").agg(name.alias("Name"), *aggs)
    return g.select("Dates", "Symbol", "Name",
                    *[F.array(*[F.col(f"{fam}_{q}") for q in QUARTERS]).alias(fam) for fam in STATEMENT_FAMILIES],
                    "dividend")


def latest_item_store(items: DataFrame) -> DataFrame:
    """One row per (item, Dates, Symbol): latest delivery with the value parsed."""
    g = items.groupBy("item", "Dates", "Symbol").agg(
        F.max_by(F.struct("Name", "value"), "updated_at").alias("r"))
    return g.select("item", "Dates", "Symbol", F.col("r.Name").alias("Name"),
                    statement_value(F.col("r.value")).alias("value_num"))


# ---- four-quarter aggregates (array expressions, evaluated per row)

def zero_filled(arr: str) -> Column:
    return F.transform(arr, lambda x: F.coalesce(x, F.lit(0.0)))


def _count(arr: Column, pred) -> Column:
    return F.size(F.filter(arr, pred))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def ttm_sales(arr: str = "sales") -> Column:
    q = zero_filled(arr)
    return F.when(_count(q, lambda x: x > 0) >= 3,
                  safe_div(4.0 * _sum(q), _count(q, lambda x: x != 0))).otherwise(F.lit(0.0))


def ttm_net_profit(arr: str = "net_income") -> Column:
    q = zero_filled(arr)
    return F.when(_count(q, lambda x: x != 0) >= 2, _sum(q)).otherwise(F.lit(0.0))


def ttm_equity(arr: str = "book") -> Column:
    raw = F.col(arr)
    present = F.filter(raw, lambda x: x.isNotNull())
    mean = safe_div(_sum(present), F.size(present))
    return F.when(_count(raw, lambda x: x > 0) >= 3,
                  mean * (4 - _count(raw, lambda x: x == 0))).otherwise(F.lit(0.0))


def sum_if_all_nonzero(arr: str) -> Column:
    q = zero_filled(arr)
    return F.when(F.forall(q, lambda x: x != 0), _sum(q))


def ttm_operating_profit(arr: str = "op_income") -> Column:
    return sum_if_all_nonzero(arr)


def quarter(arr: str, i: int = 0) -> Column:
    return F.col(arr)[i]


def forward_blend(fy0: str, fy1: str, rho: str = "rho") -> Column:
    """FY0*(1-rho) + FY1*rho; 0 when either estimate is 0 or null."""
    a, b = F.col(fy0), F.col(fy1)
    ok = a.isNotNull() & b.isNotNull() & (a != 0) & (b != 0)
    return F.when(ok, a * (1 - F.col(rho)) + b * F.col(rho)).otherwise(F.lit(0.0))


def accounting_columns(mfg: Column) -> dict[str, Column]:
    """TTM aggregates from a snapshot joined with consensus (NIP/OI estimates) and rho."""
    assets_tq, book_tq = quarter("assets"), quarter("book")
    dep = F.when(mfg, sum_if_all_nonzero("dep_amort"))
    net_interest = F.when(mfg, _sum(zero_filled("int_exp")) - _sum(zero_filled("int_inc")))
    op = ttm_operating_profit()
    return {
        "ttm_sales": ttm_sales(),
        "ttm_np": ttm_net_profit(),
        "ttm_equity": ttm_equity(),
        "ttm_op": op,
        "np_12m": forward_blend("NIP_E3_ic", "NIP_E3_NextYear_ic"),
        "op_12m": forward_blend("OI_E3_ic", "OI_E3_NextYear_ic"),
        "debt": F.when((assets_tq != 0) & (book_tq != 0), assets_tq - book_tq),
        "dep": dep,
        "net_interest": net_interest,
        "ebitda": F.when(op != 0, op + dep - net_interest),
    }
