"""Cross-sectional statistics on long factor tables (Dates, Symbol, factor, value).

Per-date operators use windows partitioned by (Dates, factor): a partition is
one date's cross-section of one factor, bounded by the number of listed
symbols. Whole-history quantiles and counts use :func:`exact_quantiles`, which
works on counts of equal values within ranges of values, and
:func:`count_at_or_below`, which adds up the counts of parts of a factor, so
that no task ever holds a whole factor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlab.functions.expr import clip, safe_div

BY_DATE_FACTOR = ("Dates", "factor")


def to_long(df: DataFrame, factors: Sequence[str], keys: Sequence[str] = ("Dates", "Symbol"),
            carry: Sequence[str] = ()) -> DataFrame:
    """Wide factor columns to (keys..., carry..., factor, value)."""
    return df.select(*keys, *carry, *[F.col(f).cast("double").alias(f) for f in factors]).unpivot(
        [*keys, *carry], list(factors), "factor", "value")


def with_moments(df: DataFrame, value: str = "value", by: Sequence[str] = BY_DATE_FACTOR) -> DataFrame:
    """Adds the mean and sample deviation of each date's cross-section as ``mean`` and ``std``.

    Only sums are exchanged, not the rows. The result has a row per date and factor, however
    many symbols there are, and is broadcast."""
    # Equal values have no spread, but sums from several tasks could leave a rounding error.
    std = F.when(F.max(value) - F.min(value) != 0, F.stddev_samp(value))
    moments = df.groupBy(*[F.col(c).alias(f"__{c}") for c in by]).agg(F.avg(value).alias("mean"), std.alias("std"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by]
    return df.join(F.broadcast(moments), same).drop(*[f"__{c}" for c in by])


def zscore(value: str = "value", by: Sequence[str] = BY_DATE_FACTOR, population: bool = False,
           moments: tuple[str, str] | None = None) -> Column:
    """(value - mean) / std over the group's non-null values (null on zero spread).
    ``moments`` names the columns that hold mean and std already."""
    w = Window.partitionBy(*by)
    std = F.stddev_pop(value) if population else F.stddev_samp(value)
    mean, std = map(F.col, moments) if moments else (F.avg(value).over(w), std.over(w))
    return safe_div(F.col(value) - mean, std)


def zscore_sample_clipped(value: str = "value", by: Sequence[str] = BY_DATE_FACTOR, limit: float = 3.0,
                          moments: tuple[str, str] | None = None) -> Column:
    """Sample z-score clipped to +/-limit; null for the group on zero or undefined spread."""
    return clip(zscore(value, by, moments=moments), -limit, limit)


def zscore_population_zero(value: str = "value", by: Sequence[str] = BY_DATE_FACTOR) -> Column:
    """Population z-score; zero spread gives 0 for non-null values."""
    w = Window.partitionBy(*by)
    std = F.stddev_pop(value).over(w)
    return F.when(F.col(value).isNotNull(),
                  F.when(std > 0, (F.col(value) - F.avg(value).over(w)) / std).otherwise(F.lit(0.0)))


def group_quantile(value: str, q: float, by: Sequence[str] = BY_DATE_FACTOR) -> Column:
    """Exact quantile with linear interpolation at q*(n-1) over the group."""
    return F.percentile(F.col(value), F.lit(q)).over(Window.partitionBy(*by))


def impute_quantile(value: str = "value", q: float = 0.2, by: Sequence[str] = BY_DATE_FACTOR) -> Column:
    return F.coalesce(F.col(value), group_quantile(value, q, by))


def winsor(value: str = "value", lo: float = 0.01, hi: float = 0.99, by: Sequence[str] = BY_DATE_FACTOR) -> Column:
    c = F.col(value)
    return F.when(c.isNotNull(), F.least(F.greatest(c, group_quantile(value, lo, by)),
                                         group_quantile(value, hi, by)))


def normalize(df: DataFrame, value: str = "value", q_fill: float = 0.2, lo: float = 0.01,
              hi: float = 0.99, limit: float = 3.0, out: str = "norm",
              by: Sequence[str] = BY_DATE_FACTOR) -> DataFrame:
    """Impute with the q_fill quantile, clamp to [lo, hi] quantiles of the filled
    values, then population z-score clipped to +/-limit (zero spread gives 0)."""
    step = df.withColumn("__f", impute_quantile(value, q_fill, by))
    step = step.withColumn("__w", winsor("__f", lo, hi, by))
    step = step.withColumn(out, clip(zscore_population_zero("__w", by), -limit, limit))
    return step.drop("__f", "__w")


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, qs: Sequence[float],
                    accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles (linear interpolation at q*(n-1)) of ``value`` per group; groups are few, their rows any number.

    A sketch whose ranks are off by at most n/``accuracy`` gives a narrow range of values around
    each quantile. Within it, equal values become one row with their count; all that lies below
    it is one row too, and all above. Running counts over these few rows find the exact values,
    so neither a large group nor one value that fills half the table ends up in one task.
    Output: by..., q_0, q_1, ... in the order of ``qs``.
    """
    by, margin, v = list(by), 2 / accuracy, F.col("__v")
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("__v"))
    shares = [min(max(q + side, 0.0), 1.0) for q in qs for side in (-margin, margin)]
    near = rows.groupBy(*by).agg(F.percentile_approx("__v", shares, accuracy).alias("__near"), F.count("*").alias("__n"))
    ranges = near.select(*by, F.array(*[
        F.struct(F.lit(i).alias("__q"), (F.lit(float(q)) * (F.col("__n") - 1)).alias("__pos"),
                 F.col("__near")[2 * i].alias("__lo"), F.col("__near")[2 * i + 1].alias("__hi"))
        for i, q in enumerate(qs)]).alias("__ranges"))
    side = F.when(v < F.col("__lo"), -1).when(v > F.col("__hi"), 1).otherwise(0)
    placed = rows.join(F.broadcast(ranges), by).select(*by, "__v", F.inline("__ranges")).withColumn("__side", side)
    counts = placed.groupBy(*by, "__q", "__pos", "__side", F.when(F.col("__side") == 0, v).alias("__x")).agg(
        F.count("*").alias("__c"), F.min("__v").alias("__least"), F.max("__v").alias("__most"))
    so_far = Window.partitionBy(*by, "__q").orderBy("__side", "__x").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("__end", F.sum("__c").over(so_far))
    # A quantile next to the range is the largest value below it or the smallest above.
    here = F.when(F.col("__side") < 0, F.col("__most")).otherwise(F.col("__least"))

    def at(i: int, position: Column) -> Column:
        holds = (F.col("__end") - F.col("__c") <= position) & (position < F.col("__end"))
        return F.max(F.when((F.col("__q") == i) & holds, here))

    def quantile(i: int) -> Column:
        low, high = at(i, F.floor("__pos")), at(i, F.ceil("__pos"))
        part = F.max(F.when(F.col("__q") == i, F.col("__pos") - F.floor("__pos")))
        return (low + part * (high - low)).alias(f"q_{i}")

    return counts.groupBy(*by).agg(*[quantile(i) for i in range(len(qs))])


def count_at_or_below(values: DataFrame, probes: DataFrame, by: Sequence[str], value: str, probe: str,
                      keys: Sequence[str] | None = None, parts: int = 64) -> DataFrame:
    """For each probe row, the number of ``values`` rows of the same group that are <= the probe (no all-pairs join).

    The task that holds a value puts it into one of ``parts`` parts of its group (more with many shuffle
    partitions). Each part counts for every probe, and the counts are added up. So values are exchanged
    once, and neither a large group nor a frequent value fills one task. Probes go to every part, so they
    should be few beside the values. ``keys`` tell probe rows apart, by default all their columns.
    Returns the probe rows with a ``n_le`` column."""
    by, keys = list(by), list(keys or probes.columns)
    parts = max(parts, int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    part = F.pmod(F.spark_partition_id(), F.lit(parts))
    v = values.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("__x"), part.alias("__part"))
    p = probes.select(*by, F.col(probe).alias("__x"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("__part"),
                      F.struct(*probes.columns).alias("__row"))
    up_to = Window.partitionBy(*by, "__part").orderBy("__x").rangeBetween(Window.unboundedPreceding, 0)
    run = v.unionByName(p, allowMissingColumns=True).withColumn("__le", F.count_if(F.col("__row").isNull()).over(up_to))
    out = run.where("__row IS NOT NULL").select("__row.*", "__le").groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in probes.columns if c not in keys],
        F.sum("__le").alias("__sum"), (F.count("*") / parts).cast("int").alias("__copies"))
    # Repeated probe rows were added up together.
    return out.select(*probes.columns, (F.col("__sum") / F.col("__copies")).cast("long").alias("n_le"),
                      F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")).drop("__copy")
