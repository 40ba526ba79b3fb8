"""Profiling of review tables: distributions, summaries, histograms, box plots, densities.

Whenever a figure depends on a whole-column statistic (a maximum for bin widths, quartiles
for whiskers), the rows are first counted per distinct value. Those counts combine map-side,
and the statistic is then taken over the distinct values, whose number is bounded by the
value domain (days, word counts, vote totals), not by the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _all() -> Window:
    return Window.partitionBy()


def shares(df: DataFrame, by: str, count_col: str = "n_reviews") -> DataFrame:
    """Rows per value of ``by`` (null is its own group) and their share of all rows."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias(count_col))
    # The window runs over the grouped table: one row per distinct value.
    return counts.withColumn("share", F.col(count_col) / F.sum(count_col).over(_all()))


def describe(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each measure over its non-null values.

    Quartiles interpolate linearly at ``f * (n - 1)``. Values are counted per distinct value
    first; the exact percentile then works from those frequencies.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), c.cast("double").alias("value"))
                                          for name, c in measures.items()])).alias("m")).select("m.*")
    freq = long.where(F.col("value").isNotNull()).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("w"))
    freq = freq.withColumn("_mean", F.sum(F.col("value") * F.col("w")).over(Window.partitionBy("measure"))
                           / F.sum("w").over(Window.partitionBy("measure")))
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("w"))
    stats = freq.groupBy("measure").agg(
        F.sum("w").alias("n"), F.first("_mean").alias("mean"),
        F.sum((F.col("value") - F.col("_mean")) ** 2 * F.col("w")).alias("ss"),
        F.min("value").alias("min"), F.max("value").alias("max"), q.alias("q"))
    mean = F.col("mean")
    var = F.col("ss") / (F.col("n") - 1)
    names = F.array(*[F.lit(k) for k in measures])
    present = stats.select("measure", F.col("n").cast("long").alias("n"), mean.alias("mean"),
                           F.when(F.col("n") >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("std"),
                           "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
                           "max")
    every = df.sparkSession.range(1).select(F.explode(names).alias("measure"))
    return every.join(present, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "std", "min", "q25", "q50", "q75", "max")


def null_profile(df: DataFrame) -> DataFrame:
    """Null and non-null count of every column; a NaN double counts as null."""
    def is_null(f):
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(is_null(f)).alias(f"n_{i}") for i, f in enumerate(df.schema.fields)])
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{i}").alias("n_null"))
        for i, f in enumerate(df.schema.fields)])).alias("c"))
    return long.select("c.column_name", "c.n_null", (F.col("_rows") - F.col("c.n_null")).alias("n_non_null"))


def repeats(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row: number of rows that repeat an earlier row (all columns, or the given ones)."""
    keys = cols or df.columns
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_repeats"))


def equal_width_bins(freq: DataFrame, value: str, bins: int, group: list[str] | None = None,
                     prefix: str = "") -> DataFrame:
    """Add ``{prefix}bin`` in 1..``bins`` from equal-width bins between the least and greatest value.

    ``freq`` is already one row per distinct value (and group); the extremes come from windows
    over it, which are bounded by the number of distinct values.
    """
    w = Window.partitionBy(*(group or []))
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - lo) / width) + 1, F.lit(bins)))
    return freq.withColumn(f"{prefix}bin", b.cast("int")).withColumn(f"{prefix}lo", lo).withColumn(f"{prefix}hi", hi)


def histogram_from_max(df: DataFrame, value: str, by: str, bins: int = 20) -> DataFrame:
    """Per ``by`` group and non-empty bin: bins of width ``max / bins`` over all rows, starting at 0."""
    freq = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("_n"))
    m = F.max(value).over(_all()).cast("double")
    w = m / F.lit(float(bins))
    b = F.when(m == 0, F.lit(1)).otherwise(F.least(F.floor(F.col(value) / w) + 1, F.lit(bins))).cast("int")
    binned = freq.withColumn("_w", w).withColumn("bin", b)
    return binned.groupBy(by, "bin").agg(F.sum("_n").alias("n_reviews"), F.first("_w").alias("_w")).select(
        by, "bin", ((F.col("bin") - 1) * F.col("_w")).alias("lower"), (F.col("bin") * F.col("_w")).alias("upper"),
        "n_reviews")


def boxplot_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per ``by`` value: quartiles, whiskers at 1.5 IQR, outlier count and row count."""
    freq = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("_n"))
    q = F.percentile(F.col(value).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n"))
    w = Window.partitionBy(by)
    with_q = freq.withColumn("_q", q.over(w)).select(
        "*", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    with_q = with_q.withColumn("iqr", F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    return with_q.groupBy(by).agg(
        F.sum("_n").cast("long").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.first("iqr").alias("iqr"),
        F.min(F.when(v >= low, v)).cast("long").alias("lower_whisker"),
        F.max(F.when(v <= high, v)).cast("long").alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < low) | (v > high), F.col("_n"))), F.lit(0)).cast("long").alias("n_outliers"))


def kernel_density(df: DataFrame, value: str, by: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density per group on an even grid from the least to the greatest value.

    Bandwidth ``h = s * n^(-1/5)`` with the sample deviation ``s``; groups with fewer than two
    values or no spread are left out. The density sums over distinct values weighted by their
    counts, so the work is grid points times distinct values per group.
    """
    freq = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("_n"))
    g = Window.partitionBy(by)
    freq = freq.withColumn("_mean", F.sum(F.col(value) * F.col("_n")).over(g) / F.sum("_n").over(g))
    stats = freq.groupBy(by).agg(F.sum("_n").alias("n"), F.sum((F.col(value) - F.col("_mean")) ** 2 * F.col("_n"))
                                 .alias("ss"), F.min(value).alias("lo"), F.max(value).alias("hi"))
    sd = F.sqrt(F.col("ss") / (F.col("n") - 1))
    stats = stats.where(F.col("n") >= 2).withColumn("sd", sd).where(F.col("sd") > 0)
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n"), F.lit(-0.2)))
    grid = stats.select(by, "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        "lo", "hi")
    grid = grid.withColumn("x", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / F.lit(points - 1))
    # The grid has ``points`` rows per group, so it is broadcast to the distinct values.
    pairs = freq.join(F.broadcast(grid), by)
    z = (F.col("x") - F.col(value)) / F.col("h")
    kern = F.exp(-z * z / 2) * F.col("_n")
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return pairs.groupBy(by, "point").agg(F.first("x").alias("x"), (F.sum(kern) / F.first(norm)).alias("density"))


def grid_counts(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Counts of rows on a ``bins`` x ``bins`` grid of equal-width bins over each column's range."""
    freq = df.groupBy(x, y).agg(F.count(F.lit(1)).alias("_n"))
    bx = equal_width_bins(freq, x, bins, prefix="x")
    by_ = equal_width_bins(bx, y, bins, prefix="y")
    return by_.groupBy("xbin", "ybin").agg(F.sum("_n").alias("n_reviews"))


def pearson(x: Column, y: Column) -> Column:
    """Population covariance over the product of population deviations; null without spread."""
    den = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(den > 0, F.covar_pop(x, y) / den)


def zscore_keep(df: DataFrame, cols: list[str], z: float = 3.0) -> DataFrame:
    """Keep rows whose every column lies within ``z`` population deviations of its mean.

    Columns without spread do not filter. The one-row statistics table is attached with a
    broadcast join on a constant key.
    """
    stats = df.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    j = df.withColumn("_k", F.lit(1)).join(F.broadcast(stats.withColumn("_k", F.lit(1))), "_k")
    keep = F.lit(True)
    for c in cols:
        sd = F.col(f"_s_{c}")
        keep = keep & ((sd <= 0) | (F.abs(F.col(c) - F.col(f"_m_{c}")) / sd < z))
    return j.where(keep).select(*df.columns)
