"""Univariate feature scores, all features in one job.

Features are unpivoted to a long (feature, value, target) table, so every statistic is one
grouped aggregation keyed by feature, never a job per feature. Rank-based scores count rows
per distinct (feature, value) first and rank those counts with an ordered scan, so a feature
with few distinct values costs little and a hot value does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revuelens.operators.ordering import running_totals
from revuelens.operators.profile import equal_width_bins


def long_features(df: DataFrame, features: list[str], targets: list[str]) -> DataFrame:
    """(feature, value, *targets) for every row and feature with a non-null value."""
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(*targets, F.explode(arr).alias("fv")).select("fv.feature", "fv.value", *targets) \
        .where(F.col("value").isNotNull() & ~F.isnan("value"))


def stddev_scores(long: DataFrame) -> DataFrame:
    """Per feature: n and the sample standard deviation (null when n < 2)."""
    return long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"),
                                       F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("value")).alias("stddev"))


def anova_scores(long: DataFrame, label: str) -> DataFrame:
    """One-way ANOVA F statistic of each feature against a class column."""
    per_class = long.groupBy("feature", label).agg(F.count(F.lit(1)).alias("nc"), F.avg("value").alias("mc"),
                                                   F.var_pop("value").alias("vc"))
    w = Window.partitionBy("feature")
    # One row per feature and class, so the window is over a small table.
    with_all = per_class.withColumn("n", F.sum("nc").over(w)) \
        .withColumn("m", F.sum(F.col("nc") * F.col("mc")).over(w) / F.col("n"))
    agg = with_all.groupBy("feature").agg(
        F.first("n").alias("n"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("nc") * (F.col("mc") - F.col("m")) ** 2).alias("ssb"),
        F.sum(F.col("nc") * F.col("vc")).alias("ssw"))
    f = (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("n") - F.col("k")))
    ok = (F.col("k") >= 2) & (F.col("n") > F.col("k")) & (F.col("ssw") > 0)
    return agg.select("feature", F.col("n").cast("long").alias("n"), F.when(ok, f).alias("f_score"))


def pearson_scores(long: DataFrame, target: str) -> DataFrame:
    """Per feature: Pearson r with the target and the regression F statistic r^2 / (1 - r^2) * (n - 2)."""
    agg = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.covar_pop("value", target).alias("c"),
                                      F.stddev_pop("value").alias("sx"), F.stddev_pop(target).alias("sy"))
    r = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("c") / (F.col("sx") * F.col("sy")))
    out = agg.select("feature", F.col("n").cast("long").alias("n"), r.alias("r"))
    f = F.col("r") ** 2 / (1 - F.col("r") ** 2) * (F.col("n") - 2)
    return out.withColumn("f_score", F.when((F.abs(F.col("r")) < 1) & (F.col("n") >= 3), f))


def _mid_ranks(long: DataFrame, value: str, out: str) -> DataFrame:
    """Mid-rank of each distinct (feature, value): earlier rows plus (count + 1) / 2."""
    counts = long.groupBy("feature", value).agg(F.count(F.lit(1)).alias("_c"))
    scanned = running_totals(counts, [F.col("feature").asc(), F.col(value).asc()], ["_c"], group=["feature"])
    return scanned.select("feature", value, (F.col("_c_before") + (F.col("_c") + 1) / 2.0).alias(out))


def spearman_scores(long: DataFrame, target: str) -> DataFrame:
    """Per feature: Spearman's rho, the Pearson correlation of mid-ranks (ties share their mean rank)."""
    ranked = long.join(_mid_ranks(long, "value", "_rx"), ["feature", "value"]) \
        .join(_mid_ranks(long, target, "_ry"), ["feature", target])
    agg = ranked.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.covar_pop("_rx", "_ry").alias("c"),
                                        F.stddev_pop("_rx").alias("sx"), F.stddev_pop("_ry").alias("sy"))
    rho = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("c") / (F.col("sx") * F.col("sy")))
    return agg.select("feature", F.col("n").cast("long").alias("n"), rho.alias("rho"))


def mutual_information(long: DataFrame, other: str, bins: int = 10, bin_other: bool = False) -> DataFrame:
    """Per feature: mutual information (nats) between its equal-width bin and ``other`` (a class, or a
    continuous target binned the same way over the rows of that feature)."""
    freq = long.groupBy("feature", "value", other).agg(F.count(F.lit(1)).alias("_n"))
    fb = equal_width_bins(freq, "value", bins, group=["feature"], prefix="x")
    if bin_other:
        fb = equal_width_bins(fb, other, bins, group=["feature"], prefix="y")
        ycol = "ybin"
    else:
        ycol = other
    cells = fb.groupBy("feature", "xbin", ycol).agg(F.sum("_n").alias("nxy"))
    w = Window.partitionBy("feature")
    cells = cells.withColumn("n", F.sum("nxy").over(w)) \
        .withColumn("nx", F.sum("nxy").over(Window.partitionBy("feature", "xbin"))) \
        .withColumn("ny", F.sum("nxy").over(Window.partitionBy("feature", ycol)))
    term = (F.col("nxy") / F.col("n")) * F.log(F.col("nxy") * F.col("n") / (F.col("nx") * F.col("ny")))
    return cells.groupBy("feature").agg(F.first("n").cast("long").alias("n"), F.sum(term).alias("mi"))


def top_and_bottom(scores: DataFrame, score: str, k: int = 10) -> DataFrame:
    """The ``k`` best and ``k`` worst features by ``score`` (nulls left out), ties by name."""
    valid = scores.where(F.col(score).isNotNull())
    best = valid.withColumn("place", F.row_number().over(Window.orderBy(F.col(score).desc(), F.col("feature"))))
    worst = valid.withColumn("place", F.row_number().over(Window.orderBy(F.col(score).asc(), F.col("feature"))))
    # One row per feature: a handful of rows, so the ordering windows are bounded.
    return (best.where(F.col("place") <= k).select(F.lit("best").alias("list"), "place", "feature", score)
            .unionByName(worst.where(F.col("place") <= k).select(F.lit("worst").alias("list"), "place", "feature",
                                                                 score))
            .withColumn("place", F.col("place").cast("int")))
