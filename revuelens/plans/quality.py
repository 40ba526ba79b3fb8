"""Validation of the prepared reviews, review history features, approximate summaries and exports.

Validation jobs return rows of ``(check, observed, status)``. History features count a
member's or a business's earlier reviews with an ordered scan (see
:mod:`revuelens.operators.ordering`), so a prolific member or a busy business is spread over
many tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from revuelens.functions.dates import SNAPSHOT, days
from revuelens.functions.text import text_length_columns
from revuelens.functions.votes import vote_total
from revuelens.operators import dimensions as dims
from revuelens.operators.enrich import text_view as to_text_view
from revuelens.operators.ordering import running_totals
from revuelens.plans.modelling import model_table
from revuelens.plans.preparation import labelled_reviews, load_kept_reviews, run_preparation
from revuelens.plans.review_reports import business_counters_asof_review
from revuelens.sources import sinks
from revuelens.sources.versions import read_current, versions
from revuelens.sources.tables import read_table

SPLITS = ["train", "test", "holdout"]
SHARE_BOUNDS = {"train": (65.0, 75.0), "test": (12.0, 18.0), "holdout": (12.0, 18.0)}

# ---------------------------------------------------------------- validation


def split_size_checks(df: DataFrame, min_rows: int = 0) -> DataFrame:
    """Total rows against ``min_rows``, and each split's share against its expected band."""
    counts = df.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    expected = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    per = expected.join(counts, "split", "left").fillna(0, ["n"])
    total = per.agg(F.sum("n").alias("total"))
    j = per.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
    lo = F.when(F.col("split") == "train", SHARE_BOUNDS["train"][0]).otherwise(SHARE_BOUNDS["test"][0])
    hi = F.when(F.col("split") == "train", SHARE_BOUNDS["train"][1]).otherwise(SHARE_BOUNDS["test"][1])
    share = F.when(F.col("total") > 0, 100.0 * F.col("n") / F.col("total")).otherwise(F.lit(0.0))
    shares = j.select(F.concat(F.lit("share_"), F.col("split")).alias("check"), share.alias("observed"),
                      F.when(F.col("n") == 0, "fail").when((share > lo) & (share < hi), "pass").otherwise("warn")
                      .alias("status"))
    rows = total.select(F.lit("rows_total").alias("check"), F.col("total").cast("double").alias("observed"),
                        F.when(F.col("total") < min_rows, "fail").otherwise("pass").alias("status"))
    return rows.unionByName(shares)


def validate_split_sizes(spark: SparkSession, tables_dir: str, min_rows: int = 0) -> DataFrame:
    """Every split exists, shares near 70/15/15, and at least ``min_rows`` rows (8,000,000 on a full run)."""
    return split_size_checks(labelled_reviews(spark, tables_dir), min_rows)


def leakage_checks(df: DataFrame, time: str = "date") -> DataFrame:
    """Seconds from each split's latest date to the next split's earliest; 'warn' unless positive."""
    spans = df.where(F.col(time).isNotNull()).groupBy("split").agg(F.min(time).alias("lo"), F.max(time).alias("hi"))
    pivot = spans.agg(*[F.max(F.when(F.col("split") == s, F.col(c))).alias(f"{s}_{c}")
                        for s in SPLITS for c in ("lo", "hi")])

    def gap(a, b):
        return F.timestamp_diff("MICROSECOND", F.col(f"{a}_hi"), F.col(f"{b}_lo")) / 1e6

    out = pivot.select(F.explode(F.array(
        F.struct(F.lit("train_before_test").alias("check"), gap("train", "test").alias("observed")),
        F.struct(F.lit("test_before_holdout").alias("check"), gap("test", "holdout").alias("observed")))).alias("c"))
    return out.select("c.check", "c.observed",
                      F.when(F.col("c.observed") > 0, "pass").otherwise("warn").alias("status"))


def validate_temporal_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warn when a split's last review date is not strictly before the next split's first date."""
    return leakage_checks(labelled_reviews(spark, tables_dir))


def data_quality_checks(text: DataFrame, metadata: DataFrame, snapshot=SNAPSHOT) -> DataFrame:
    """Eight rules on the train rows of the text and metadata views, each with its offending-row count."""
    t = text.where(F.col("split") == "train")
    m = metadata.where(F.col("split") == "train")
    old = days(F.col("review_date"), snapshot) >= 365
    too_big = F.col("votes_td") > F.col("votes") + 1e-6 * F.greatest(F.abs(F.col("votes")), F.lit(1.0))
    tv = t.agg(F.count_if(F.col("review_id").isNull()).alias("id_not_null"),
               F.count_if(F.col("review_text").isNull()).alias("text_not_null"),
               (F.count(F.lit(1)) - F.count_distinct("review_id")).alias("id_unique"),
               F.count_if(F.col("votes").isNull() | (F.col("votes") < 0)).alias("votes_nonnegative"),
               F.count_if(F.col("votes_td").isNull() | (F.col("votes_td") < 0)).alias("votes_td_nonnegative"),
               F.count_if(F.col("review_text").isNull() | (F.length("review_text") == 0)).alias("text_not_empty"),
               F.count(F.lit(1)).alias("_rows"))
    mv = m.agg(F.count_if(old & too_big).alias("votes_td_le_votes"), F.count(F.lit(1)).alias("_mrows"))
    j = tv.withColumn("_k", F.lit(1)).join(mv.withColumn("_k", F.lit(1)), "_k")
    names = ["id_not_null", "text_not_null", "id_unique", "votes_nonnegative", "votes_td_nonnegative",
             "votes_td_le_votes", "text_not_empty"]
    arr = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("observed")) for n in names],
                  F.struct(F.lit("row_counts_match").alias("check"),
                           F.abs(F.col("_rows") - F.col("_mrows")).cast("long").alias("observed")))
    return j.select(F.explode(arr).alias("c")).select(
        "c.check", "c.observed", F.when(F.col("c.observed") == 0, "pass").otherwise("fail").alias("status"))


def validate_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight data rules on the train split of the prepared reviews."""
    lab = labelled_reviews(spark, tables_dir).withColumn("votes", vote_total())
    return data_quality_checks(to_text_view(lab), lab.withColumnRenamed("date", "review_date"))


def validate_output(spark: SparkSession, out_dir: str, min_rows: int = 0) -> DataFrame:
    """Validate a written preparation output: datasets exist, split sizes, order, data rules."""
    rows = []
    for name in ("text", "metadata"):
        rows.append((f"{name}_exists", 1.0 if versions(spark, f"{out_dir}/{name}") else 0.0))
    exist = spark.createDataFrame(rows, "check string, observed double").withColumn(
        "status", F.when(F.col("observed") == 1.0, "pass").otherwise("fail"))
    if any(v == 0.0 for _, v in rows):
        return exist
    text = read_current(spark, f"{out_dir}/text")
    meta = read_current(spark, f"{out_dir}/metadata")
    dated = text.select("review_id", "split").join(meta.select("review_id", F.col("review_date").alias("date")),
                                                   "review_id")
    quality = data_quality_checks(text, meta).select("check", F.col("observed").cast("double"), "status")
    parts = exist.unionByName(split_size_checks(text, min_rows)).unionByName(leakage_checks(dated)) \
        .unionByName(quality)
    overall = parts.agg(F.when(F.count_if(F.col("status") == "fail") > 0, "fail").otherwise("pass").alias("status"))
    return parts.unionByName(overall.select(F.lit("overall").alias("check"), F.lit(None).cast("double")
                                            .alias("observed"), "status"))


def validate_etl_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the preparation job into a fresh folder under the checkpoint root, then validate its output."""
    out_dir = sinks.scratch_path(spark, "preparation")
    run_preparation(spark, tables_dir, out_dir)
    return validate_output(spark, out_dir)


def etl_review_splits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole preparation job into a fresh folder under the checkpoint root (materialised
    stages, text and metadata views written per split) and return the written text view."""
    out_dir = sinks.scratch_path(spark, "preparation")
    run_preparation(spark, tables_dir, out_dir)
    return read_current(spark, f"{out_dir}/text").select(
        "review_id", "split", "review_stars", "review_text", "votes", "has_votes", "vote_level", "votes_td",
        "vote_level_td", "votes_tdbd")

# ---------------------------------------------------------------- history features


def member_prior_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review: the author's kept reviews strictly before it and days since the latest of them."""
    kept = load_kept_reviews(spark, tables_dir).select("review_id", "user_id", "date")
    per_day = kept.where(F.col("date").isNotNull()).groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("_n"))
    scanned = running_totals(per_day, [F.col("user_id").asc(), F.col("date").asc()], ["_n"], group=["user_id"],
                             carry=["date"])
    prior = scanned.select("user_id", "date", F.col("_n_before").alias("prior_reviews"),
                           days(F.col("prev_date"), F.col("date")).cast("int").alias("days_since_previous"))
    return kept.join(prior, ["user_id", "date"], "left").select("review_id", "user_id", "prior_reviews",
                                                                 "days_since_previous")


def business_prior_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review: the business's kept reviews strictly before it, and their mean stars."""
    kept = load_kept_reviews(spark, tables_dir).select("review_id", "business_id", "date", "stars")
    per_day = kept.where(F.col("date").isNotNull()).groupBy("business_id", "date").agg(
        F.count(F.lit(1)).alias("_n"), F.count("stars").alias("_ns"), F.coalesce(F.sum("stars"), F.lit(0.0))
        .alias("_ss"))
    scanned = running_totals(per_day, [F.col("business_id").asc(), F.col("date").asc()], ["_n", "_ns", "_ss"],
                             group=["business_id"])
    prior = scanned.select("business_id", "date", F.col("_n_before").alias("prior_reviews"),
                           F.when(F.col("_ns_before") > 0, F.col("_ss_before") / F.col("_ns_before"))
                           .alias("prior_avg_stars"))
    return kept.join(prior, ["business_id", "date"], "left").select("review_id", "business_id", "prior_reviews",
                                                                     "prior_avg_stars")


def checkins_before_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review of a business with check-ins: its check-ins strictly before the review, and in total.

    Check-ins and reviews are merged into one event stream per business, ordered by time with
    reviews before check-ins at the same instant, and a running count of check-ins is read at
    each review; a business with a very long check-in list is spread over range partitions.
    """
    kept = load_kept_reviews(spark, tables_dir).select("review_id", "business_id", "date")
    chk = read_table(spark, tables_dir, "checkins")
    times = chk.select("business_id", F.explode(dims.checkin_times(F.col("date"))).alias("t"))
    per_time = times.groupBy("business_id", "t").agg(F.count(F.lit(1)).alias("_c"))
    totals = dims.checkin_summary(chk).select("business_id", F.col("num_checkins").alias("checkins_total"))
    reviews_at = kept.join(chk.select("business_id"), "business_id", "left_semi") \
        .where(F.col("date").isNotNull()).select("business_id", F.col("date").alias("t")).distinct()
    events = per_time.select("business_id", "t", F.lit(1).alias("_kind"), "_c") \
        .unionByName(reviews_at.select("business_id", "t", F.lit(0).alias("_kind"), F.lit(0).cast("long").alias("_c")))
    scanned = running_totals(events, [F.col("business_id").asc(), F.col("t").asc(), F.col("_kind").asc()], ["_c"],
                             group=["business_id"])
    before = scanned.where(F.col("_kind") == 0).select("business_id", F.col("t").alias("date"),
                                                      F.col("_c_before").alias("checkins_before"))
    known = kept.join(totals, "business_id")
    return known.join(before, ["business_id", "date"], "left").select(
        "review_id", "business_id", F.when(F.col("date").isNotNull(), F.coalesce("checkins_before", F.lit(0)))
        .cast("long").alias("checkins_before"), F.col("checkins_total").cast("long").alias("checkins_total"))

# ---------------------------------------------------------------- approximate summaries


def approx_vote_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of vote totals per business (a mergeable sketch
    of bounded size per business, so the hot business costs no more than any other)."""
    kept = load_kept_reviews(spark, tables_dir).withColumn("votes", vote_total()).where(F.col("votes").isNotNull())
    q = F.percentile_approx("votes", [0.5, 0.9, 0.99], accuracy)
    return kept.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "business_id", "n", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct authors per business with a HyperLogLog++ sketch (relative error ``rsd``)."""
    reviews = read_table(spark, tables_dir, "reviews", ["business_id", "user_id"])
    return reviews.groupBy("business_id").agg(F.approx_count_distinct("user_id", rsd).alias("n_reviewers"))

# ---------------------------------------------------------------- export


def downcast(df: DataFrame) -> DataFrame:
    """Narrow columns by name: counts and stars to clamped int16, rates and numeric targets to float32."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if not isinstance(f.dataType, NumericType):
            out.append(c)
        elif f.name.endswith("_cnt") or f.name == "review_stars":
            # A NaN count or star is no value at all, like a null.
            invalid = c.isNull() | F.isnan(c) if isinstance(f.dataType, (FloatType, DoubleType)) else c.isNull()
            out.append(F.when(invalid, F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(-32768)), F.lit(32767)))
                       .try_cast("smallint").alias(f.name))
        elif f.name in ("votes", "votes_td", "votes_tdbd") or f.name.endswith(("_len", "_pct", "_prob", "_td")):
            out.append(c.cast("float").alias(f.name))
        else:
            out.append(c)
    return df.select(out)


def downcast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review targets and length features narrowed for export."""
    lab = labelled_reviews(spark, tables_dir)
    df = lab.select("review_id", F.col("stars").alias("review_stars"),
                    *[c.alias(n) for n, c in text_length_columns("text").items()],
                    "votes", "votes_td", "votes_tdbd", "vote_level", "vote_level_td")
    return downcast(df).select("review_id", "review_stars", "word_cnt", "character_cnt", "avg_word_len", "votes",
                               "votes_td", "votes_tdbd", "vote_level", "vote_level_td")


def export_feature_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the model-ready table per split as CSV with a header, plus the sorted feature names,
    under a fresh folder of the checkpoint root; returns the manifest of feature names."""
    table = downcast(model_table(spark, tables_dir).drop("date"))
    out_dir = sinks.scratch_path(spark, "export")
    table.write.mode("overwrite").partitionBy("split").option("header", True).csv(f"{out_dir}/model_ready")
    manifest = sinks.feature_manifest(table, ["review_id", "business_id", "split", "has_votes", "votes", "votes_td"])
    manifest.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out_dir}/features")
    return spark.read.option("header", True).csv(f"{out_dir}/features")


def rewind_accuracy_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far check-in counts rewound in proportion to time fall from the actual ones, by year of the review."""
    rewound = business_counters_asof_review(spark, tables_dir).select(
        "review_id", F.col("biz_checkin_count_td").alias("rewound"))
    actual = checkins_before_review(spark, tables_dir).select("review_id", F.col("checkins_before").alias("actual"))
    dated = load_kept_reviews(spark, tables_dir).where("date IS NOT NULL").select("review_id", F.year("date").alias("year"))
    return dated.join(rewound, "review_id").join(actual, "review_id").groupBy("year").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("actual").alias("mean_actual"),
        F.avg("rewound").alias("mean_rewound"), F.avg(F.abs(F.col("rewound") - F.col("actual"))).alias("mae"))


def member_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews written and votes received per author and month, with running totals over the author's months."""
    dated = load_kept_reviews(spark, tables_dir).where("date IS NOT NULL")
    monthly = dated.groupBy("user_id", F.date_trunc("month", "date").cast("timestamp_ntz").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.coalesce(F.sum(vote_total()), F.lit(0)).cast("long").alias("votes"))
    so_far = Window.partitionBy("user_id").orderBy("month")
    return monthly.withColumns({"reviews_to_date": F.sum("n_reviews").over(so_far),
                                "votes_to_date": F.sum("votes").over(so_far)})
