"""Reports on the raw and prepared review tables: distributions, profiles, cleaning, as-of features.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; "kept reviews" are the
reviews cut to one delivered copy per review id (see :func:`revuelens.operators.reviews.kept_reviews`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revuelens.functions.dates import AGE_REFERENCE, days
from revuelens.functions.text import letter_tokens, word_count
from revuelens.functions.votes import vote_total
from revuelens.operators import dimensions as dims
from revuelens.operators import enrich, profile
from revuelens.operators import reviews as R
from revuelens.operators.joins import validated_left_join
from revuelens.operators.lexicon import stop_words
from revuelens.operators.splits import random_split as hashed_split
from revuelens.plans.preparation import labelled_reviews, load_kept_reviews
from revuelens.plans.preparation import split_summary as summarize_splits
from revuelens.sources import sinks
from revuelens.sources.tables import read_table
from revuelens.sources.versions import publish, read_current

# ---------------------------------------------------------------- dimensions


def checkin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: parsed check-in count and first and last check-in time."""
    return dims.checkin_summary(read_table(spark, tables_dir, "checkins"))


def member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: elite years with count, first and last, friend count, compliment and vote totals."""
    return dims.member_profile(read_table(spark, tables_dir, "members"))


def business_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed business attributes (price range, wifi, alcohol, kids, parking) and categories."""
    return dims.business_attributes(read_table(spark, tables_dir, "businesses"))


def write_business_attributes(spark: SparkSession, tables_dir: str, out_path: str) -> int:
    """Write the typed business table (attributes and categories) as Parquet; returns its row count."""
    typed = read_table(spark, tables_dir, "businesses").join(
        dims.business_attributes(read_table(spark, tables_dir, "businesses")).withColumnRenamed(
            "categories", "category_list"), "business_id")
    typed.drop("attributes", "categories").write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).count()


def member_counters_asof_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review of a known member: the member's counters rewound to the review date."""
    members = read_table(spark, tables_dir, "members")
    return enrich.member_counters_asof(load_kept_reviews(spark, tables_dir), dims.member_profile(members), members)


def business_counters_asof_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review of a known business: review and check-in counts rewound to the review date."""
    return enrich.business_counters_asof(
        load_kept_reviews(spark, tables_dir), read_table(spark, tables_dir, "businesses"),
        dims.checkin_summary(read_table(spark, tables_dir, "checkins")))


def elite_status_asof_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review of a known member: elite years held by then and years since the latest."""
    profiles = dims.member_profile(read_table(spark, tables_dir, "members"))
    return enrich.elite_status_asof(load_kept_reviews(spark, tables_dir), profiles)


def review_context_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review: star deltas to the author and business, tenure in days, years since elite."""
    members = read_table(spark, tables_dir, "members")
    return enrich.review_context(load_kept_reviews(spark, tables_dir), members, dims.member_profile(members),
                                 read_table(spark, tables_dir, "businesses"))


def business_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business seen in the reviews: counts and averages from its reviews beside its snapshot count."""
    kept = load_kept_reviews(spark, tables_dir)
    v = vote_total()
    stats = kept.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"),
        F.coalesce(F.sum(v), F.lit(0)).cast("long").alias("total_votes"),
        F.count_if(v > 0).alias("n_voted"), F.min("date").alias("first_review"), F.max("date").alias("last_review"))
    biz = read_table(spark, tables_dir, "businesses", ["business_id", "review_count"])
    return stats.join(biz.withColumnRenamed("review_count", "snapshot_review_count"), "business_id", "left")


def validated_member_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept reviews with member attributes; fails before joining when a member id repeats."""
    members = read_table(spark, tables_dir, "members", ["user_id", "member_since", "review_count", "fans",
                                                        "average_stars"])
    return validated_left_join(load_kept_reviews(spark, tables_dir).select("review_id", "user_id"),
                               members, "user_id", "1:m")

# ---------------------------------------------------------------- distributions


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and share of kept reviews with and without votes (null totals as their own group)."""
    kept = load_kept_reviews(spark, tables_dir).select((vote_total() > 0).alias("has_votes"))
    return profile.shares(kept, "has_votes")


def vote_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and share of kept reviews at each vote total."""
    return profile.shares(load_kept_reviews(spark, tables_dir).select(vote_total().alias("votes")), "votes")


def describe_review_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of stars, votes and text length."""
    kept = load_kept_reviews(spark, tables_dir)
    return profile.describe(kept, {
        "stars": F.col("stars"), "useful": F.col("useful"), "funny": F.col("funny"), "cool": F.col("cool"),
        "votes": vote_total(), "text_chars": F.length("text")})


def null_profile_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and non-null counts of every column of the review table as delivered."""
    return profile.null_profile(read_table(spark, tables_dir, "reviews"))


def duplicate_count_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating an earlier row exactly, and rows repeating an earlier review id."""
    reviews = read_table(spark, tables_dir, "reviews")
    return (profile.repeats(reviews).select(F.lit("exact_rows").alias("check"), "n_repeats")
            .unionByName(profile.repeats(reviews, ["review_id"]).select(F.lit("review_id").alias("check"),
                                                                        "n_repeats")))


def _voted(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = load_kept_reviews(spark, tables_dir)
    return kept.withColumn("votes", vote_total()).where(F.col("votes").isNotNull()) \
        .withColumn("has_votes", F.col("votes") > 0)


def text_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram in 20 bins of word counts, for reviews with and without votes."""
    df = _voted(spark, tables_dir).select("has_votes", word_count("text").alias("words"))
    return profile.histogram_from_max(df, "words", "has_votes", 20)


def vote_boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of vote totals per star rating."""
    df = _voted(spark, tables_dir).where(F.col("stars").isNotNull() & ~F.isnan("stars"))
    return profile.boxplot_stats(df.select("stars", "votes"), "votes", "stars")


def _age_days(col="date"):
    return days(F.col(col), AGE_REFERENCE)


def review_age_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of review age in years (50-point grid) per vote class."""
    df = _voted(spark, tables_dir).where(F.col("date").isNotNull()) \
        .select("has_votes", (_age_days() / F.lit(365.0)).alias("age_years"))
    dens = profile.kernel_density(df, "age_years", "has_votes", 50)
    return dens.select("has_votes", F.col("point").cast("int").alias("point"), F.col("x").alias("age_years"),
                       "density")


def age_votes_scatter_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of reviews on a 20 x 20 grid of review age in days against vote total."""
    df = _voted(spark, tables_dir).where(F.col("date").isNotNull()) \
        .select(_age_days().alias("age_days"), "votes")
    grid = profile.grid_counts(df, "age_days", "votes", 20)
    return grid.select(F.col("xbin").alias("age_bin"), F.col("ybin").alias("votes_bin"), "n_reviews")


def _age_study_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = load_kept_reviews(spark, tables_dir)
    biz = read_table(spark, tables_dir, "businesses", ["business_id", "review_count"])
    j = kept.join(biz, "business_id").select(
        "review_id", vote_total().alias("votes"), F.col("review_count").alias("biz_review_count"),
        _age_days().cast("int").alias("age_days"))
    return j.na.drop("any", subset=["votes", "biz_review_count", "age_days"])


def zscore_outlier_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose votes, business review count and age are all within three deviations of the mean."""
    return profile.zscore_keep(_age_study_rows(spark, tables_dir), ["votes", "biz_review_count", "age_days"], 3.0)


def target_age_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of votes, business review count and age, with and without outliers."""
    rows = _age_study_rows(spark, tables_dir)
    kept = profile.zscore_keep(rows, ["votes", "biz_review_count", "age_days"], 3.0)
    pairs = [("age_days", "biz_review_count"), ("age_days", "votes"), ("biz_review_count", "votes")]

    def study(df, name):
        agg = df.agg(F.count(F.lit(1)).alias("n"),
                     *[profile.pearson(F.col(a), F.col(b)).alias(f"{a}__{b}") for a, b in pairs])
        return agg.select(F.lit(name).alias("subset"), "n", F.explode(F.array(*[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"{a}__{b}").alias("pearson"))
            for a, b in pairs])).alias("p")).select("subset", "p.col_a", "p.col_b", "n", "p.pearson")

    return study(rows, "all").unionByName(study(kept, "no_outliers"))


def word_frequencies_by_class(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """The ``k`` most frequent non-stop words in reviews with and without votes."""
    df = _voted(spark, tables_dir).where(F.col("text").isNotNull())
    stops = stop_words(read_table(spark, tables_dir, "word_lexicon"))
    words = df.select("has_votes", F.explode(letter_tokens("text")).alias("word"))
    # The stop list is the lexicon's, a table of bounded size, so it is broadcast.
    counts = (words.join(F.broadcast(stops), "word", "left_anti")
              .groupBy("has_votes", "word").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("has_votes").orderBy(F.col("n").desc(), F.col("word").asc())
    # rank-limited windows are planned with a partial per-task limit before the shuffle.
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("has_votes", F.col("rank").cast("int").alias("rank"), "word", "n")

# ---------------------------------------------------------------- cleaning, samples, merges


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with no null value (NaN stars count as null), exact duplicates removed."""
    return R.clean_reviews(read_table(spark, tables_dir, "reviews"))


def sample_reviews_dev(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` kept reviews by id, a repeatable development sample."""
    return R.sample_reviews(read_table(spark, tables_dir, "reviews"), n)


def random_split(spark: SparkSession, tables_dir: str, seed: int = 12345) -> DataFrame:
    """Hashed 64/16/20 split of kept reviews that depends only on the review id and the seed."""
    return hashed_split(load_kept_reviews(spark, tables_dir).select("review_id"), "review_id", seed)


def merge_into_stored(spark: SparkSession, refresh: DataFrame, reviews_table: str, unmatched_table: str) -> DataFrame:
    """Merge a crawl of vote counts into a stored review table, and store crawls of unknown reviews apart.

    Both tables get a new version; a job that stops halfway leaves the reviews as they were.
    """
    stored = read_current(spark, reviews_table)
    publish(R.unmatched_refresh(stored, refresh), unmatched_table)
    return publish(R.apply_refresh(stored, refresh), reviews_table)


def merge_vote_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the kept reviews and merge the later crawl of vote counts into them."""
    folder = sinks.scratch_path(spark, "stored-reviews")
    publish(load_kept_reviews(spark, tables_dir), f"{folder}/reviews")
    return merge_into_stored(spark, read_table(spark, tables_dir, "vote_refresh"), f"{folder}/reviews", f"{folder}/unmatched")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and first and last review date per chronological split."""
    return summarize_splits(labelled_reviews(spark, tables_dir))
