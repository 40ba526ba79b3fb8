"""Review-table operators: de-duplication, cleaning, vote totals, refresh merges and samples.

Re-delivered reviews are collapsed with a grouped ``max`` over an ordering struct rather
than a window: the aggregation is combined map-side, so a review id that repeats across a
large share of the input is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revuelens.functions.votes import vote_total

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]


def _preference(df: DataFrame) -> list[Column]:
    """Ordering of copies of one review, best last (compared field by field, nulls lowest).

    Largest vote total first, then a copy with text, then one with a date, then the larger
    text; the remaining fields only make the choice deterministic between copies that tie.
    """
    return [
        vote_total().alias("k_votes"),
        F.col("text").isNotNull().alias("k_has_text"),
        F.col("date").isNotNull().alias("k_has_date"),
        *[F.col(c) for c in ("text", "date", "stars", "useful", "funny", "cool", "user_id", "business_id")],
    ]


def kept_reviews(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: the best delivered copy (see :func:`_preference`)."""
    # The ordering holds every column of the row, so the row needs no second copy beside it.
    best = F.max(F.struct(*_preference(reviews))).alias("best")
    return reviews.groupBy("review_id").agg(best).select(
        "review_id", *[f"best.{c}" for c in REVIEW_COLUMNS if c != "review_id"])


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Drop records with any null (a NaN star counts as null), then exact duplicate records."""
    no_nan = reviews.where(~F.isnan("stars"))
    return no_nan.na.drop("any").dropDuplicates()


def sample_reviews(reviews: DataFrame, n: int = 10_000) -> DataFrame:
    """The ``n`` kept reviews with the smallest ``review_id`` (a repeatable development sample).

    The limit is the feature here: Spark plans ``orderBy(...).limit(n)`` as a per-task top-n
    followed by a merge of ``n * tasks`` rows, never a global sort.
    """
    return kept_reviews(reviews).orderBy("review_id").limit(n)


def with_vote_total(reviews: DataFrame) -> DataFrame:
    """Rename ``date`` to ``review_date`` and add ``votes`` = cool + funny + useful (null if any is)."""
    return reviews.withColumnRenamed("date", "review_date").withColumn("votes", vote_total())


def latest_refresh(refresh: DataFrame) -> DataFrame:
    """One crawl per review: latest ``crawled_at``, ties to larger useful, cool, then funny (null lowest)."""
    best = F.max(F.struct(
        F.col("crawled_at").alias("k_at"), F.col("useful").alias("k_useful"), F.col("cool").alias("k_cool"),
        F.col("funny").alias("k_funny"))).alias("best")
    return (refresh.groupBy("review_id").agg(best)
            .select("review_id", F.col("best.k_useful").alias("r_useful"), F.col("best.k_funny").alias("r_funny"),
                    F.col("best.k_cool").alias("r_cool"), F.col("best.k_at").alias("r_crawled_at")))


def apply_refresh(reviews: DataFrame, refresh: DataFrame) -> DataFrame:
    """Upsert the latest crawl of each review into ``reviews`` (one row per review id).

    useful and cool take the crawl's values, funny too unless the crawl's is null; the crawl
    time becomes ``votes_updated_at``. A review that already has a later one keeps its votes. Crawls of unknown
    reviews add nothing, and applying the same refresh again leaves the table unchanged.
    """
    if "votes_updated_at" not in reviews.columns:
        reviews = reviews.withColumn("votes_updated_at", F.lit(None).cast("timestamp_ntz"))
    merged = reviews.join(latest_refresh(refresh), "review_id", "left")
    hit = F.col("r_crawled_at").isNotNull() & F.coalesce(F.col("r_crawled_at") >= F.col("votes_updated_at"), F.lit(True))
    return merged.select(
        "review_id", "user_id", "business_id", "stars",
        F.when(hit, F.col("r_useful")).otherwise(F.col("useful")).alias("useful"),
        F.when(hit, F.coalesce("r_funny", "funny")).otherwise(F.col("funny")).alias("funny"),
        F.when(hit, F.col("r_cool")).otherwise(F.col("cool")).alias("cool"),
        "text", "date",
        F.when(hit, F.col("r_crawled_at")).otherwise(F.col("votes_updated_at")).alias("votes_updated_at"),
    )


def unmatched_refresh(reviews: DataFrame, refresh: DataFrame) -> DataFrame:
    """Crawl rows whose review id matches no review, for a side table."""
    return refresh.join(reviews.select("review_id"), "review_id", "left_anti")
