"""Joining reviews to their members, businesses and check-ins, and rewinding snapshot counters.

Member and business counters were read once, at a snapshot. Each is rewound to the
review's date in proportion to elapsed time (see :mod:`revuelens.functions.dates`).

All joins are plain equi-joins on the dimension key; Spark chooses the strategy from the
sizes it sees (a broadcast only when the dimension is under the broadcast threshold, and
at run time AQE can still switch strategy or split a skewed partition of a hot business or
a prolific member), so no dimension is broadcast unchecked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revuelens.functions import members as M
from revuelens.functions.dates import ORIGIN, SNAPSHOT, days, member_time_discount, platform_time_discount
from revuelens.functions.votes import review_targets, vote_total


def member_counters_asof(reviews: DataFrame, profiles: DataFrame, members: DataFrame,
                         snapshot=SNAPSHOT, how: str = "inner") -> DataFrame:
    """Per review: its author's counters rewound to the review date.

    ``profiles`` is :func:`revuelens.operators.dimensions.member_profile`; ``members`` the raw table.
    """
    dim = (members.select("user_id", "member_since", "review_count", "fans")
           .join(profiles.select("user_id", "friend_count", "compliments", "ufc_count"), "user_id"))
    j = reviews.select("review_id", "user_id", "date").join(dim, "user_id", how)

    def rewind(c):
        return member_time_discount(F.col(c), F.col("member_since"), F.col("date"), snapshot)

    return j.select("review_id", "user_id",
                    rewind("review_count").alias("user_review_count_td"),
                    rewind("fans").alias("user_fan_count_td"),
                    rewind("friend_count").alias("user_friend_count_td"),
                    rewind("compliments").alias("user_compliment_count_td"),
                    rewind("ufc_count").alias("user_ufc_count_td"))


def business_counters_asof(reviews: DataFrame, businesses: DataFrame, checkins: DataFrame,
                           origin=ORIGIN, snapshot=SNAPSHOT) -> DataFrame:
    """Per review of a known business: its review and check-in counts rewound to the review date.

    ``checkins`` is :func:`revuelens.operators.dimensions.checkin_summary`; a business without
    check-ins rewinds to 0.0.
    """
    j = (reviews.select("review_id", "business_id", "date")
         .join(businesses.select("business_id", "review_count"), "business_id")
         .join(checkins.select("business_id", "num_checkins"), "business_id", "left"))
    return j.select("review_id", "business_id",
                    platform_time_discount(F.col("review_count"), F.col("date"), origin, snapshot)
                    .alias("biz_review_count_td"),
                    platform_time_discount(F.col("num_checkins"), F.col("date"), origin, snapshot)
                    .alias("biz_checkin_count_td"))


def elite_status_asof(reviews: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per review of a known member: elite years held by the review's year and years since the latest."""
    j = reviews.select("review_id", "user_id", "date").join(profiles.select("user_id", "elite_years"), "user_id")
    return j.select("review_id", "user_id",
                    M.elite_count_asof("elite_years", "date").cast("int").alias("elite_count_asof"),
                    M.years_since_elite_asof("elite_years", "date").cast("int").alias("years_since_elite_asof"))


def review_context(reviews: DataFrame, members: DataFrame, profiles: DataFrame, businesses: DataFrame,
                   snapshot_year: int = 2020) -> DataFrame:
    """Per review: stars against the author's and business's averages, tenure in days, years since elite."""
    mem = members.select("user_id", "average_stars", "member_since").join(
        profiles.select("user_id", "elite_years"), "user_id")
    biz = businesses.select("business_id", F.col("stars").alias("biz_stars"))
    j = (reviews.select("review_id", "user_id", "business_id", "stars", "date")
         .join(mem, "user_id", "left").join(biz, "business_id", "left"))
    return j.select(
        "review_id",
        (F.col("stars") - F.col("average_stars")).alias("star_delta_user"),
        (F.col("stars") - F.col("biz_stars")).alias("star_delta_business"),
        days(F.col("member_since"), F.col("date")).cast("int").alias("user_days_active"),
        F.when(F.col("elite_years").isNull(), F.lit(100))
        .otherwise(M.years_since_elite("elite_years", snapshot_year)).cast("int").alias("years_since_elite"))


def with_targets(reviews: DataFrame, businesses: DataFrame, snapshot=SNAPSHOT) -> DataFrame:
    """Kept reviews with the six vote targets; reviews of unknown businesses stay."""
    j = reviews.join(businesses.select("business_id", F.col("review_count").alias("biz_review_count")),
                     "business_id", "left")
    t = review_targets(vote_total(), "date", "biz_review_count", snapshot)
    return j.withColumns(t).drop("biz_review_count")


TARGETS = ["votes", "has_votes", "vote_level", "votes_td", "vote_level_td", "votes_tdbd"]


def enrich_reviews(reviews: DataFrame, members: DataFrame, profiles: DataFrame, businesses: DataFrame,
                   checkins: DataFrame) -> DataFrame:
    """The joined table: each kept review with prefixed member, business and check-in columns.

    Three left joins, so reviews whose member or business is unknown stay.
    """
    mem = (members.select("user_id", F.col("average_stars").alias("user_avg_stars"),
                          F.col("member_since").alias("user_member_since"),
                          F.col("review_count").alias("user_review_count"),
                          F.col("fans").alias("user_fan_count"))
           .join(profiles.select("user_id", "elite_years",
                                 F.col("elite_min").alias("user_elite_min"),
                                 F.col("elite_max").alias("user_elite_max"),
                                 F.col("friend_count").alias("user_friend_count"),
                                 F.col("compliments").alias("user_compliment_count"),
                                 F.col("ufc_count").alias("user_ufc_count")), "user_id"))
    biz = businesses.select("business_id", F.col("stars").alias("biz_avg_stars"),
                            F.col("latitude").alias("biz_latitude"), F.col("longitude").alias("biz_longitude"),
                            F.col("postal_code").alias("biz_postal_code"), F.col("state").alias("biz_state"),
                            F.col("review_count").alias("biz_review_count"))
    chk = checkins.select("business_id", F.col("num_checkins").alias("biz_checkin_count"),
                          F.col("checkin_min").alias("biz_min_checkin_date"),
                          F.col("checkin_max").alias("biz_max_checkin_date"))
    return (reviews.join(mem, "user_id", "left").join(biz, "business_id", "left")
            .join(chk, "business_id", "left"))


def discount_joined(joined: DataFrame, origin=ORIGIN, snapshot=SNAPSHOT) -> DataFrame:
    """Add every rewound counter and the six targets to the joined table."""
    def user(c):
        return member_time_discount(F.col(c), F.col("user_member_since"), F.col("date"), snapshot)

    def biz(c):
        return platform_time_discount(F.col(c), F.col("date"), origin, snapshot)

    years = F.coalesce(F.col("elite_years"), F.array().cast("array<int>"))
    elite_n = M.elite_count(years)
    last = M.elite_max(years)
    cols = {
        "user_elite_count": elite_n.cast("long"),
        "user_years_since_elite": F.when(elite_n > 0, F.lit(snapshot.year) - last).otherwise(F.lit(100)),
        "user_review_count_td": user("user_review_count"),
        "user_friend_count_td": user("user_friend_count"),
        "user_fan_count_td": user("user_fan_count"),
        "user_compliment_count_td": user("user_compliment_count"),
        "user_ufc_count_td": user("user_ufc_count"),
        "user_elite_count_td": M.elite_count_asof(years, "date").cast("double"),
        "user_years_since_elite_td": M.years_since_elite_asof(years, "date").cast("double"),
        "biz_review_count_td": biz("biz_review_count"),
        "biz_checkin_count_td": biz("biz_checkin_count"),
    }
    t = review_targets(vote_total(), "date", "biz_review_count", snapshot)
    return joined.withColumns(cols).withColumns(t)


METADATA_COLUMNS = [
    "review_id", "user_id", "business_id", "review_stars", "review_date",
    "biz_avg_stars", "biz_max_checkin_date", "biz_min_checkin_date", "biz_latitude", "biz_longitude",
    "biz_postal_code", "biz_state",
    "user_avg_stars", "user_elite_max", "user_elite_min", "user_member_since",
    "biz_review_count", "biz_review_count_td", "biz_checkin_count", "biz_checkin_count_td",
    "user_review_count", "user_review_count_td", "user_friend_count", "user_friend_count_td",
    "user_fan_count", "user_fan_count_td", "user_compliment_count", "user_compliment_count_td",
    "user_ufc_count", "user_ufc_count_td", "user_elite_count", "user_elite_count_td",
    "user_years_since_elite", "user_years_since_elite_td",
    *TARGETS,
]
TEXT_COLUMNS = ["review_id", "review_stars", "review_text", *TARGETS]


def metadata_view(discounted: DataFrame) -> DataFrame:
    """The 40-column metadata view (plus ``split`` when present)."""
    df = discounted.withColumnRenamed("stars", "review_stars").withColumnRenamed("date", "review_date")
    extra = ["split"] if "split" in df.columns else []
    return df.select(*METADATA_COLUMNS, *extra)


def text_view(discounted: DataFrame) -> DataFrame:
    """The text view: id, stars, text and the six targets (plus ``split`` when present)."""
    df = discounted.withColumnRenamed("stars", "review_stars").withColumnRenamed("text", "review_text")
    extra = ["split"] if "split" in df.columns else []
    return df.select(*TEXT_COLUMNS, *extra)
