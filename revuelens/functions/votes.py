"""Vote totals, vote levels and the six review targets as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revuelens.functions.dates import SNAPSHOT, target_time_discount, ts


def vote_total(useful="useful", funny="funny", cool="cool") -> Column:
    """useful + funny + cool; null when any of them is null."""
    return ts(useful) + ts(funny) + ts(cool)


def vote_level(x) -> Column:
    """Bucket a vote figure: null or 0 'zero', below 3 'low', below 10 'medium', else 'high'; NaN 'unknown'."""
    x = ts(x).cast("double")
    return (F.when(x.isNull(), "zero")
            .when(F.isnan(x), "unknown")
            .when(x == 0, "zero")
            .when(x < 3, "low")
            .when(x < 10, "medium")
            .otherwise("high"))


def review_targets(votes="votes", date="date", business_review_count="biz_review_count",
                   snapshot=SNAPSHOT) -> dict[str, Column]:
    """The six targets from a vote total, a review date and the business's review count.

    ``vote_level_td`` bins the votes-per-year after narrowing it to float32, so that
    three votes at 365 days of age land in 'medium' rather than 'low'.
    """
    votes, count = ts(votes), ts(business_review_count)
    td = target_time_discount(votes, date, snapshot)
    return {
        "votes": votes,
        "has_votes": votes > 0,
        "vote_level": vote_level(votes.cast("double")),
        "votes_td": td,
        "vote_level_td": vote_level(td.cast("float")),
        "votes_tdbd": F.when(count.isNotNull() & (count > 0), td / count).otherwise(td),
    }
