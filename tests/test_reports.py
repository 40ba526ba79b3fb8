import pytest

from revuelens.plans import review_reports as RR
from revuelens.plans.reference_sql import reference_sql

from compare import assert_match
from conftest import duck_for

CASES = [
    ("checkin_summary", RR.checkin_summary, ["business_id"]),
    ("member_profile", RR.member_profile, ["user_id"]),
    ("business_review_stats", RR.business_review_stats, ["business_id"]),
    ("class_balance", RR.class_balance, ["has_votes"]),
    ("vote_distribution", RR.vote_distribution, ["votes"]),
    ("null_profile_reviews", RR.null_profile_reviews, ["column_name"]),
    ("duplicate_count_reviews", RR.duplicate_count_reviews, ["check"]),
    ("split_summary", RR.split_summary, ["split"]),
    ("clean_reviews", RR.clean_reviews, None),
    ("sample_reviews_dev", RR.sample_reviews_dev, ["review_id"]),
    ("validated_member_join", RR.validated_member_join, ["review_id"]),
    ("merge_vote_refresh", RR.merge_vote_refresh, ["review_id"]),
    ("member_counters_asof_review", RR.member_counters_asof_review, ["review_id"]),
    ("business_counters_asof_review", RR.business_counters_asof_review, ["review_id"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference(spark, tables_dir, name, query, key):
    got = query(spark, tables_dir)
    want = duck_for(tables_dir).sql(reference_sql(name)).df()
    assert_match(got, want, key)
