import pytest
from pyspark.sql import functions as F

from revuelens.plans import quality as Q
from revuelens.plans.reference_sql import reference_sql

from compare import assert_match
from conftest import duck_for

CASES = [
    ("validate_split_sizes", Q.validate_split_sizes, ["check"]),
    ("validate_temporal_leakage", Q.validate_temporal_leakage, ["check"]),
    ("validate_data_quality", Q.validate_data_quality, ["check"]),
    ("member_prior_reviews", Q.member_prior_reviews, ["review_id"]),
    ("business_prior_reviews", Q.business_prior_reviews, ["review_id"]),
    ("checkins_before_review", Q.checkins_before_review, ["review_id"]),
    ("downcast_features", Q.downcast_features, ["review_id"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_quality_matches_reference(spark, tables_dir, name, query, key):
    got = query(spark, tables_dir)
    want = duck_for(tables_dir).sql(reference_sql(name)).df()
    assert_match(got, want, key, rel=1e-6)


def test_approximate_summaries_within_bounds(spark, tables_dir):
    con = duck_for(tables_dir)
    exact = con.sql("SELECT business_id, count(DISTINCT user_id) AS d FROM reviews GROUP BY 1").df()
    got = Q.approx_distinct_reviewers(spark, tables_dir).toPandas().merge(exact, on="business_id")
    assert ((got.n_reviewers - got.d).abs() <= (0.15 * got.d).clip(lower=2)).all()
    q = Q.approx_vote_quantiles(spark, tables_dir)
    assert q.where(F.col("p50") > F.col("p90")).count() == 0
