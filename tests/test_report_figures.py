import pytest

from revuelens.plans import review_reports as RR
from revuelens.plans.reference_sql import reference_sql

from compare import assert_match
from conftest import duck_for

CASES = [
    ("describe_review_numbers", RR.describe_review_numbers, ["measure"]),
    ("text_length_histogram", RR.text_length_histogram, ["has_votes", "bin"]),
    ("vote_boxplot_stats", RR.vote_boxplot_stats, ["stars"]),
    ("review_age_density", RR.review_age_density, ["has_votes", "point"]),
    ("age_votes_scatter_density", RR.age_votes_scatter_density, ["age_bin", "votes_bin"]),
    ("zscore_outlier_filter", RR.zscore_outlier_filter, ["review_id"]),
    ("target_age_study", RR.target_age_study, ["subset", "col_a", "col_b"]),
    ("word_frequencies_by_class", RR.word_frequencies_by_class, ["has_votes", "rank"]),
    ("elite_status_asof_review", RR.elite_status_asof_review, ["review_id"]),
    ("review_context_features", RR.review_context_features, ["review_id"]),
    ("ingest_business_attributes", RR.business_attributes, ["business_id"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_figure_matches_reference(spark, tables_dir, name, query, key):
    got = query(spark, tables_dir)
    want = duck_for(tables_dir).sql(reference_sql(name)).df()
    assert_match(got, want, key, rel=1e-7, abs_tol=1e-9)


def test_random_split_shares_and_stability(spark, tables_dir):
    from pyspark.sql import functions as F
    a = RR.random_split(spark, tables_dir)
    n = a.count()
    shares = {r["split"]: r["count"] / n for r in a.groupBy("split").count().collect()}
    for split, p in (("train", 0.64), ("test", 0.16), ("holdout", 0.20)):
        assert abs(shares.get(split, 0) - p) <= 4 * (p * (1 - p) / n) ** 0.5
    b = RR.random_split(spark, tables_dir).repartition(7)
    assert a.join(b, "review_id").where(a["split"] != b["split"]).count() == 0
    assert a.select(F.countDistinct("review_id")).first()[0] == n
