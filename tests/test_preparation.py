from revuelens.plans import preparation as P
from revuelens.plans.reference_sql import reference_sql

from compare import assert_match
from conftest import duck_for


def test_review_splits_match_reference(spark, tables_dir):
    got = P.review_splits(spark, tables_dir)
    want = duck_for(tables_dir).sql(reference_sql("etl_review_splits")).df()
    assert assert_match(got, want, ["review_id"]) > 0
