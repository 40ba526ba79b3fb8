import pytest

from revuelens.plans import modelling as MD
from revuelens.plans.reference_sql import reference_sql

from compare import assert_match
from conftest import duck_for

CASES = [
    ("feature_stddev", MD.feature_stddev, ["feature"]),
    ("anova_f_scores", MD.anova_f_scores, ["feature"]),
    ("pearson_f_scores", MD.pearson_f_scores, ["feature"]),
    ("spearman_scores", MD.spearman_scores, ["feature"]),
    ("mutual_info_class", MD.mutual_info_class, ["feature"]),
    ("mutual_info_regression", MD.mutual_info_regression, ["feature"]),
    ("top_k_features", MD.top_k_features, ["list", "place"]),
    ("standard_scale", MD.standard_scale, ["review_id"]),
]


@pytest.mark.parametrize("name,query,key", CASES, ids=[c[0] for c in CASES])
def test_selection_matches_reference(spark, tables_dir, name, query, key):
    got = query(spark, tables_dir)
    want = duck_for(tables_dir).sql(reference_sql(name)).df()
    # Sentiment averages are summed in a different order by the two engines; values one engine
    # sees as tied can differ in the last bit in the other, which moves mid-ranks slightly.
    tolerances = {"rho": (0, 1e-5)} if name == "spearman_scores" else None
    assert_match(got, want, key, rel=1e-7, abs_tol=1e-9, tolerances=tolerances)
