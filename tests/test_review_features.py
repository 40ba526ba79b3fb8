"""Review features are computed from the texts once, however often a model reads them."""

from revuelens.plans import modelling as M


def test_models_start_from_a_plain_scan(spark, small_dir):
    plan = M.review_features(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan and "regexp" not in plan


def test_feature_report_computes_features_once(spark, small_dir, monkeypatch):
    calls, features = [], M.review_features

    def counted(*args):
        calls.append(args)
        return features(*args)

    monkeypatch.setattr(M, "review_features", counted)
    assert M.feature_selection_report(spark, small_dir).count() == len(M.FEATURES)
    assert len(calls) == 1
