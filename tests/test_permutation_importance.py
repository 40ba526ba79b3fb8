"""Importance of features by shuffling them among the test reviews."""

import numpy as np
import pytest

from revuelens.plans import modelling as M


@pytest.fixture
def importance(spark, monkeypatch):
    """Made-up reviews whose votes depend on stars alone."""
    rng = np.random.default_rng(5)
    rows = [(str(i), "train" if i < 300 else "test", float(3 * x[0] + 0.1 * x[1]), *map(float, x[[0, 2, 3, 4]]))
            for i, x in enumerate(rng.normal(size=(500, 5)))]
    table = spark.createDataFrame(rows, f"review_id string, split string, votes_td double, {', '.join(f'{c} double' for c in M.OTHER)}")
    monkeypatch.setattr(M, "review_features", lambda *_: table)
    return M.permutation_importance(spark, "")


def test_only_the_feature_that_counts_is_important(importance):
    found = {row.feature: row.importance_mean for row in importance.collect()}
    # Shuffling the only cause of a target loses twice its share of the variance.
    assert found.pop("review_stars") == pytest.approx(2, abs=0.3)
    assert list(found.values()) == pytest.approx([0, 0, 0], abs=0.01)


def test_all_shuffles_share_one_ordered_scan(importance):
    plan = importance._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= 5
