"""Settings tried side by side score as they do one after the other."""

import threading

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from revuelens.plans import modelling as M


def test_scores_are_those_of_single_fits(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(300, 2))
    labels = (x[:, 0] + rng.normal(size=300) > 0).astype(float)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b)) for a, b in zip(x.tolist(), labels, strict=True)], ["features", "label"]).cache()
    threads = set()

    class Judge(BinaryClassificationEvaluator):
        def evaluate(self, dataset, params=None):
            threads.add(threading.get_ident())
            return super().evaluate(dataset, params)

    lr = LogisticRegression()
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 1.0, 100.0]).build()
    expected = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=Judge(), numFolds=3, seed=42).fit(rows).avgMetrics
    threads.clear()
    assert M.cross_validate(lr, grid, rows, Judge()) == pytest.approx(expected, abs=1e-9)
    assert len(threads) > 1
