"""The final models, fitted on text scores, must be of use on reviews that they have not seen."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from revuelens.plans import modelling as M


def test_linear_regression_agrees_with_an_independent_solve(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 3)) * [1, 5, 0.1]
    y = x @ [2.0, -0.5, 7.0] + 3 + rng.normal(size=300)
    table = spark.createDataFrame([(i, *map(float, row), float(value)) for i, (row, value) in enumerate(zip(x, y, strict=True))],
                                  "id long, a double, b double, c double, label double")
    model = M.fit_final_regressor(table, ["a", "b", "c"])
    got = np.array([row.prediction for row in model.transform(table).orderBy("id").select("prediction").collect()])
    design = np.column_stack([x, np.ones(300)])
    assert got == pytest.approx(design @ np.linalg.lstsq(design, y)[0], abs=1e-4)


def test_final_classifier_recovers_a_known_boundary(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 2))
    labels = rng.random(400) < 1 / (1 + np.exp(-(3 * x[:, 0] - 1)))
    table = spark.createDataFrame([(i, float(a), float(b), float(label)) for i, ((a, b), label) in enumerate(zip(x, labels, strict=True))],
                                  "id long, a double, b double, label double")
    model = M.fit_final_classifier(table.where("id < 300"), ["a", "b"], folds=3, cs=[0.001, 1.0])
    held = model.transform(table.where("id >= 300")).select("label", vector_to_array("probability")[1].alias("p"))
    right = held.agg(F.avg(((F.col("p") > 0.5) == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > max(labels[300:].mean(), 1 - labels[300:].mean()) + 0.1
