"""Models fitted side by side must not disturb one another."""

import threading

from pyspark.sql import functions as F

from revuelens.plans import text_models as TM


def test_each_fit_has_its_own_session_properties(spark):
    data = spark.createDataFrame([(f"{fold}{label}", "train", fold, float(label)) for fold in range(TM.FOLDS) for label in (0, 1)],
                                 "review_id string, split string, fold int, label double")
    everyone, kept = threading.Barrier(TM.FOLDS + 1, timeout=60), []

    def score(rows):
        me = str(threading.get_ident())
        spark.sparkContext.setLocalProperty("fit", me)
        everyone.wait()
        kept.append(spark.sparkContext.getLocalProperty("fit") == me)
        return rows.withColumn("score", F.lit(0.5))

    assert TM.cross_fitted(data, "label", score, "score").count() == 2 * TM.FOLDS
    assert kept == [True] * (TM.FOLDS + 1)
