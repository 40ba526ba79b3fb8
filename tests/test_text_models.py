import pytest
from pyspark.sql import functions as F

from revuelens.plans import text_models as TM

CASES = [
    ("tfidf_vocabulary", TM.tfidf_vocabulary, ["term"], {}),
    ("tfidf_vectors", TM.tfidf_vectors, ["review_id", "term"], {}),
    ("bag_of_words", TM.bag_of_words, ["review_id", "term"], {}),
    ("export_labeled_text", TM.labeled_lines, ["review_id"], {}),
    ("naive_bayes_score", TM.naive_bayes_score, ["review_id"], {"nb_prob": (0, 1.0001e-4)}),
]


def test_tfidf_rows_have_unit_length(spark, tables_dir):
    norms = TM.tfidf_vectors(spark, tables_dir).groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert norms.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_model_scores_are_probabilities(spark, small_dir):
    for query, col in ((TM.svm_calibrated_score, "svm_prob"), (TM.ngram_classifier_score, "ft_prob")):
        df = query(spark, small_dir)
        assert df.where((F.col(col) < 0) | (F.col(col) > 1) | F.col(col).isNull()).count() == 0


def test_topic_shares_sum_to_one(spark, small_dir):
    df = TM.lda_topic_features(spark, small_dir)
    total = sum(F.col(f"lda_t{i}") for i in range(1, 6))
    assert df.where(F.abs(total - 1) > 1e-3).count() == 0
    terms = TM.lda_top_terms(spark, small_dir)
    assert terms.groupBy("topic").count().where(F.col("count") > 10).count() == 0


def _share_of_votes(data):
    """A model that gives every review the share of votes among the labels it can see."""
    return data.withColumn("share", F.lit(data.agg(F.avg(F.col("has_votes").cast("int"))).first()[0]))


def test_no_review_is_scored_by_a_model_that_knows_its_label(spark):
    labels = {i: i % 3 == 0 or i % 5 == 2 for i in range(50)}
    rows = [(i, i % 5, label) for i, label in labels.items()] + [(100, None, None)]
    data = spark.createDataFrame(rows, "review_id int, fold int, has_votes boolean")
    found = {row.review_id: row.share for row in TM.cross_fitted(data, "has_votes", _share_of_votes, "share").collect()}
    for i in labels:
        others = [label for k, label in labels.items() if k % 5 != i % 5]
        assert found[i] == pytest.approx(sum(others) / len(others))
    assert found[100] == pytest.approx(sum(labels.values()) / len(labels)) and len(found) == len(rows)


def test_scores_are_null_where_training_reviews_lack_a_class(spark):
    rows = [(i, i % 5, i % 5 == 2) for i in range(20)] + [(100, None, None)]
    data = spark.createDataFrame(rows, "review_id int, fold int, has_votes boolean")
    found = {row.review_id: row.share for row in TM.cross_fitted(data, "has_votes", _share_of_votes, "share").collect()}
    assert {i for i, share in found.items() if share is None} == {2, 7, 12, 17}


def test_naive_bayes_takes_labelled_weights_without_a_join(spark):
    docs = spark.createDataFrame([("a", "train", True), ("b", "train", False), ("c", "test", None)],
                                 "review_id string, split string, has_votes boolean")
    weights = spark.createDataFrame([("a", 1, 0.6), ("a", 2, 0.8), ("b", 2, 1.0), ("c", 1, 1.0)], "review_id string, term int, weight double")
    known = spark.createDataFrame([(1, 0.6, True), (2, 0.8, True), (2, 1.0, False)], "term int, weight double, has_votes boolean")
    joined = {tuple(row) for row in TM.naive_bayes_scores(docs, weights, 2).collect()}
    assert {tuple(row) for row in TM.naive_bayes_scores(docs, weights, 2, known).collect()} == joined and len(joined) == 3


def test_fits_send_one_gradient_for_each_core_at_most(spark):
    rows = TM.for_fitting(spark.range(1000).repartition(200))
    assert rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism and rows.count() == 1000


def test_naive_bayes_scores_written_vectors(spark, small_dir):
    plan = TM.naive_bayes_score(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan and "text#" not in plan
