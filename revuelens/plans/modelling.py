"""Review features, scaling, baseline and final models, batch scoring, and feature selection.

Models are MLlib estimators fitted on the train split and applied to every split. Scaling
uses train means and population deviations and is stored inside the fitted pipeline (as a
SQL stage with the fitted constants), so a saved model carries its own scaler.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revuelens.functions import text as T
from revuelens.operators import metrics as MX
from revuelens.operators import selection as S
from revuelens.operators import textfeatures as TF
from revuelens.operators.concurrency import concurrently
from revuelens.operators.logistic_grid import cross_validated_accuracy
from revuelens.operators.ordering import rank_within, running_totals
from revuelens.plans import text_models as TM
from revuelens.plans.evaluation import leaderboard_long
from revuelens.plans.preparation import labelled_reviews
from revuelens.plans import text_reports as TR
from revuelens.sources import sinks
from revuelens.sources.tables import read_table

FEATURES = ["review_stars", "word_cnt", "character_cnt", "avg_word_len", "num_cnt", "uppercase_cnt", "hashtag_cnt",
            "grade_level", "polarity", "subjectivity"]
OTHER = ["review_stars", "grade_level", "polarity", "subjectivity"]
SCALED = ["review_stars", "word_cnt", "character_cnt", "avg_word_len"]
SUBMODELS = ["nb_prob", "svm_prob", "ft_prob", "lda_t1", "lda_t2", "lda_t3", "lda_t4", "lda_t5"]
#: Fits of a grid search that run side by side.
FITS_AT_A_TIME = 4


def review_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept review with its split, targets and the ten basic review features.

    The features are computed from the texts once and written under the checkpoint folder, without
    the texts; scalers, fits and scores, which read them many times, start from a plain scan.
    """
    df = labelled_reviews(spark, tables_dir).select(
        "review_id", "business_id", "split", "has_votes", "votes", "votes_td", "date",
        F.col("stars").alias("review_stars"), "text")
    lex = read_table(spark, tables_dir, "sentiment_lexicon")
    sentiment = TF.sentiment_columns("text", lex)
    cols = {**T.text_length_columns("text"), **T.token_class_columns("text"),
            "grade_level": T.readability_columns("text")["grade_level"],
            "polarity": sentiment["polarity"], "subjectivity": sentiment["subjectivity"]}
    features = df.withColumns(cols).drop("text")
    return sinks.materialize(features, sinks.scratch_path(spark, "review-features"))

# ---------------------------------------------------------------- scaling


def fit_scaler(train: DataFrame, cols: list[str], suffix: str = "_z", fill_missing: bool = False) -> SQLTransformer:
    """A fitted scaling stage: ``(x - mean) / sd`` with the train mean and population deviation
    (a deviation of 0 becomes 1). Nulls stay null, or become the mean with ``fill_missing``."""
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    parts = []
    for c in cols:
        m = stats[f"m_{c}"] if stats[f"m_{c}"] is not None else 0.0
        s = stats[f"s_{c}"] if stats[f"s_{c}"] not in (None, 0.0) else 1.0
        scaled = f"(CAST({c} AS DOUBLE) - ({m!r})) / ({s!r})"
        parts.append(f"{f'COALESCE({scaled}, 0)' if fill_missing else scaled} AS {c}{suffix}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stars and text lengths of every review, centred and scaled with train statistics."""
    df = review_features(spark, tables_dir)
    scaler = fit_scaler(df.where(F.col("split") == "train"), SCALED)
    return scaler.transform(df).select("review_id", "split", *[f"{c}_z" for c in SCALED])

# ---------------------------------------------------------------- baselines


def _complete(df: DataFrame, cols: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _prob(model, df: DataFrame, cols: list[str], out: str = "prob") -> DataFrame:
    scored = model.transform(df.where(_complete(df, cols)))
    probs = scored.select("review_id", vector_to_array("probability")[1].alias(out))
    return df.select("review_id", "split").join(probs, "review_id", "left")


def logistic_pipeline(train: DataFrame, cols: list[str], label: str = "label", c: float = 1.0,
                      max_iter: int = 1000) -> PipelineModel:
    """Scaler + L2 logistic regression minimising sum(log loss) + |w|^2 / (2C), intercept unpenalised."""
    n = train.count()
    scaler = fit_scaler(train, cols)
    asm = VectorAssembler(inputCols=[f"{x}_z" for x in cols], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / (c * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-12)
    return Pipeline(stages=[scaler, asm, lr]).fit(train)


def _training(df: DataFrame, cols: list[str], label_expr: F.Column) -> DataFrame:
    return df.where((F.col("split") == "train") & label_expr.isNotNull() & _complete(df, cols)) \
        .withColumn("label", label_expr.cast("double"))


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of has_votes for every review from an L2 logistic regression (C = 1) on scaled
    stars, grade level, polarity and subjectivity."""
    df = review_features(spark, tables_dir)
    model = logistic_pipeline(_training(df, OTHER, F.col("has_votes")), OTHER)
    return _prob(model, df, OTHER)


def linear_regression_model(train: DataFrame, cols: list[str], label: str = "label") -> PipelineModel:
    scaler = fit_scaler(train, cols)
    asm = VectorAssembler(inputCols=[f"{x}_z" for x in cols], outputCol="features")
    lin = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
                           standardization=False)
    return Pipeline(stages=[scaler, asm, lin]).fit(train)


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares prediction of votes per year for every review from the scaled 'other' features."""
    df = review_features(spark, tables_dir)
    model = linear_regression_model(_training(df, OTHER, F.col("votes_td")), OTHER)
    scored = model.transform(df.where(_complete(df, OTHER))).select("review_id", F.col("prediction").alias("pred"))
    return df.select("review_id", "split").join(scored, "review_id", "left")


def _tree_input(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip").transform(df)


def _baseline(estimator, spark: SparkSession, tables_dir: str) -> DataFrame:
    df = review_features(spark, tables_dir)
    train = _tree_input(_training(df, FEATURES, F.col("has_votes")))
    model = estimator.fit(train)
    scored = model.transform(_tree_input(df.where(_complete(df, FEATURES))))
    probs = scored.select("review_id", vector_to_array("probability")[1].alias("prob"))
    return df.select("review_id", "split").join(probs, "review_id", "left")


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of has_votes from a decision tree on the unscaled features (seed 42, deepest tree MLlib allows)."""
    return _baseline(DecisionTreeClassifier(labelCol="label", seed=42, maxDepth=30, maxBins=64), spark, tables_dir)


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of has_votes from a forest of 100 trees (seed 42, sqrt features per split)."""
    return _baseline(RandomForestClassifier(labelCol="label", numTrees=100, seed=42, featureSubsetStrategy="sqrt"),
                     spark, tables_dir)


def gradient_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of has_votes from boosted trees under log loss: 100 rounds, depth 6, step 0.3."""
    return _baseline(GBTClassifier(labelCol="label", maxIter=100, maxDepth=6, stepSize=0.3, seed=42),
                     spark, tables_dir)


def base_model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the four baselines on train; accuracy, AUC and training seconds on test, best AUC first."""
    df = review_features(spark, tables_dir)
    train = _tree_input(_training(df, FEATURES, F.col("has_votes"))).cache()
    test = _tree_input(df.where((F.col("split") == "test") & F.col("has_votes").isNotNull()
                                & _complete(df, FEATURES))).withColumn("label", F.col("has_votes").cast("double"))
    scaled_lr = Pipeline(stages=[fit_scaler(train, FEATURES),
                                 VectorAssembler(inputCols=[f"{c}_z" for c in FEATURES], outputCol="zfeatures"),
                                 LogisticRegression(featuresCol="zfeatures", labelCol="label", maxIter=1000,
                                                    regParam=1.0 / max(train.count(), 1), standardization=False)])
    models = {"logistic_regression": scaled_lr,
              "decision_tree": DecisionTreeClassifier(labelCol="label", seed=42, maxDepth=30, maxBins=64),
              "random_forest": RandomForestClassifier(labelCol="label", numTrees=100, seed=42),
              "gradient_boosted_trees": GBTClassifier(labelCol="label", maxIter=100, maxDepth=6, stepSize=0.3,
                                                      seed=42)}
    scored, times = None, {}
    for name, est in models.items():
        t0 = time.time()
        model = est.fit(train)
        times[name] = time.time() - t0
        s = model.transform(test).select("has_votes", F.lit(name).alias("model"),
                                         vector_to_array("probability")[1].alias("score"))
        scored = s if scored is None else scored.unionByName(s)
    board = leaderboard_long(scored, "has_votes")
    seconds = spark.createDataFrame(list(times.items()), "model string, train_seconds double")
    return board.join(seconds, "model")

# ---------------------------------------------------------------- final models


def submodel_scores(spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """The eight text-model scores of every review: naive Bayes, SVM, n-gram classifier, five topics.

    Training reviews have out-of-fold scores, so that what is fitted on them sees the models as they
    will be on new reviews. The labelled reviews and the scores are written under the checkpoint
    folder and read back: each fit, and every later one on the joined table, starts from a plain scan.
    """
    def cut(df: DataFrame, name: str) -> DataFrame:
        return sinks.materialize(df, sinks.scratch_path(spark, name))

    labelled = cut(labelled if labelled is not None else labelled_reviews(spark, tables_dir), "labelled-reviews")
    scores = cut(TM.out_of_fold_scores(spark, tables_dir, labelled).drop("split", "fold"), "text-scores")
    topics = cut(TM.lda_topic_features(spark, tables_dir, labelled=labelled), "topic-scores")
    return scores.join(topics, "review_id", "left")


def model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review features with the eight text-model scores: the model-ready table, written under the
    checkpoint folder so that the many fits on it start from a plain scan."""
    table = review_features(spark, tables_dir).join(submodel_scores(spark, tables_dir), "review_id", "left")
    return sinks.materialize(table, sinks.scratch_path(spark, "model-table"))


def fit_final_classifier(train: DataFrame, cols: list[str] = SUBMODELS, folds: int = 5, seed: int = 42,
                         cs: list[float] | None = None, fill_missing: bool = False) -> PipelineModel:
    """Logistic regression on scaled features, C chosen from ``cs`` (ten values from 1e-4 to 1e4)
    by ``folds``-fold cross-validated accuracy; the scaler is part of the returned pipeline. With
    ``fill_missing`` a missing value counts as the train mean."""
    cs = cs or [10.0 ** (-4 + 8 * i / 9) for i in range(10)]
    n = max(train.count(), 1)
    scaler = fit_scaler(train, cols, fill_missing=fill_missing)
    asm = VectorAssembler(inputCols=[f"{c}_z" for c in cols], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, standardization=False)
    prepared = Pipeline(stages=[scaler, asm]).fit(train)
    fold = F.floor(F.rand(seed) * folds).alias("fold")
    rows = TM.for_fitting(prepared.transform(train).select("features", "label", fold)).cache()
    penalties = [1.0 / (c * n) for c in cs]
    scores = cross_validated_accuracy(rows, penalties, folds).mean(axis=0)
    best = lr.fit(rows, {lr.regParam: penalties[int(np.argmax(scores))]})
    rows.unpersist()
    return PipelineModel(stages=prepared.stages + [best])


def fit_final_regressor(train: DataFrame, cols: list[str] = SUBMODELS) -> PipelineModel:
    """Least squares of votes per year on the scaled features; a tiny ridge keeps the five topic
    shares (which sum to one) from making the system singular."""
    scaler = fit_scaler(train, cols)
    asm = VectorAssembler(inputCols=[f"{c}_z" for c in cols], outputCol="features")
    lin = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=1e-8,
                           standardization=False)
    return Pipeline(stages=[scaler, asm, lin]).fit(train)


def final_classifier_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of has_votes per review from the cross-validated final classifier on model scores."""
    df = model_table(spark, tables_dir)
    model = fit_final_classifier(_training(df, SUBMODELS, F.col("has_votes")))
    return _prob(model, df, SUBMODELS, "clf_pred_proba")


def save_final_models(df: DataFrame, model_dir: str) -> None:
    """Fit the final classifier and regressor on the train rows of the model-ready table ``df`` and
    save them, each with its scaler."""
    fit_final_classifier(_training(df, SUBMODELS, F.col("has_votes"))).write().overwrite().save(f"{model_dir}/classifier")
    fit_final_regressor(_training(df, SUBMODELS, F.col("votes_td"))).write().overwrite().save(f"{model_dir}/regressor")


def batch_score(df: DataFrame, model_dir: str) -> DataFrame:
    """Add clf_pred_proba and reg_pred after the id, from saved models; a missing model is skipped."""
    spark = df.sparkSession
    out = df
    complete = _complete(df, SUBMODELS)
    for name, col in (("classifier", "clf_pred_proba"), ("regressor", "reg_pred")):
        path = f"{model_dir}/{name}"
        if not sinks.path_exists(spark, path):
            continue
        model = PipelineModel.load(path)
        scored = model.transform(df.where(complete))
        value = vector_to_array("probability")[1] if name == "classifier" else F.col("prediction")
        out = out.join(scored.select("review_id", value.alias(col)), "review_id", "left")
    added = [c for c in ("clf_pred_proba", "reg_pred") if c in out.columns]
    return out.select("review_id", *added, *[c for c in df.columns if c != "review_id"])


def batch_score_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the final models under the session's checkpoint folder, reload them and score
    every review."""
    model_dir = sinks.scratch_path(spark, "final-models")
    table = model_table(spark, tables_dir)
    save_final_models(table, model_dir)
    return batch_score(table, model_dir).select(
        "review_id", "clf_pred_proba", "reg_pred", "split")


def score_and_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit both final models, score train and test, rank reviews within each business by actual
    votes per year and by both predictions, and report the rank errors."""
    df = model_table(spark, tables_dir)
    clf = fit_final_classifier(_training(df, SUBMODELS, F.col("has_votes")))
    reg = fit_final_regressor(_training(df, SUBMODELS, F.col("votes_td")))
    both = df.where(F.col("split").isin("train", "test") & _complete(df, SUBMODELS))
    scored = reg.transform(clf.transform(both).select(
        *both.columns, vector_to_array("probability")[1].alias("clf_pred_proba"))) \
        .withColumnRenamed("prediction", "reg_pred").drop("features")
    base = scored.select("review_id", "business_id", "votes_td", "clf_pred_proba", "reg_pred")
    ranked = rank_within(base, "business_id", "votes_td", rank_col="actual_rank", size_col="_n")
    ranked = rank_within(ranked, "business_id", "clf_pred_proba", rank_col="clf_pred_rank")
    ranked = rank_within(ranked, "business_id", "reg_pred", rank_col="reg_pred_rank")
    for c in ("actual_rank", "clf_pred_rank", "reg_pred_rank"):
        ranked = ranked.withColumn(f"{c}_pct", F.col(c) / F.col("_n").cast("double"))
    errors = None
    for kind, a, p in (("clf_rank", "actual_rank", "clf_pred_rank"), ("reg_rank", "actual_rank", "reg_pred_rank"),
                       ("clf_rank_pct", "actual_rank_pct", "clf_pred_rank_pct"),
                       ("reg_rank_pct", "actual_rank_pct", "reg_pred_rank_pct")):
        e = MX.rank_errors(ranked, a, p).select(F.lit(kind).alias("kind"), "*")
        errors = e if errors is None else errors.unionByName(e)
    return errors

# ---------------------------------------------------------------- tuning


def cross_validate(estimator: Estimator, grid: list[dict], rows: DataFrame, evaluator: Evaluator, folds: int = 3,
                   seed: int = 42) -> list[float]:
    """Mean held-out score of each setting in ``grid``. ``rows`` is best cached; fits run side by side, as a small
    one leaves most of the cluster idle."""
    placed = rows.withColumn("_place", F.rand(seed))

    def judged(trial: tuple[int, dict]) -> float:
        fold, params = trial
        held_out = (F.col("_place") >= fold / folds) & (F.col("_place") < (fold + 1) / folds)
        return evaluator.evaluate(estimator.fit(placed.where(~held_out), params).transform(placed.where(held_out)))

    trials = [(fold, params) for fold in range(folds) for params in grid]
    scores = concurrently(rows.sparkSession, judged, trials, FITS_AT_A_TIME)
    return np.reshape(scores, (folds, len(grid))).mean(axis=0).tolist()


def grid_search(spark: SparkSession, tables_dir: str, folds: int = 3) -> DataFrame:
    """Cross-validated grids for logistic regression (C, iterations, class weights) and forests
    (trees, depth, leaf size, features per split): every setting with its mean AUC, best first."""
    df = review_features(spark, tables_dir)
    train = _training(df, FEATURES, F.col("has_votes"))
    pos = train.agg(F.avg("label")).first()[0] or 0.5
    train = train.withColumn("balanced", F.when(F.col("label") == 1, 0.5 / pos).otherwise(0.5 / (1 - pos)))
    train = train.withColumn("unit", F.lit(1.0))
    scaler = fit_scaler(train, FEATURES)
    prepared = VectorAssembler(inputCols=[f"{c}_z" for c in FEATURES], outputCol="features").transform(
        scaler.transform(train)).cache()
    n = max(prepared.count(), 1)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    rows = []
    lr = LogisticRegression(featuresCol="features", labelCol="label", standardization=False)
    lr_grid = (ParamGridBuilder().addGrid(lr.regParam, [1.0 / (c * n) for c in (0.01, 1.0, 100.0)])
               .addGrid(lr.maxIter, [100, 1000]).addGrid(lr.weightCol, ["unit", "balanced"]).build())
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", seed=42)
    rf_grid = (ParamGridBuilder().addGrid(rf.numTrees, [20, 50]).addGrid(rf.maxDepth, [5, 10])
               .addGrid(rf.minInstancesPerNode, [1, 5]).addGrid(rf.featureSubsetStrategy, ["sqrt", "all"]).build())
    for name, est, grid in (("logistic_regression", lr, lr_grid), ("random_forest", rf, rf_grid)):
        for params, score in zip(grid, cross_validate(est, grid, prepared, evaluator, folds)):
            setting = ", ".join(f"{p.name}={v}" for p, v in sorted(params.items(), key=lambda kv: kv[0].name))
            rows.append((name, setting, score))
    prepared.unpersist()
    out = spark.createDataFrame(rows, "model string, params string, mean_auc double")
    w = Window.partitionBy("model").orderBy(F.col("mean_auc").desc(), "params")
    return out.withColumn("place", F.row_number().over(w).cast("int"))

# ---------------------------------------------------------------- feature selection


def _train_long(features: DataFrame) -> DataFrame:
    return S.long_features(features.where(F.col("split") == "train"), FEATURES, ["has_votes", "votes_td"])


def _features(spark: SparkSession, tables_dir: str, features: DataFrame | None) -> DataFrame:
    return features if features is not None else review_features(spark, tables_dir)


def feature_stddev(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Sample standard deviation of each unscaled review feature on train."""
    return S.stddev_scores(_train_long(_features(spark, tables_dir, features)))


def anova_f_scores(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> DataFrame:
    """One-way ANOVA F of each review feature against has_votes on train."""
    return S.anova_scores(_train_long(_features(spark, tables_dir, features)).where(F.col("has_votes").isNotNull()), "has_votes")


def pearson_f_scores(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Pearson r and univariate regression F of each feature against votes per year on train."""
    return S.pearson_scores(_train_long(_features(spark, tables_dir, features)), "votes_td")


def spearman_scores(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Spearman rank correlation of each feature with votes per year on train."""
    return S.spearman_scores(_train_long(_features(spark, tables_dir, features)), "votes_td")


def mutual_info_class(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Mutual information between each binned feature and has_votes on train."""
    return S.mutual_information(_train_long(_features(spark, tables_dir, features)).where(F.col("has_votes").isNotNull()), "has_votes")


def mutual_info_regression(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Mutual information between each binned feature and binned votes per year on train."""
    return S.mutual_information(_train_long(_features(spark, tables_dir, features)), "votes_td", bin_other=True)


def top_k_features(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` features with the highest and the lowest ANOVA F score."""
    return S.top_and_bottom(anova_f_scores(spark, tables_dir), "f_score", k)


def forest_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importances of each feature in a classification forest (has_votes) and a regression
    forest (votes per year), both trained on train rows."""
    df = review_features(spark, tables_dir)
    out = []
    for task, est, label in (("classification", RandomForestClassifier(labelCol="label", numTrees=50, seed=42),
                              F.col("has_votes")),
                             ("regression", RandomForestRegressor(labelCol="label", numTrees=50, seed=42),
                              F.col("votes_td"))):
        model = est.fit(_tree_input(_training(df, FEATURES, label)))
        imp = model.featureImportances.toArray()
        out += [(task, f, float(v)) for f, v in zip(FEATURES, imp)]
    return spark.createDataFrame(out, "task string, feature string, importance double")


def permutation_importance(spark: SparkSession, tables_dir: str, repeats: int = 5, seed: int = 42) -> DataFrame:
    """Mean loss of test R squared of the linear regressor when one feature's values are shuffled
    among test rows, ``repeats`` shuffles per feature.

    A shuffle gives each row the value of the row after it in a seeded hash order, and the last row that
    of the first. One ordered scan finds the next rows of all shuffles, and one pass scores all variants.
    """
    df = review_features(spark, tables_dir)
    model = linear_regression_model(_training(df, OTHER, F.col("votes_td")), OTHER)
    test = df.where((F.col("split") == "test") & _complete(df, OTHER)).select("review_id", "votes_td", *OTHER)
    base = MX.regression_metrics(model.transform(test), "votes_td", "prediction").select("r2").withColumn("_k", F.lit(1))
    shuffled = test.select(F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"), "*").select(
        "*", F.xxhash64(F.lit(seed) + F.col("repeat"), "review_id").alias("_h"), F.struct("review_id", *OTHER).alias("row"))
    first = shuffled.groupBy("repeat").agg(F.min_by("row", F.struct("_h", "review_id")).alias("_first"))
    # Backwards, the row before is the next one.
    order = [F.col("repeat").asc(), F.col("_h").desc(), F.col("review_id").desc()]
    paired = running_totals(shuffled, order, [], group=["repeat"], carry=["row"]).join(F.broadcast(first), "repeat") \
        .withColumn("_next", F.coalesce("prev_row", "_first")).where("review_id is not null and _next.review_id is not null")
    variants = paired.select("repeat", "votes_td", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), *[F.col(f"_next.{c}" if c == f else c).alias(c) for c in OTHER]) for f in OTHER])))
    scored = model.transform(variants)
    per = scored.groupBy("feature", "repeat").agg(
        (1 - F.sum((F.col("votes_td") - F.col("prediction")) ** 2)
         / (F.var_pop("votes_td") * F.count(F.lit(1)))).alias("r2_perm"))
    joined = per.withColumn("_k", F.lit(1)).join(F.broadcast(base), "_k")
    return joined.groupBy("feature").agg(F.avg(F.col("r2") - F.col("r2_perm")).alias("importance_mean"),
                                         F.stddev_pop(F.col("r2") - F.col("r2_perm")).alias("importance_std"))


def feature_selection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All univariate scores per feature side by side, for the classification and regression targets."""
    features = review_features(spark, tables_dir)
    sd = feature_stddev(spark, tables_dir, features).select("feature", "stddev")
    an = anova_f_scores(spark, tables_dir, features).select("feature", F.col("f_score").alias("anova_f"))
    pe = pearson_f_scores(spark, tables_dir, features).select("feature", F.col("r").alias("pearson_r"),
                                                     F.col("f_score").alias("regression_f"))
    sp = spearman_scores(spark, tables_dir, features).select("feature", F.col("rho").alias("spearman_rho"))
    mc = mutual_info_class(spark, tables_dir, features).select("feature", F.col("mi").alias("mi_class"))
    mr = mutual_info_regression(spark, tables_dir, features).select("feature", F.col("mi").alias("mi_regression"))
    out = sd
    for t in (an, pe, sp, mc, mr):
        out = out.join(t, "feature", "full")
    return out


def text_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole text job: every review's basic counts, readability, sentiment, linguistic profile,
    text-model scores and topic shares joined into one model-ready row, with its split and targets.

    Each feature family is its own projection over the kept reviews, joined on review_id: the
    families share one de-duplication exchange and its partitioning by review_id, so the joins
    add no shuffle, and no single projection has to carry every family's expressions.
    """
    lab = labelled_reviews(spark, tables_dir).select(
        "review_id", "business_id", "split", F.col("stars").alias("review_stars"), "votes", "has_votes",
        "vote_level", "votes_td", "vote_level_td", "votes_tdbd")
    families = [TR.text_length_stats(spark, tables_dir), TR.token_class_counts(spark, tables_dir),
                TR.readability_grade(spark, tables_dir), TR.sentiment_scores(spark, tables_dir).drop("n_matched"),
                TR.tag_counts(spark, tables_dir), TR.dependency_profile(spark, tables_dir),
                TR.entity_profile(spark, tables_dir)]
    out = lab
    for fam in families:
        out = out.join(fam, "review_id", "left")
    return out.join(submodel_scores(spark, tables_dir), "review_id", "left")
