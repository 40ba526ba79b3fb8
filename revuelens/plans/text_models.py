"""Text vectorisation and text models, fitted on training reviews and applied to every split.

The vocabulary, dictionary and models are fitted on the train split of the chronological
split and then score every kept review, so no statistic of test or holdout reviews leaks in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, HashingTF, NGram, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revuelens.functions.text import letter_tokens, normalized_tokens
from revuelens.operators import textfeatures as TF
from revuelens.operators import vectorize as V
from revuelens.operators.concurrency import concurrently
from revuelens.plans.preparation import labelled_reviews
from revuelens.sources.sinks import materialize, scratch_path, sink_text
from revuelens.sources.tables import read_table


def _with_terms(df: DataFrame, word_lexicon: DataFrame) -> DataFrame:
    return V.with_document_terms(df, "text", word_lexicon)


def _documents(spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None
               ) -> tuple[DataFrame, DataFrame]:
    """(all kept reviews with split, label and terms, word lexicon)."""
    lex = read_table(spark, tables_dir, "word_lexicon")
    labelled = labelled if labelled is not None else labelled_reviews(spark, tables_dir)
    df = labelled.select("review_id", "business_id", "split", "has_votes", "votes_td",
                                                     "text")
    return _with_terms(df, lex), lex


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF vocabulary of train reviews: unigrams and bigrams, 2 <= df <= 95%, top 10,000 by count."""
    docs, _ = _documents(spark, tables_dir)
    return V.fit_vocabulary(docs.where(F.col("split") == "train"), "review_id", "terms")


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary as a table: term, idx, df, total."""
    return vocabulary(spark, tables_dir).select("term", "idx", "df", "total")


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of every kept review, in long form (review_id, term, weight)."""
    docs, _ = _documents(spark, tables_dir)
    voc = V.fit_vocabulary(docs.where(F.col("split") == "train"), "review_id", "terms")
    return V.tfidf_long(docs, "review_id", "terms", voc)


def _lemma_docs(spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    lex = read_table(spark, tables_dir, "word_lexicon")
    labelled = labelled if labelled is not None else labelled_reviews(spark, tables_dir)
    df = labelled.select("review_id", "split", "has_votes", "text")
    return df.withColumn("lemmas", TF.content_lemmas(letter_tokens("text"), lex))


def lemma_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _lemma_docs(spark, tables_dir)
    return V.fit_dictionary(docs.where(F.col("split") == "train"), "review_id", "lemmas")


def bag_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of dictionary lemmas per review (dictionary: 5 <= df <= 50% of train documents)."""
    docs = _lemma_docs(spark, tables_dir)
    dictionary = V.fit_dictionary(docs.where(F.col("split") == "train"), "review_id", "lemmas")
    return V.counts_long(docs, "review_id", "lemmas", dictionary)


def labeled_lines(spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """One line per labelled review: '__label__True' or '__label__False', a space, the normalised tokens."""
    labelled = labelled if labelled is not None else labelled_reviews(spark, tables_dir)
    df = labelled.where(F.col("has_votes").isNotNull())
    label = F.when(F.col("has_votes"), F.lit("__label__True")).otherwise(F.lit("__label__False"))
    line = F.concat(label, F.lit(" "), F.array_join(normalized_tokens("text"), " "))
    return df.select("review_id", "split", line.alias("line"))


def write_labeled_text(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the labelled lines as plain text, one folder per split."""
    sink_text(labeled_lines(spark, tables_dir), "line", out_dir, ["split"])


def naive_bayes_scores(docs: DataFrame, weights: DataFrame, vocabulary_size: int | DataFrame,
                       known: DataFrame | None = None) -> DataFrame:
    """Multinomial naive Bayes with smoothing 1, fitted in closed form on the train rows of ``docs``.

    ``weights`` is long-form (review_id, term, weight). Per class, the smoothed term shares
    form a table with one row per vocabulary term (bounded), which is broadcast to score.
    ``known`` has the weights of the train rows with their ``has_votes``, if the caller need not join them.
    """
    train = docs.where((F.col("split") == "train") & F.col("has_votes").isNotNull()).select("review_id", "has_votes")
    if isinstance(vocabulary_size, DataFrame):
        v_count = vocabulary_size.agg(F.count(F.lit(1)).alias("v"))
    else:
        v_count = docs.sparkSession.range(1).select(F.lit(vocabulary_size).alias("v"))
    tw = known if known is not None else weights.join(train, "review_id")
    per_term = tw.groupBy("term").agg(F.sum(F.when(F.col("has_votes"), F.col("weight")).otherwise(0.0)).alias("wt"),
                                      F.sum(F.when(~F.col("has_votes"), F.col("weight")).otherwise(0.0)).alias("wf"))
    totals = tw.agg(F.sum(F.when(F.col("has_votes"), F.col("weight")).otherwise(0.0)).alias("tt"),
                    F.sum(F.when(~F.col("has_votes"), F.col("weight")).otherwise(0.0)).alias("tf"))
    priors = train.agg(F.count_if("has_votes").alias("nt"), F.count_if(~F.col("has_votes")).alias("nf"))
    consts = totals.withColumn("_k", F.lit(1)).join(priors.withColumn("_k", F.lit(1)), "_k") \
        .join(v_count.withColumn("_k", F.lit(1)), "_k")
    consts = consts.select("_k", "tt", "tf", "v", (F.log(F.col("nt") / (F.col("nt") + F.col("nf")))
                                                  - F.log(F.col("nf") / (F.col("nt") + F.col("nf")))).alias("prior"))
    # All vocabulary terms; a term never seen in a class keeps the smoothed share 1 / (total + V).
    theta = per_term.withColumn("_k", F.lit(1)).join(F.broadcast(consts), "_k").select(
        "term", (F.log((F.col("wt") + 1) / (F.col("tt") + F.col("v")))
                 - F.log((F.col("wf") + 1) / (F.col("tf") + F.col("v")))).alias("_dl"))
    unseen = consts.select("_k", (F.log(1 / (F.col("tt") + F.col("v"))) - F.log(1 / (F.col("tf") + F.col("v"))))
                           .alias("_dl0"), "prior")
    scored = weights.join(F.broadcast(theta), "term", "left").withColumn("_k", F.lit(1)) \
        .join(F.broadcast(unseen), "_k").groupBy("review_id") \
        .agg(F.sum(F.col("weight") * F.coalesce(F.col("_dl"), F.col("_dl0"))).alias("_s"))
    base = docs.select("review_id").withColumn("_k", F.lit(1)).join(F.broadcast(unseen.select("_k", "prior")), "_k")
    out = base.join(scored, "review_id", "left").select(
        "review_id", (F.col("prior") + F.coalesce(F.col("_s"), F.lit(0.0))).alias("_d"))
    return out.select("review_id", F.round(1 / (1 + F.exp(-F.col("_d"))), 4).alias("nb_prob"))


def naive_bayes_on_vectors(data: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``nb_prob`` of each row of ``data``, which has ``review_id``, ``split``, ``label`` and TF-IDF vectors in ``features``.

    The weights of a review stay in its row until they are summed up, so no review is shuffled term by term.
    """
    vector = F.unwrap_udt("features")
    rows = data.select("review_id", "split", F.col("label").cast("boolean").alias("has_votes"),
                       F.arrays_zip(vector["indices"].alias("term"), vector["values"].alias("weight")).alias("_terms"))
    weights = rows.select("review_id", "split", "has_votes", F.inline("_terms").alias("term", "weight"))
    return naive_bayes_scores(rows, weights.select("review_id", "term", "weight"), vocabulary,
                              weights.where("split = 'train' and has_votes is not null").select("term", "weight", "has_votes"))


def tfidf_table(spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(``review_id``, ``split``, ``label`` and TF-IDF ``features`` of every kept review, vocabulary).

    The texts, the vocabulary and the vectors are each written once, as fits and scores read them many times.
    """
    def write(table: DataFrame, name: str) -> DataFrame:
        return materialize(table, scratch_path(spark, name))

    if labelled is None:
        labelled = write(labelled_reviews(spark, tables_dir).select(
            "review_id", "business_id", "split", "has_votes", "votes_td", "text"), "labelled-texts")
    docs, _ = _documents(spark, tables_dir, labelled)
    voc = write(V.fit_vocabulary(docs.where(F.col("split") == "train"), "review_id", "terms"), "vocabulary")
    label = F.col("has_votes").cast("double").alias("label")
    return write(tfidf_features(docs, voc).select("review_id", "split", label, "features"), "tfidf-vectors"), voc


def naive_bayes_score(spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Naive Bayes positive-class probability of every kept review, from train TF-IDF weights."""
    return naive_bayes_on_vectors(*tfidf_table(spark, tables_dir, labelled))


def tfidf_features(docs: DataFrame, voc: DataFrame, terms: str = "terms", out: str = "features") -> DataFrame:
    """A unit-length TF-IDF vector column from the term arrays, with the fitted vocabulary's statistics.

    The vocabulary is capped at fitting, so its term list and idf vector are small enough to
    ship with the transformers; the vectors are built inside each row.
    """
    terms_list = [r["term"] for r in voc.select("term", "idx").orderBy("idx").collect()]
    idf_values = V.idf_vector_values(voc)
    cv = CountVectorizerModel.from_vocabulary(terms_list, inputCol=terms, outputCol="_tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf_values), inputCol="_tf", outputCol="_raw")
    norm = Normalizer(p=2.0, inputCol="_raw", outputCol=out)
    return norm.transform(scale.transform(cv.transform(docs))).drop("_tf", "_raw")


def _fold(key: str, folds: int, seed: int):
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(folds)).cast("int")


def for_fitting(rows: DataFrame) -> DataFrame:
    """``rows`` in as many partitions as the cluster has cores, or fewer.

    In each iteration of a linear fit every partition sends a gradient as wide as the features. With
    partitions that grow in number with the table, these would soon outweigh the table itself.
    """
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, 1))


def calibrated_svm_scores(featurized: DataFrame, label: str = "label", folds: int = 3, seed: int = 42,
                          reg: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Mean of ``folds`` sigmoid-calibrated linear SVMs (Platt scaling), as ``svm_prob``.

    For each fold, an SVM is fitted on the other folds of the training rows and a logistic
    calibration of its margin on the held-out fold; every row is scored by all of them and
    the calibrated probabilities are averaged.
    """
    train = for_fitting(featurized.where(F.col(label).isNotNull() & (F.col("split") == "train"))) \
        .withColumn("_fold", _fold("review_id", folds, seed)).cache()
    scored = featurized
    prob_cols = []
    for k in range(folds):
        svm = LinearSVC(featuresCol="features", labelCol=label, regParam=reg, maxIter=max_iter,
                        rawPredictionCol=f"_raw{k}", predictionCol=f"_pred{k}").fit(train.where(F.col("_fold") != k))
        held = svm.transform(train.where(F.col("_fold") == k)).select(
            F.col(label), vector_to_array(f"_raw{k}")[1].alias("_m"))
        asm = VectorAssembler(inputCols=["_m"], outputCol="_mv")
        platt = LogisticRegression(featuresCol="_mv", labelCol=label, regParam=0.0).fit(asm.transform(held))
        a, b = float(platt.coefficients[0]), float(platt.intercept)
        scored = svm.transform(scored).withColumn(
            f"_p{k}", 1 / (1 + F.exp(-(F.lit(a) * vector_to_array(f"_raw{k}")[1] + F.lit(b))))) \
            .drop(f"_raw{k}", f"_pred{k}")
        prob_cols.append(F.col(f"_p{k}"))
    train.unpersist()
    mean = sum(prob_cols[1:], prob_cols[0]) / float(folds)
    return scored.withColumn("svm_prob", F.round(mean, 4)).drop(*[f"_p{k}" for k in range(folds)])


def svm_calibrated_score(spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Calibrated linear SVM on TF-IDF vectors: mean probability of three calibrated folds per review."""
    docs, _ = _documents(spark, tables_dir, labelled)
    voc = V.fit_vocabulary(docs.where(F.col("split") == "train"), "review_id", "terms")
    feats = tfidf_features(docs, voc).withColumn("label", F.col("has_votes").cast("double"))
    return calibrated_svm_scores(feats).select("review_id", "split", "svm_prob")


def ngram_features(labelled: DataFrame, features: int = 1 << 18, extra: Sequence[Column] = ()) -> DataFrame:
    """Unit-length counts of hashed word unigrams and bigrams, with each review's split, label and ``extra`` columns."""
    toks = labelled.select("review_id", "split", F.col("has_votes").cast("double").alias("label"), *extra,
                           F.coalesce(normalized_tokens("text"), F.array().cast("array<string>")).alias("_tok"))
    pairs = NGram(n=2, inputCol="_tok", outputCol="_pairs").transform(toks)
    data = pairs.withColumn("_grams", F.concat("_tok", "_pairs"))
    counts = HashingTF(inputCol="_grams", outputCol="_tf", numFeatures=features).transform(data)
    return Normalizer(p=2.0, inputCol="_tf", outputCol="features").transform(counts).drop("_tok", "_pairs", "_grams", "_tf")


def ngram_scores(featurized: DataFrame) -> DataFrame:
    """Add ``ft_prob`` of a linear classifier fitted on the train rows with a label."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=25)
    model = lr.fit(for_fitting(featurized.where("split = 'train' and label is not null")))
    return model.transform(featurized).withColumn("ft_prob", F.round(vector_to_array("probability")[1], 4))


def ngram_classifier_score(spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Linear classifier on hashed word unigrams and bigrams (length-scaled, in the spirit of a
    bag-of-n-grams text classifier), fitted on the training reviews whose votes are known;
    positive-class probability of every kept review."""
    labelled = labelled if labelled is not None else labelled_reviews(spark, tables_dir)
    return ngram_scores(ngram_features(labelled)).select("review_id", "split", "ft_prob")


#: Training reviews are dealt into so many folds; each is scored by models fitted on the others.
FOLDS = 5


def cross_fitted(data: DataFrame, label: str, score: Callable[[DataFrame], DataFrame], column: str) -> DataFrame:
    """``review_id`` and ``column``, the scores of models that have not seen the review's own label.

    ``data`` has ``fold``, null for reviews that take no part in training, and is best a written table, as
    every fit reads it. ``score`` fits a model on the train rows with a label and adds its scores to all
    rows. For each fold it gets the data without that fold's labels; reviews without a fold are scored by
    a model fitted on all labels. Where the labels left for a fit lack a class, scores are null.
    """
    counts = {row.fold: (row.yes, row.no) for row in data.where("fold is not null").groupBy("fold").agg(
        F.sum(F.col(label).cast("int")).alias("yes"), F.sum(1 - F.col(label).cast("int")).alias("no")).collect()}

    def scores(fold: int | None) -> DataFrame:
        left = [counts[other] for other in counts if other != fold]
        wanted = F.col("fold").eqNullSafe(F.lit(fold).cast("int"))
        if not all(any(number[side] for number in left) for side in (0, 1)):
            return data.where(wanted).select("review_id", F.lit(None).cast("double").alias(column))
        unseen = data.withColumn(label, F.when(~wanted, F.col(label))) if fold is not None else data
        return score(unseen).where(wanted).select("review_id", column)

    # The fits do not depend on one another; small ones would leave most of the cluster idle.
    return reduce(DataFrame.unionByName, concurrently(data.sparkSession, scores, [None, *range(FOLDS)], FOLDS + 1))


def out_of_fold_scores(spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """``fold``, ``nb_prob``, ``svm_prob`` and ``ft_prob`` of every kept review, for training further models on them.

    A model knows the labels that it was fitted on, so its scores of those reviews look better than any it
    will give later. Training reviews therefore get theirs from models fitted on the other folds. The
    vocabulary and its weights use no labels and are shared.
    """
    codes = F.aggregate(F.split("review_id", ""), F.lit(0), lambda total, sign: total + F.ascii(sign))
    fold = F.when((F.col("split") == "train") & F.col("has_votes").isNotNull(), codes % FOLDS).alias("fold")

    def write(table: DataFrame, name: str) -> DataFrame:
        return materialize(table, scratch_path(spark, name))

    # Everything below is made row by row from this table, so that neither texts nor vectors are shuffled again.
    if labelled is None:
        labelled = write(labelled_reviews(spark, tables_dir).select(
            "review_id", "business_id", "split", "has_votes", "votes_td", "text"), "labelled-texts")
    labelled = labelled.where("review_id is not null")
    folds = write(labelled.select("review_id", "split", "has_votes", fold), "label-folds")
    docs, _ = _documents(spark, tables_dir, labelled)
    voc = write(V.fit_vocabulary(docs.where(F.col("split") == "train"), "review_id", "terms"), "vocabulary")
    label = F.col("has_votes").cast("double").alias("label")
    tfidf = write(tfidf_features(docs, voc).select("review_id", "split", label, "features", fold), "tfidf-vectors")
    ngrams = write(ngram_features(labelled, extra=[fold]), "ngram-vectors")

    def naive_bayes(data: DataFrame) -> DataFrame:
        return naive_bayes_on_vectors(data, voc).join(data.select("review_id", "fold"), "review_id")

    scores = [cross_fitted(tfidf, "label", naive_bayes, "nb_prob"), cross_fitted(tfidf, "label", calibrated_svm_scores, "svm_prob"),
              cross_fitted(ngrams, "label", ngram_scores, "ft_prob")]
    return reduce(lambda table, score: table.join(score, "review_id"), scores, folds.select("review_id", "split", "fold"))


def out_of_fold_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-model scores in which no training review is scored by a model that knows its label."""
    return out_of_fold_scores(spark, tables_dir).withColumnRenamed("svm_prob", "svm_pred")


def lda_model(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42, max_iter: int = 5,
              labelled: DataFrame | None = None):
    """(fitted LDA model, dictionary, all documents as count vectors)."""
    # Every iteration reads the lemmas again; they are written once, without the texts.
    docs = materialize(_lemma_docs(spark, tables_dir, labelled).select("review_id", "split", "lemmas"), scratch_path(spark, "lemmas"))
    dictionary = V.fit_dictionary(docs.where(F.col("split") == "train"), "review_id", "lemmas")
    terms = [r["term"] for r in dictionary.select("term", "idx").orderBy("idx").collect()]
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="lemmas", outputCol="features")
    vecs = cv.transform(docs)
    # Every iteration reads all training texts, so there are max_iter full passes.
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", subsamplingRate=1.0, featuresCol="features")
    model = lda.fit(vecs.where(F.col("split") == "train"))
    return model, dictionary, vecs


def lda_topic_features(spark: SparkSession, tables_dir: str, k: int = 5, labelled: DataFrame | None = None
                       ) -> DataFrame:
    """Topic shares lda_t1..lda_t5 of every kept review (a review with no dictionary lemma gets 1/k each)."""
    model, _, vecs = lda_model(spark, tables_dir, k, labelled=labelled)
    dist = vector_to_array(F.col("topicDistribution"))
    empty = F.aggregate(dist, F.lit(0.0), lambda a, x: a + x) <= 0
    out = model.transform(vecs).select("review_id", *[
        F.round(F.when(empty, F.lit(1.0 / k)).otherwise(dist[i]), 4).alias(f"lda_t{i + 1}") for i in range(k)])
    return out


def lda_top_terms(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` heaviest lemmas of each topic with their weights."""
    model, dictionary, _ = lda_model(spark, tables_dir)
    topics = model.describeTopics(n).select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights"))
                                            .alias("place", "t"))
    return topics.join(F.broadcast(dictionary.select(F.col("idx").alias("_i"), "term")),
                       F.col("t.termIndices") == F.col("_i")).select(
        (F.col("topic") + 1).cast("int").alias("topic"), (F.col("place") + 1).cast("int").alias("place"),
        "term", F.col("t.termWeights").alias("weight"))
