"""Text quality from weak labels.

Simple rules vote good, bad or not at all on each text. Expectation maximisation finds from their
agreement alone how often each rule is right; the resulting probabilities are the labels on which
a linear scorer over hashed word shapes is trained.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revuelens.llm.storage import read_table, save

#: The scorer is trained on at most so many texts, drawn by a hash of their ids.
TRAINING_DOCS = 20_000
FEATURES = 1 << 14
KEEP_FROM = 0.5


def _between(value: Column, good: float, bad: float) -> Column:
    """1 (good) up to ``good``, 0 (bad) from ``bad``, -1 (no vote) in between or where undefined."""
    return F.when(value <= good, 1).when(value >= bad, 0).otherwise(-1)


def votes(text: Column) -> dict[str, Column]:
    """The vote of each rule: 1 good, 0 bad, -1 none."""
    chars = F.nullif(F.length(text), F.lit(0))
    words = F.nullif(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))

    def share(pattern: str, of: Column) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / of

    return {
        "symbols": _between(share(r"[#$%&*+<=>@\[\]^_`{|}~\\]", chars), 0.01, 0.05),
        "capitals": _between(share(r"\p{Lu}{2,}", words), 0.05, 0.3),
        "lone_signs": _between(share(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)", words), 0.02, 0.15),
        "doubled_signs": _between(share(r"[^\p{L}\p{N}\s.]{2,}", words), 0.02, 0.15),
        "sentences": _between(-share(r"[.!?](?=\s|$)", words), -0.03, -0.004),
        "length": F.when(words < 5, 0).otherwise(-1),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability of a good text for each pattern of votes.

    ``patterns`` has a row for each pattern and a column for each rule. Rules count as independent
    given the quality; what is estimated is the share of good texts and, for good and for bad
    ones, how often each rule votes each way. It starts from the majority of votes.
    """
    good = np.where(patterns == 1, 1, 0).sum(1) + 0.5
    bad = np.where(patterns == 0, 1, 0).sum(1) * 2 + 0.5
    posterior = good / (good + bad)
    for _ in range(rounds):
        before = posterior
        mass = np.stack([posterior * counts, (1 - posterior) * counts])
        log_odds = np.log((mass[0].sum() + 1) / (mass[1].sum() + 1))
        for rule in patterns.T:
            for vote in (0, 1):
                rate = [(side[rule == vote].sum() + 1) / (side[rule >= 0].sum() + 2) for side in mass]
                log_odds = log_odds + np.where(rule == vote, np.log(rate[0] / rate[1]), 0.0)
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.abs(posterior - before).max() < 1e-6:
            break
    return posterior


def _shapes(text: Column) -> Column:
    """Words with runs of small letters as a, of capitals as A and of digits as 0."""
    for pattern, shape in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        text = F.regexp_replace(text, pattern, shape)
    return F.filter(F.split(text, r"\s+"), lambda word: word != "")


def score_quality(docs: DataFrame, limit: int = TRAINING_DOCS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``weak_label`` (the probability from the votes), ``score`` (of
    the trained scorer, 0 to 1) and ``keep``.

    Null texts count as empty. Where all votes agree on one side, the scorer is their share.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rules = votes(text)
    table = docs.groupBy(F.array(*rules.values()).alias("votes")).count().collect()  # 3 ** rules rows at most
    if not table:
        return docs.select("doc_id", F.lit(0.0).alias("weak_label"), F.lit(0.0).alias("score"), F.lit(False).alias("keep"))
    posterior = estimate(np.array([row["votes"] for row in table]), np.array([row["count"] for row in table], float))
    known = spark.createDataFrame([(row["votes"], float(p)) for row, p in zip(table, posterior, strict=True)],
                                  "pattern array<int>, weak_label double")
    total = sum(row["count"] for row in table)
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30)) < int(min(1, limit / total) * (1 << 30))
    hashing = HashingTF(numFeatures=FEATURES, inputCol="shapes", outputCol="counts")
    scale = Normalizer(p=2.0, inputCol="counts", outputCol="features")

    def featured(rows: DataFrame) -> DataFrame:
        rows = rows.select("doc_id", F.array(*rules.values()).alias("votes"), _shapes(text).alias("shapes"))
        return scale.transform(hashing.transform(rows)).join(F.broadcast(known), F.col("votes") == F.col("pattern")).select(
            "doc_id", "weak_label", "features")

    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("weak_label").alias("weight")),
                              F.struct(F.lit(0.0).alias("label"), (1 - F.col("weak_label")).alias("weight")))).alias("side")
    training = save(featured(docs.where(draw)).select("features", sides).select("features", "side.*"), "quality-training")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(training)
    scored = model.transform(featured(docs))
    return scored.select("doc_id", "weak_label", vector_to_array("probability")[1].alias("score")).withColumn(
        "keep", F.col("score") >= KEEP_FROM)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, and whether to keep it."""
    return score_quality(read_table(spark, tables_dir, "documents"))
