"""Toxicity by compression distance.

There are two zstandard dictionaries, one of words typical of toxic texts and one of ordinary
words. A word that the toxic dictionary shortens more than the ordinary one speaks like toxic text.
The distances of all words of a document add up, as far as they exceed what ordinary texts reach, so
that several toxic words count more than one. The sums are calibrated to probabilities on labelled
documents that the dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revuelens.llm.storage import read_table

#: The model is fitted on at most so many labelled documents, drawn by a hash of their ids.
TRAINING_DOCS = 9000
TOXIC_FROM = 0.7
#: A word is typical of toxic texts if it is in at least MIN_TEXTS of them and, as a share of the
#: texts, TYPICAL_RATIO times as often as in ordinary ones.
MIN_TEXTS, TYPICAL_RATIO = 4, 8
TOXIC_DICTIONARY_BYTES, ORDINARY_DICTIONARY_BYTES = 2048, 32768
#: A word's distance counts as far as it exceeds this quantile of the untypical words of ordinary texts.
USUAL_QUANTILE = 0.995
#: Distances of words already seen are kept up to this number by each task.
CACHED_WORDS = 200_000


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def window(word: bytes) -> bytes:
    """The word and zeros behind it: zstandard neither matches nor indexes the last bytes it gets."""
    return b" %b %b" % (word, bytes(24))


def dictionary(size: int, texts_with: Counter[bytes]) -> bytes:
    """The words that most texts hold, each once, the most frequent last; blanks fill the unindexed end."""
    ordered = sorted(texts_with, key=lambda word: (texts_with[word], word))
    return b" %b %b" % (b" ".join(ordered)[-size:], b" " * 12)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False, write_dict_id=False,
                                    dict_data=zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
                                    if dictionary else None)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    #: The distance that words of ordinary texts hardly exceed.
    usual: float = 0.0
    #: Rising distances and the probability of a toxic label at each.
    distances: tuple[float, ...] = (0.0,)
    probabilities: tuple[float, ...] = (0.0,)

    def distance(self) -> "Distance":
        return Distance(_compressor(self.toxic), _compressor(self.ordinary), self.usual)

    def probability(self, distances: np.ndarray) -> np.ndarray:
        return np.interp(distances, self.distances, self.probabilities)


class Distance:
    """How far a text's words speak like toxic ones, together.

    A word's distance is the share of its compressed length that the toxic dictionary saves. What
    exceeds the usual distance is summed over the distinct words and divided by the square root of
    their number, as chance alone adds up in long texts.
    """

    def __init__(self, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor, usual: float = 0.0):
        self.toxic, self.ordinary, self.usual, self.seen = toxic, ordinary, usual, {}

    def of_word(self, word: bytes) -> float:
        known = self.seen.get(word)
        if known is None:
            if len(self.seen) >= CACHED_WORDS:
                self.seen.clear()
            ordinary = len(self.ordinary.compress(window(word)))
            known = self.seen[word] = (ordinary - len(self.toxic.compress(window(word)))) / ordinary
        return known

    def __call__(self, text: str | None) -> float:
        distinct = set(words(text))
        # fsum does not depend on the order of the set, which differs between processes.
        return math.fsum(max(0.0, self.of_word(word) - self.usual) for word in distinct) / math.sqrt(max(1, len(distinct)))


def calibrate(distances: np.ndarray, toxic: np.ndarray) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Rising steps from distance to the share of toxic texts (isotonic regression)."""
    blocks: list[list[float]] = []  # sum of distances, toxic texts, texts
    for distance in np.unique(distances):
        here = distances == distance
        blocks.append([distance * here.sum(), toxic[here].sum(), here.sum()])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return tuple(float(d / n) for d, _, n in blocks), tuple(float((t + 0.1) / (n + 1)) for _, t, n in blocks)


def fit(texts: list[str | None], toxic: list[int], seed: int = 5) -> ToxicityModel:
    """Fit on labelled texts: two thirds fill the dictionaries, the others calibrate.

    Without toxic or without ordinary texts, every text gets the share of toxic ones.
    """
    toxic = np.array(toxic, int)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(b"", b"", probabilities=(float(toxic.mean()) if len(toxic) else 0.0,))
    rng = np.random.default_rng(seed)
    calibrates = rng.random(len(toxic)) < 1 / 3
    counts = Counter(), Counter()
    for text, label in zip(texts, toxic * ~calibrates + 2 * calibrates, strict=True):
        if label < 2:
            counts[label].update(set(words(text)))
    n_ordinary, n_toxic = (max(1, int((toxic[~calibrates] == label).sum())) for label in (0, 1))
    typical = Counter({word: n for word, n in counts[1].items()
                       if n >= MIN_TEXTS and n / n_toxic > TYPICAL_RATIO * (counts[0][word] + 1) / n_ordinary})
    ordinary = Counter({word: n for word, n in counts[0].items() if word not in typical})
    if not typical or not ordinary:
        return ToxicityModel(b"", b"", probabilities=(float(toxic.mean()),))
    model = ToxicityModel(dictionary(TOXIC_DICTIONARY_BYTES, typical), dictionary(ORDINARY_DICTIONARY_BYTES, ordinary))
    held = [(text, label) for text, label, held in zip(texts, toxic, calibrates, strict=True) if held]
    if not held:
        return model
    distance = model.distance()
    common = [distance.of_word(word) for text, label in held if not label for word in set(words(text)) - typical.keys()]
    model = replace(model, usual=max(0.0, float(np.quantile(common, USUAL_QUANTILE))) if common else 0.0)
    distance = model.distance()
    held = [(distance(text), label) for text, label in held]
    distances, labels = map(np.array, zip(*held, strict=True))
    distances, probabilities = calibrate(distances, labels)
    return replace(model, distances=distances, probabilities=probabilities)


def is_held_out(doc_id: Column) -> Column:
    """Every third document, by the checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on ``limit`` documents at most that have a ``toxic`` label and are not held out."""
    labelled = labels.where("toxic is not null").where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    drawn = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").limit(limit).toPandas()
    return fit(list(rows["text"]), list(rows["toxic"]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is labelled toxic; null and empty texts have distance 0."""
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        distance = model.distance()
        for texts in batches:
            yield pd.Series(model.probability(np.array([distance(text) for text in texts], float)))

    return F.pandas_udf(scores, "double")(text)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the toxic threshold, with their columns as they were."""
    model = fit_on_labels(docs, labels)
    return docs.withColumn("__score", toxicity(docs["text"], model)).where(F.col("__score") < TOXIC_FROM).drop("__score")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of each document."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
