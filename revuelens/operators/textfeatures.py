"""Language features of reviews: lexicon scores, tags, lemmas and counts of labelled tokens and spans.

Features that look words up join the exploded tokens with the lexicon and count them again per
review; such rows keep the partitioning of the reviews they come from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revuelens.functions import text as T
from revuelens.functions.text_counts import blocks, decoded, letter_runs
from revuelens.operators.lexicon import lookup

TAGS = ["ADJ", "ADP", "ADV", "AUX", "CONJ", "DET", "INTJ", "NOUN", "NUM", "PART", "PRON", "PROPN", "PUNCT",
        "SCONJ", "SYM", "VERB", "X"]
# The 45 dependency relations of the linguistic profile.
RELATIONS = ["ROOT", "acl", "acomp", "advcl", "advmod", "agent", "amod", "appos", "attr", "aux", "auxpass", "case",
             "cc", "ccomp", "compound", "conj", "csubj", "csubjpass", "dative", "dep", "det", "dobj", "expl", "intj",
             "mark", "meta", "neg", "nmod", "npadvmod", "nsubj", "nsubjpass", "nummod", "oprd", "parataxis", "pcomp",
             "pobj", "poss", "preconj", "predet", "prep", "prt", "punct", "quantmod", "relcl", "xcomp"]
# The 18 entity types of the linguistic profile.
ENTITY_TYPES = ["CARDINAL", "DATE", "EVENT", "FAC", "GPE", "LANGUAGE", "LAW", "LOC", "MONEY", "NORP", "ORDINAL", "ORG",
                "PERCENT", "PERSON", "PRODUCT", "QUANTITY", "TIME", "WORK_OF_ART"]
CONTENT_TAGS = ["NOUN", "VERB", "ADJ", "ADV"]


# ---------------------------------------------------------------- sentiment


def sentiment_columns(text: str, sentiment_lexicon: DataFrame) -> dict[str, Column]:
    """polarity, subjectivity and n_matched of the column ``text``, from the words in a lexicon.

    A sentiment token is a lexicon word that is not a negation and has polarity or
    subjectivity. A preceding intensifier (intensity other than 1) scales it; a negation just
    before it, or just before that intensifier, flips and halves its polarity; polarity is then
    clipped to [-1, 1] and subjectivity to [0, 1]. The lexicon, a table of bounded size, goes to
    every task, and texts are scored where they are, without a row for each of their words.
    """
    # Only words of letters alone can be found in a text.
    rows = [row for row in sentiment_lexicon.select("word", "polarity", "subjectivity", "intensity", "is_negation").collect()
            if row.word.isalpha()]
    hashes, _ = letter_runs([row.word for row in rows])
    order = np.argsort(hashes)
    # The last entry stands for all other words, which change nothing.
    known = np.append(hashes[order], np.uint64(0))
    polarity, subjectivity, intensity, negation = np.array(
        [tuple(rows[i])[1:] for i in order] + [(0.0, 0.0, 1.0, False)], float).T
    scored = (negation == 0) & ((polarity != 0) | (subjectivity != 0))
    other = len(rows)

    def preceding(entries: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        before = np.append(other, entries[:-1])
        before[firsts] = other
        return before

    def score_block(texts: list[str]) -> np.ndarray:
        words, counts = letter_runs([text.lower() for text in texts])
        entries = np.searchsorted(known[:-1], words)
        entries[known[entries] != words] = other
        firsts = (np.cumsum(counts) - counts)[counts > 0]
        before = preceding(entries, firsts) if len(words) else entries
        earlier = preceding(before, firsts) if len(words) else entries
        hits = np.flatnonzero(scored[entries])
        word, before, earlier = entries[hits], before[hits], earlier[hits]
        boosted = intensity[before] != 1
        negated = (negation[before] > 0) | (boosted & (negation[earlier] > 0))
        p = polarity[word] * intensity[before]
        p = np.clip(np.where(negated, p * -0.5, p), -1, 1)
        s = np.clip(subjectivity[word] * intensity[before], 0, 1)
        of = np.repeat(np.arange(len(texts)), counts)[hits]
        n = np.bincount(of, minlength=len(texts))
        return np.stack([*(np.bincount(of, values, len(texts)) / np.maximum(n, 1) for values in (p, s)), n], axis=1)

    def score(texts: pd.Series) -> pd.DataFrame:
        rows = [score_block(block) for block in blocks(decoded(texts))]
        return pd.DataFrame(np.concatenate(rows) if rows else np.empty((0, 3)), columns=["polarity", "subjectivity", "n_matched"])

    scores = F.pandas_udf(score, "polarity double, subjectivity double, n_matched int")(F.col(text).cast("binary"))
    return {name: scores[name] for name in ("polarity", "subjectivity", "n_matched")}


# ---------------------------------------------------------------- stop words and tags


def fallback_tag(t: Column) -> Column:
    """Tag of a token missing from the lexicon: NUM, PUNCT, SYM or X."""
    return (F.when(t.rlike(r"^\p{Nd}+$"), F.lit("NUM"))
            .when(t.rlike(r"^\p{P}$"), F.lit("PUNCT"))
            .when(t.rlike(r"^\p{S}$"), F.lit("SYM"))
            .otherwise(F.lit("X")))


def tag_counts_by_join(df: DataFrame, key: str, tokens: str, word_lexicon: DataFrame) -> DataFrame:
    """Per row of ``df`` (one per ``key``): token_cnt, stopword_cnt and stopword_pct, and the count
    and share of each of the 17 tags.

    Tokens are exploded and looked up with a broadcast hash join on the lexicon (a table of
    bounded size), so each lookup is a hash probe rather than a scan of the lexicon; the explode
    keeps ``df``'s partitioning, so grouping by ``key`` adds no shuffle when ``df`` is
    partitioned by it.
    """
    lex = F.broadcast(word_lexicon.select(F.col("word").alias("_w"), F.col("pos").alias("_pos"),
                                          F.col("is_stop").alias("_stop")))
    toks = df.select(key, F.explode_outer(tokens).alias("_t"))
    j = toks.join(lex, F.lower(F.col("_t")) == F.col("_w"), "left")
    tag = F.when(F.col("_t").isNull(), F.lit(None)).otherwise(F.coalesce(F.col("_pos"), fallback_tag(F.col("_t"))))
    j = j.select(key, "_t", tag.alias("_tag"), F.coalesce(F.col("_stop"), F.lit(False)).alias("_stop"))
    agg = j.groupBy(key).agg(F.count("_t").alias("_n"), F.count_if(F.col("_t").isNotNull() & F.col("_stop"))
                             .alias("_s"), *[F.count_if(F.col("_tag") == t).alias(f"_c_{t}") for t in TAGS])
    cols = [F.col("_n").cast("int").alias("token_cnt"), F.col("_s").cast("int").alias("stopword_cnt"),
            T.share(F.col("_s"), F.col("_n")).alias("stopword_pct")]
    for t in TAGS:
        cols += [F.col(f"_c_{t}").cast("int").alias(f"pos_{t.lower()}_cnt"),
                 T.share(F.col(f"_c_{t}"), F.col("_n")).alias(f"pos_{t.lower()}_pct")]
    return agg.select(key, *cols)


# ---------------------------------------------------------------- lemmas and normalised tokens


def content_lemmas(letters: Column, word_lexicon: DataFrame) -> Column:
    """Lemmas of content words (nouns, verbs, adjectives, adverbs) that are not stop words, in order."""
    content = word_lexicon.where(~F.col("is_stop") & F.col("pos").isin(CONTENT_TAGS))
    return F.filter(F.transform(letters, lookup(content, "word", "lemma")), lambda x: x.isNotNull())


# ---------------------------------------------------------------- entities


# ---------------------------------------------------------------- counts of given labels


def label_counts(labels: DataFrame, key: str, label: str, names: list[str], prefix: str) -> DataFrame:
    """Per ``key``, the rows with each label as ``<prefix>_<name>_cnt`` and all its rows as ``<prefix>_cnt``.

    Counts are combined inside each task before the shuffle, to one row per key.
    """
    return labels.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias(f"{prefix}_cnt"), *[
        F.count_if(F.col(label) == name).cast("int").alias(f"{prefix}_{name.lower()}_cnt") for name in names])


# ---------------------------------------------------------------- annotation


def suffix_tag(t: Column) -> Column:
    """Tag guessed from the form of a word missing from the lexicon."""
    low = F.lower(t)
    return (F.when(t.rlike(r"^\p{Nd}+$"), F.lit("NUM"))
            .when(t.rlike(r"^\p{P}$"), F.lit("PUNCT"))
            .when(t.rlike(r"^\p{S}$"), F.lit("SYM"))
            .when(t.rlike(r"^\p{Lu}\p{Ll}+$"), F.lit("PROPN"))
            .when(low.rlike(r"ly$"), F.lit("ADV"))
            .when(low.rlike(r"(ing|ed)$"), F.lit("VERB"))
            .when(low.rlike(r"(tion|ness|ment|ity|er|s)$"), F.lit("NOUN"))
            .when(low.rlike(r"(ous|ful|able|ible|ive|al|ic|less)$"), F.lit("ADJ"))
            .when(t.rlike(r"^\p{L}+$"), F.lit("NOUN"))
            .otherwise(F.lit("X")))


def annotated_tokens(tokens: DataFrame, word_lexicon: DataFrame) -> DataFrame:
    """Add lemma, tag, stop flag and entity type to rows with a ``token``, from the lexicon or its form."""
    entries = word_lexicon.select("word", "lemma", "pos", "is_stop", "entity")
    token = F.col("token")
    return tokens.join(entries, F.lower(token) == F.col("word"), "left").select(
        *tokens.columns, F.coalesce("lemma", F.lower(token)).alias("lemma"),
        F.coalesce("pos", suffix_tag(token)).alias("pos"), F.coalesce("is_stop", F.lit(False)).alias("is_stop"), "entity")
