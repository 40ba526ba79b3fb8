"""Quality rules for texts, and for the lines that many documents of one host share.

Menus, notices and other boilerplate repeat from page to page. Lines are compared by a hash of their
normalised text; one that stands in many different documents of a host is removed there, and a
document that loses most of its words is rejected.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revuelens.llm.storage import read_table, save

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: A line is boilerplate in more different documents of its host than this number and this share.
MOST_DOCUMENTS, MOST_SHARE = 10, 0.01
#: A document must keep so much of its words, in per cent.
LEAST_LEFT = 50
MIN_WORDS, MOST_REPEATED = 50, 50


def text_counts(texts: pd.Series) -> pd.DataFrame:
    """Words, their characters, symbols, repeated lines, and words in runs of three that occur again."""
    rows = []
    for text in texts:
        text = text or ""
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        runs = list(zip(words, words[1:], words[2:]))
        times, repeated, end = Counter(runs), 0, 0
        for place, run in enumerate(runs):
            if times[run] > 1:
                repeated += place + 3 - max(place, end)
                end = place + 3
        rows.append((len(words), sum(map(len, words)), len(re.findall(SYMBOL, text)), len(lines) - len(set(lines)), repeated))
    return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def line_key(line: Column) -> Column:
    """Hash of a line in lower case, with any digits as 0 and runs of white space as one blank."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), r"[\x20\x09-\x0D]+", " ")))


def frequent_lines(docs: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS, most_share: float = MOST_SHARE) -> DataFrame:
    """``host``, ``line`` (its hash) and ``n_docs`` for lines in more different documents of a host than both limits.

    Copies of one text count as one document, so that a text is not its own boilerplate. Null is a
    host of its own. Counting sets in before the shuffle and goes by host, line and text first: no
    task gets all rows of a frequent line or a large host.
    """
    docs = docs.select(F.col(host).alias("host"), "text", F.xxhash64("text").alias("text_key")).where("text is not null")
    sizes = docs.groupBy("host").agg(F.count_distinct("text_key").alias("host_docs"))
    lines = docs.select("host", "text_key", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"))
    counts = lines.groupBy("host", "line").agg(F.count_distinct("text_key").alias("n_docs")).where(F.col("n_docs") > most_documents)
    counts = counts.where(F.col("line") != line_key(F.lit("")))
    sizes = sizes.select(F.col("host").alias("of"), "host_docs")
    return counts.join(sizes, F.col("host").eqNullSafe(F.col("of"))).where(F.col("n_docs") > most_share * F.col("host_docs")).select(
        "host", "line", "n_docs")


def without_frequent_lines(docs: DataFrame, host: str = "source", most_documents: int = MOST_DOCUMENTS,
                           most_share: float = MOST_SHARE) -> DataFrame:
    """``docs`` with ``clean_text``, the text without its host's frequent lines, and ``words_removed``, the number of words in these.

    All other columns stay as they are; existing ones with these names are replaced. Null texts stay
    null, and repeated rows are cleaned alike.
    """
    # A host has no more frequent lines than the lines of an average document divided by the share.
    # One row per host keeps them together, so that each text is looked at where it lies.
    found = save(frequent_lines(docs, host, most_documents, most_share), "frequent-lines")
    lists = found.groupBy(F.col("host").alias("__host")).agg(F.collect_set("line").alias("__lines"))
    kept_columns = [name for name in docs.columns if name not in ("clean_text", "words_removed")]
    lines = F.split("text", "\n")
    frequent = F.filter(lines, lambda line: F.array_contains("__lines", line_key(line)))
    other = F.filter(lines, lambda line: ~F.array_contains("__lines", line_key(line)))
    removed = F.regexp_count(F.array_join(frequent, "\n"), F.lit(WORD)).cast("long")
    return docs.join(lists, F.col(host).eqNullSafe(F.col("__host")), "left").select(
        *kept_columns, F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(other, "\n")).alias("clean_text"),
        F.coalesce(removed, F.lit(0).cast("long")).alias("words_removed"))


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the quality rules for each document, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    counted = without_frequent_lines(docs).withColumn("counts", F.pandas_udf(text_counts, COUNTS)("text")).select(
        "doc_id", "counts.*", "words_removed")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    depleted = 100 * (F.col("n_words") - F.col("words_removed")) < LEAST_LEFT * F.col("n_words")
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "words_removed")
