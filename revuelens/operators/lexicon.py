"""Small language tables (stop words, tags, lemmas, sentiment) used inside text expressions.

The lexicons are fixed-size tables. Text operators look words up inside each row, without
exploding the text into one row per token and joining, so a lexicon is turned into a literal
map column once. That is only done after checking its size: a lexicon above
``MAX_LEXICON_ENTRIES`` is refused rather than shipped with every task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEXICON_ENTRIES = 200_000


class LexiconTooLarge(ValueError):
    """Raised when a lexicon is too large to be used as an in-row lookup map."""


def _collect_bounded(df: DataFrame, limit: int = MAX_LEXICON_ENTRIES) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LexiconTooLarge(f"lexicon has more than {limit} entries")
    return rows


def stop_words(word_lexicon: DataFrame) -> DataFrame:
    """The stop words of a word lexicon, one ``word`` column."""
    return word_lexicon.where(F.col("is_stop")).select("word").distinct()


def lookup(df: DataFrame, key: str, value: str) -> Callable[[Column], Column]:
    """A function from a column of words to the ``value`` of each, null for words that ``df`` lacks.

    Spark searches a map from its start. The words are therefore dealt by their hash into many small
    maps, so that the time of a lookup does not depend on the size of the lexicon.
    """
    rows = _collect_bounded(df.select(key, value, F.xxhash64(key).alias("_hash")))
    buckets: list[list] = [[] for _ in range(len(rows) // 8 + 1)]
    for row in rows:
        buckets[row["_hash"] % len(buckets)].append(row)

    def strings(values: list) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast("array<string>")

    maps = F.array(*[F.map_from_arrays(strings([r[key] for r in rows]), strings([r[value] for r in rows])) for rows in buckets])
    return lambda word: F.try_element_at(F.get(maps, F.pmod(F.xxhash64(word), F.lit(len(buckets))).cast("int")), word)


def word_set(df: DataFrame, column: str) -> Column:
    """A literal array of the distinct values of ``column``, for membership tests."""
    rows = _collect_bounded(df.select(column).distinct())
    return F.array(*[F.lit(r[column]) for r in rows]).cast("array<string>")
