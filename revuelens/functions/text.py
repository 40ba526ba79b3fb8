"""Tokenisation patterns and per-review text counts as column expressions.

White space means the Unicode White_Space characters. Reference SQL lists them (``WHITESPACE``), as
``\\s`` differs between engines; Spark's patterns start with ``(?U)``, under which ``\\s`` is this very set
and is tested several times faster than a list of ranges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revuelens.functions.dates import ts
from revuelens.functions.text_counts import text_counts

# The Unicode White_Space characters (no-break spaces and line separators included).
WHITESPACE = (r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
              r"\x{202F}\x{205F}\x{3000}")
# A word: a maximal run of non-white-space characters.
WORD = r"(?U)\S++"
# Maximal runs of letters.
LETTERS = r"\p{L}+"
# Maximal runs of letters with any combining marks.
LETTERS_MARKS = r"(?:\p{L}\p{M}*)+"
# A linguistic token: a run of letters, marks and decimal digits, or any other single
# character that is not white space.
LING_TOKEN = f"[\\p{{L}}\\p{{M}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{M}}\\p{{Nd}}{WHITESPACE}]"
# A vectoriser token: a run of two or more letters, digits or underscores.
TERM_TOKEN = r"[\p{L}\p{N}_]+"


def words(text) -> Column:
    """Array of white-space separated words; empty for null text."""
    return F.coalesce(F.regexp_extract_all(ts(text), F.lit(WORD), 0), F.array().cast("array<string>"))


def word_count(text) -> Column:
    return F.coalesce(F.regexp_count(ts(text), F.lit(WORD)), F.lit(0)).cast("int")


def char_count(text) -> Column:
    """Length in Unicode code points, 0 for null text."""
    return F.coalesce(F.length(ts(text)), F.lit(0)).cast("int")


def text_length_columns(text="text") -> dict[str, Column]:
    """word_cnt, character_cnt and avg_word_len (punctuation included in word length)."""
    counts = text_counts(ts(text))
    return {
        "word_cnt": counts["word_cnt"],
        "character_cnt": char_count(text),
        "avg_word_len": F.coalesce(F.try_divide(counts["word_chars"], counts["word_cnt"]), F.lit(0.0)),
    }


def token_class_columns(text="text") -> dict[str, Column]:
    """num_cnt (all-digit words), uppercase_cnt (cased, no lower case), hashtag_cnt (# or @ first)."""
    counts = text_counts(ts(text))
    return {name: counts[name] for name in ("num_cnt", "uppercase_cnt", "hashtag_cnt")}


def readability_columns(text="text") -> dict[str, Column]:
    """Sentence, lexicon-word and syllable counts and the Flesch-Kincaid grade.

    Sentences are the pieces between runs of '.', '!' or '?' holding more than two
    lexicon words (at least one sentence when there is any word). Syllables are runs of
    vowels, accented forms included, with at least one per word that has a letter.
    """
    counts = text_counts(ts(text))
    sentences, lex, syllables = (counts[name] for name in ("sentence_cnt", "lexicon_cnt", "syllable_cnt"))
    grade = F.coalesce(F.try_divide(F.lit(0.39) * lex, sentences) + F.try_divide(F.lit(11.8) * syllables, lex) - F.lit(15.59),
                       F.lit(0.0))
    return {"sentence_cnt": sentences, "lexicon_cnt": lex, "syllable_cnt": syllables, "grade_level": grade}


def letter_tokens(text) -> Column:
    """Maximal runs of letters of the lower-cased text, in order; empty for null text."""
    found = F.regexp_extract_all(F.lower(ts(text)), F.lit(LETTERS), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def normalized_tokens(text, min_len: int = 2, max_len: int = 15) -> Column:
    """Lower-case runs of letters with combining marks, of ``min_len`` to ``max_len`` code points."""
    found = F.regexp_extract_all(ts(text), F.lit(LETTERS_MARKS), 0)
    kept = F.filter(F.transform(found, lambda w: F.lower(w)),
                    lambda w: (F.length(w) >= min_len) & (F.length(w) <= max_len))
    return F.coalesce(kept, F.array().cast("array<string>"))


def linguistic_tokens(text) -> Column:
    """Runs of letters, marks and digits, or single other non-space characters; empty for null."""
    return F.coalesce(F.regexp_extract_all(ts(text), F.lit(LING_TOKEN), 0), F.array().cast("array<string>"))


def term_tokens(text) -> Column:
    """Lower-cased runs of two or more letters, digits or underscores."""
    found = F.regexp_extract_all(F.lower(ts(text)), F.lit(TERM_TOKEN), 0)
    return F.coalesce(F.filter(found, lambda w: F.length(w) >= 2), F.array().cast("array<string>"))


def share(count, total, places: int = 5) -> Column:
    """``count / max(total, 1)`` rounded half away from zero to ``places`` decimals, exactly.

    The rounding works on the exact ratio with integer arithmetic, so it does not depend on
    how the ratio happens to be represented as a double.
    """
    scale = 10 ** places
    den = F.greatest(ts(total), F.lit(1)).cast("long")
    num = ts(count).cast("long")
    q = F.floor((num * (2 * scale) + den) / (den * 2))
    return (q / F.lit(float(scale))).cast("double")
