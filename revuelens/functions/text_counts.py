"""Counts of words, sentences and syllables, taken for many texts at once with numpy inside tasks.

Each character is looked up once in a table of character classes. The classes of a word are those of
its characters together, which tells what kind of word it is, so the time is the same for any words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The Unicode White_Space characters (no-break spaces and line separators included).
SPACES = "\t\n\x0b\f\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))
SPACE, DIGIT, NUMBER, LOWER, UPPER, LETTER, VOWEL, OTHER = (1 << bit for bit in range(8))
_CATEGORIES = {"Nd": DIGIT, "Nl": NUMBER, "No": NUMBER, "Ll": LETTER | LOWER, "Lu": LETTER | UPPER, "Lt": LETTER | UPPER,
               "Lm": LETTER, "Lo": LETTER}
#: Texts are counted together until they have about so many characters.
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_COUNTS = ["word_cnt", "word_chars", "num_cnt", "uppercase_cnt", "hashtag_cnt", "sentence_cnt", "lexicon_cnt", "syllable_cnt"]


def _accented_vowels() -> str:
    """Lower-case Latin letters whose base letter is a vowel (a e i o u y), found by decomposition."""
    letters = [chr(code) for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00))]
    return "".join(c for c in letters if c.lower() == c and c not in "aeiouy" and unicodedata.normalize("NFD", c)[0] in "aeiouy")


ACCENTED_VOWELS = _accented_vowels()


@cache
def character_classes() -> np.ndarray:
    """The classes of every character, one bit each."""
    classes = np.array([_CATEGORIES.get(unicodedata.category(chr(code)), OTHER) for code in range(0x110000)], np.uint8)
    classes[[ord(space) for space in SPACES]] = SPACE
    vowels = set("aeiouy" + ACCENTED_VOWELS)
    # No character above these has a Latin letter as its lower case.
    classes[[code for code in range(0x2200) if chr(code).lower()[0] in vowels]] |= VOWEL
    return classes


def _starts(inside: np.ndarray) -> np.ndarray:
    """Where runs of flagged characters begin."""
    return np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))


def count_texts(texts: list[str]) -> np.ndarray:
    """One row per text with the counts of :func:`text_counts`."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    classes = character_classes()[codes]

    def per_text(places: np.ndarray, bounds: np.ndarray = ends) -> np.ndarray:
        return np.diff(np.searchsorted(places, bounds, "right"), prepend=0)

    filled = classes != SPACE
    starts = _starts(filled)
    words = np.bitwise_or.reduceat(classes, starts)
    lexicon = per_text(starts[words & (LETTER | DIGIT | NUMBER) > 0])

    # A sentence is text between terminal punctuation that holds three words or more.
    terminal = (codes == ord(".")) | (codes == ord("!")) | (codes == ord("?"))
    parts = _starts(filled & ~terminal)
    parts = parts[np.bitwise_or.reduceat(classes, parts) & (LETTER | DIGIT | NUMBER) > 0]
    terminal[ends] = True
    pieces = np.flatnonzero(terminal)
    sentences = np.minimum(lexicon, np.maximum(per_text(pieces[per_text(parts, pieces) >= 3]), 1))

    # A dotted capital I is a vowel and a mark in lower case, so no vowel after it belongs to its run.
    vowels = classes & VOWEL > 0
    runs = np.flatnonzero(vowels & ~np.concatenate(([False], (vowels & (codes != 0x130))[:-1])))
    syllables = per_text(runs) + per_text(starts[words & (LETTER | VOWEL) == LETTER])

    return np.stack([
        per_text(starts), per_text(np.flatnonzero(filled)), per_text(starts[words | SPACE == DIGIT | SPACE]),
        per_text(starts[words & (UPPER | LOWER) == UPPER]), per_text(starts[np.isin(codes[starts], [ord("#"), ord("@")])]),
        sentences, lexicon, syllables], axis=1)


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each maximal run of letters, text by text in order, and how many each text has."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = character_classes()[codes] & LETTER > 0
    starts = _starts(letters)
    # A run's letters are digits of a number to an odd base; dividing by the power at its start makes equal runs equal.
    powers, inverses = (np.multiply.accumulate(np.full(len(codes), base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    hashes = np.add.reduceat(np.where(letters, codes, 0) * powers, starts) * inverses[starts]
    ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def decoded(texts: pd.Series) -> list[str]:
    """Texts from their bytes; null is empty, and bytes that are no UTF-8 become replacement characters."""
    return [str(text, "utf-8", "replace") if text is not None else "" for text in texts]


def blocks(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in order, in lists that are small enough to be worked on at once."""
    block = np.cumsum([len(text) for text in texts]) // _BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    return (texts[low:high] for low, high in zip(cuts[:-1], cuts[1:], strict=True) if low < high)


def _count(texts: pd.Series) -> pd.DataFrame:
    rows = [count_texts(block) for block in blocks(decoded(texts))]
    return pd.DataFrame(np.concatenate(rows) if rows else np.empty((0, len(_COUNTS)), int), columns=_COUNTS)


def text_counts(text: Column) -> Column:
    """A struct of counts of a text, all 0 for null.

    ``word_cnt`` and ``word_chars``: words (runs of characters other than white space) and their characters;
    ``num_cnt``: words of digits only; ``uppercase_cnt``: words with upper-case and without lower-case
    letters; ``hashtag_cnt``: words starting with # or @; ``lexicon_cnt``: words with a letter or digit;
    ``sentence_cnt``: pieces between '.', '!' or '?' with three of these or more, at least one if there is any
    such word; ``syllable_cnt``: runs of vowels, and words with letters but no vowel.
    """
    return F.pandas_udf(_count, ", ".join(f"{name} int" for name in _COUNTS))(text.cast("binary"))
