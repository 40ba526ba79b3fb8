"""Text counts on made-up texts: odd white space, and words of great length."""

import time

import pytest

from revuelens.functions import text as T

# Made up for the test: letters, digits and white space that simple patterns get wrong.
TEXTS = {
    "I LOVE #1 @joe 42 4.5 A1": (7, 1, 3, 2, 1, 7),
    "a b c! d e f. g": (7, 0, 0, 0, 2, 7),
    "hmm ÉTÉ tsk,tsk ... 12": (5, 1, 1, 0, 1, 4),
    " 　\x85": (0, 0, 0, 0, 0, 0),
}


def _counts(spark, texts):
    columns = {**T.text_length_columns(), **T.token_class_columns(), **T.readability_columns()}
    return spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", *[column.alias(name) for name, column in columns.items()]).collect()


def test_counts_of_odd_texts(spark):
    names = ["word_cnt", "num_cnt", "uppercase_cnt", "hashtag_cnt", "sentence_cnt", "lexicon_cnt"]
    assert {row.text: tuple(row[name] for name in names) for row in _counts(spark, TEXTS)} == TEXTS


def test_time_grows_with_the_text_however_long_its_words(spark):
    _counts(spark, ["warm up"])
    start = time.monotonic()
    row, = _counts(spark, ["," * 200_000 + " end"])
    assert (row.word_cnt, row.lexicon_cnt, row.syllable_cnt) == (2, 1, 1)
    assert time.monotonic() - start < 10


@pytest.mark.parametrize("text", ["", None, "..."])
def test_texts_without_words_have_grade_zero(spark, text):
    assert _counts(spark, [text, "x"])[0].grade_level == 0


def test_all_counts_come_from_one_pass_over_the_text(spark):
    columns = {**T.text_length_columns(), **T.token_class_columns(), **T.readability_columns()}
    plan = spark.createDataFrame([], "text string").select(*columns.values())._jdf.queryExecution().executedPlan().toString()
    assert "pythonUDF0" in plan and "pythonUDF1" not in plan and "regexp" not in plan


def test_a_dotted_capital_i_ends_a_syllable(spark):
    # In lower case it is an i with a mark of its own.
    row, = _counts(spark, ["İi ia Åa"])
    assert row.syllable_cnt == 4
