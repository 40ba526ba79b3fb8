"""Sentiment of made-up texts, from a lexicon made up for the test."""

import pytest

from revuelens.operators import textfeatures as TF

SCHEMA = "word string, polarity double, subjectivity double, intensity double, is_negation boolean"
LEXICON = [("good", 0.5, 0.5, 1.0, False), ("very", 0.0, 0.0, 1.5, False), ("not", 0.0, 0.0, 1.0, True), ("bad", -0.8, 0.9, 1.0, False)]
TEXTS = {
    "Good": (0.5, 0.5, 1), "very good, not good": (0.25, 0.625, 2), "not very bad": (0.6, 1.0, 1), "goods not": (0.0, 0.0, 0),
    "": (0.0, 0.0, 0), "... 5": (0.0, 0.0, 0), "not": (0.0, 0.0, 0), "bad": (-0.8, 0.9, 1),
}


def _scores(spark, lexicon, texts):
    frame = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    columns = TF.sentiment_columns("text", spark.createDataFrame(lexicon, SCHEMA))
    return frame.select("text", *[column.alias(name) for name, column in columns.items()])


def test_modifiers_change_only_the_words_after_them_in_their_own_text(spark):
    rows = {row.text: tuple(row)[1:] for row in _scores(spark, LEXICON, TEXTS).collect()}
    assert rows == {text: pytest.approx(scores) for text, scores in TEXTS.items()}


def test_texts_do_not_become_rows_of_words(spark):
    plan = _scores(spark, LEXICON, TEXTS)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


def test_without_a_lexicon_nothing_is_scored(spark):
    assert [tuple(row)[1:] for row in _scores(spark, [], ["good", None]).collect()] == [(0.0, 0.0, 0)] * 2
