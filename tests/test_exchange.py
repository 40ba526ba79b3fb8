import re
from itertools import groupby

import duckdb
import pytest
from pyspark.sql import types as T

from revuelens.operators.entities import entity_spans
from revuelens.sources.csv_tables import read_csv, write_csv
from revuelens.sources.tables import SchemaMismatch

LABELS = ["MONEY", "PERCENT", "TIME", "DATE", "ORDINAL", "CARDINAL"]


def _tokens(text):
    """(start, end) of runs of letters, marks and digits, and of other single characters but white space."""
    found, at = [], 0
    word = re.compile(r"(?:[^\W_]|́)+")
    while at < len(text):
        match = word.match(text, at)
        if match or not text[at].isspace():
            found.append((at, match.end() if match else at + 1))
        at = match.end() if match else at + 1
    return found


def _spans_by_hand(text, gazetteer):
    places = _tokens(text)
    words = [text[a:b].lower() for a, b in places]
    taken, spans = [None] * len(words), []

    def number(k):
        return k < len(words) and words[k].isdecimal()

    def size(label, k):
        """Tokens of the longest match of a rule at token k, 0 if none."""
        def sign(step, mark):
            return k + step < len(words) and words[k + step] == mark
        options = {
            "MONEY": [(4, sign(0, "$") and number(k + 1) and sign(2, ".") and number(k + 3)), (2, sign(0, "$") and number(k + 1))],
            "PERCENT": [(4, number(k) and sign(1, ".") and number(k + 2) and sign(3, "%")), (2, number(k) and sign(1, "%"))],
            "TIME": [(3, number(k) and sign(1, ":") and number(k + 2)), (1, re.fullmatch(r"\d+(am|pm)", words[k]))],
            "DATE": [(3, number(k) and sign(1, "/") and number(k + 2))],
            "ORDINAL": [(1, re.fullmatch(r"\d+(st|nd|rd|th)", words[k]))],
            "CARDINAL": [(1, number(k))]}[label]
        for n, fits in options:
            joined = all(places[j][1] == places[j + 1][0] for j in range(k, min(k + n, len(places)) - 1))
            if fits and joined and not any(taken[k:k + n]):
                return n
        return 0

    for label in LABELS:
        k = 0
        while k < len(words):
            if n := size(label, k):
                taken[k:k + n] = [True] * n
                spans.append((k, k + n, label))
            k += n or 1
    free = [(None if taken[k] else gazetteer.get(word)) for k, word in enumerate(words)]
    for label, run in groupby(range(len(words)), key=lambda k: free[k]):
        run = list(run)
        if label:
            spans.append((run[0], run[-1] + 1, label))
    return {(a, b, label, text[places[a][0]:places[b - 1][1]]) for a, b, label in spans}


def test_spans_match_rules_applied_one_by_one(spark):
    # Made up so that rules compete for the same tokens.
    texts = ["Paid $12.50, not $12 .50 or $ 5", "5:30% off 1/2:3 and 3/4% 1.5.5%", "at 5PM or 5 pm, 7:15pm 7:15", "1ST 2nd 3 4th 22x",
             "New York\n  new york, Paris Rome", "rome$3rome 2/3/4 1:2:3", "", None, "٣% $٣.٥", "10.000.000 $1.2.3%", "A b paris \t 7"]
    names = {"new": "GPE", "york": "GPE", "paris": "GPE", "rome": "ORG", "a": None}
    gazetteer = spark.createDataFrame(list(names.items()), "word string, entity string")
    found = entity_spans(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "id", gazetteer).collect()
    by_hand = {(i, *span) for i, text in enumerate(texts) for span in _spans_by_hand(text or "", names)}
    assert {(row.id, row.start, row.end, row.label, row.span) for row in found} == by_hand
    assert len(found) == len(by_hand)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_csv_gives_back_what_was_written(spark, tmp_path, zone):
    # Made up to hold whatever a line or a quoted value may break on.
    texts = ["", None, "\\N", "\\E", "null", "\\n", "\\sn", "a\nb\r\nc\rd", ' "x", "" ', "\\", "\\\\", "\t ", "#1", "1.0", " \x85\0\x01", '"', "é😀,"]
    rows = duckdb.sql("SELECT TIMESTAMP '2021-03-14 02:30:00.000001' AS a, 0.1 + 0.2 AS b").fetchall()[0]
    table = spark.createDataFrame([(i, text, float("nan") if i == 3 else 0.1 + 0.2, rows[0] if i else None, i > 4) for i, text in enumerate(texts)],
                                  "id long, text string, x double, at timestamp_ntz, flag boolean")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        write_csv(table, str(tmp_path / "table"))
        spark.conf.set("spark.sql.session.timeZone", zone)
        back = read_csv(spark, str(tmp_path / "table"), table.schema)
        assert back.schema == table.schema
        assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
        assert read_csv(spark, str(tmp_path / "table"), table.schema, ["text"]).columns == ["text"]
        with pytest.raises(SchemaMismatch):
            read_csv(spark, str(tmp_path / "table"), T.StructType([*table.schema, T.StructField("more", T.LongType())]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
