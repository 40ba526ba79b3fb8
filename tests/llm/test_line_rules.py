"""Line frequency and text counts against plain loops. All texts are made up for the tests."""

import random
import re
from collections import defaultdict

import pandas as pd

from revuelens.llm import line_rules

SCHEMA = "doc_id long, text string, source string, clean_text string"
MENU = "Home | News  | Page 12"


def _key(line):
    return re.sub(r"[ \t-\r]+", " ", re.sub(r"[0-9]+", "0", line.lower())).strip(" ")


def _rows():
    rng = random.Random(5)
    rows = []
    for i in range(60):
        own = [" ".join(rng.choices("red green blue gold grey pink".split(), k=8)) + f" {'x' * i}" for _ in range(3)]
        menu = [MENU.replace("12", str(i)).upper() if i % 2 else MENU] if i % 3 else []
        rows.append((i, "\n".join([*menu, *own, *menu, ""]), (None, "a", "b")[i % 3] if i < 50 else "small", "x"))
    copies = [(100 + i, "one text\nmany times", "a", "x") for i in range(40)]
    return [*rows, *copies, (200, MENU, "a", "x"), (201, None, "a", "x"), (202, "", None, "x"), (203, MENU, "new", "x"), rows[7]]


def test_frequent_lines_go_from_their_hosts(spark):
    rows = _rows()
    docs, texts = defaultdict(set), defaultdict(set)
    for _, text, host, _ in rows:
        if text is not None:
            texts[host].add(text)
            for line in text.split("\n"):
                docs[host, _key(line)].add(text)
    frequent = {(host, line) for (host, line), found in docs.items() if line and len(found) > max(10, 0.01 * len(texts[host]))}
    assert frequent
    found = line_rules.without_frequent_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = []
    for i, text, host, _ in rows:
        lines = (text or "").split("\n")
        gone = [line for line in lines if (host, _key(line)) in frequent]
        clean = "\n".join(line for line in lines if line not in gone)
        expected.append((i, text, host, None if text is None else clean, len(" ".join(gone).split())))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_text_counts_match_plain_loops():
    rng = random.Random(8)
    texts = ["\n".join(" ".join(rng.choices(["a", "b#", "é|"], k=rng.randrange(6))) for _ in range(rng.randrange(8))) for _ in range(300)]
    for text, row in zip([*texts, None, ""], line_rules.text_counts(pd.Series([*texts, None, ""])).itertuples(), strict=True):
        words, lines = (text or "").split(), (text or "").split("\n")
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + step for k, run in enumerate(runs) if runs.count(run) > 1 for step in range(3)}
        again = sum(bool(line.strip()) and line in lines[:k] for k, line in enumerate(lines))
        assert tuple(row)[1:] == (len(words), sum(map(len, words)), sum((text or "").count(sign) for sign in "#|"), again, len(repeated))


def test_report_rejects_short_repeating_and_depleted_texts(spark, tmp_path):
    rng = random.Random(3)
    varied = [" ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(60)) for _ in range(20)]
    notice = " ".join(f"n{'o' * i}" for i in range(70))
    texts = [*varied, "too short", "again and " * 60, None, *[f"{notice}\n{text}"[:len(notice) + 200] for text in varied]]
    docs = spark.createDataFrame([(i, text, "host") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {row.doc_id: row.kept for row in line_rules.rule_report(spark, str(tmp_path)).collect()}
    assert {i for i in kept if kept[i]} == set(range(20))


def test_an_empty_table_has_no_rows(spark):
    assert line_rules.without_frequent_lines(spark.createDataFrame([], SCHEMA)).count() == 0
