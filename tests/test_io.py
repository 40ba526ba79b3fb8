import json
import os
import tempfile

import pytest

from revuelens.plans import review_reports as RR
from revuelens.sources.tables import SchemaMismatch, conform, ingest_json


def test_json_ingest_round_trip(spark, small_dir):
    src = spark.read.parquet(os.path.join(small_dir, "checkins.parquet"))
    folder = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(folder, "checkins.json"), "w") as fh:
        for row in src.collect():
            fh.write(json.dumps(row.asDict()) + "\n")
    out = tempfile.mkdtemp(prefix="typed-")
    counts = ingest_json(spark, folder, out, ["checkins"])
    assert counts["checkins"] == (src.count(), 0)
    back = spark.read.parquet(os.path.join(out, "checkins.parquet"))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_bad_lines_are_set_aside_as_they_are(spark, tmp_path):
    # Made up: lines that are broken, incomplete or of a wrong type, between good ones.
    good = ['{"business_id": "b1", "date": null}', '{"date": "a\\nb\\u2028 \\"c\\"", "more": [1], "business_id": "é"}',
            '{"business_id": "", "date": ""}']
    bad = ['{"business_id": "b2", "date": "x"', '{"business_id": "b3"}', "null", "[]", "", "business", '[{"business_id": "b", "date": ""}]']
    (tmp_path / "checkins.json").write_text("\n".join([*good, *bad]) + "\n")
    assert ingest_json(spark, str(tmp_path), str(tmp_path / "out"), ["checkins"])["checkins"] == (len(good), len(bad))
    rows = spark.read.parquet(str(tmp_path / "out" / "checkins.parquet")).collect()
    assert {tuple(row) for row in rows} == {("b1", None), ("é", 'a\nb\u2028 "c"'), ("", "")}
    aside = spark.read.parquet(str(tmp_path / "out" / "bad_lines" / "checkins.parquet"))
    assert sorted(row.line for row in aside.collect()) == sorted(bad)


def test_missing_declared_column_fails(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "reviews.parquet")).drop("stars")
    with pytest.raises(SchemaMismatch):
        conform(df, "reviews")


def test_typed_business_table(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="biz-"), "businesses")
    assert RR.write_business_attributes(spark, small_dir, out) == spark.read.parquet(
        os.path.join(small_dir, "businesses.parquet")).count()
