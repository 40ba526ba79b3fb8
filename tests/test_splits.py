"""The chronological split on small tables, by brute force."""

from pyspark.sql import functions as F

from revuelens.operators.splits import temporal_split


def _expected(rows):
    ordered = sorted(rows, key=lambda row: (row[1] is not None, row[1] or "", row[0]))
    first, second = int(len(rows) * 0.70), int(len(rows) * 0.85)
    return {row[0]: "train" if i < first else "test" if i < second else "holdout" for i, row in enumerate(ordered)}


def test_split_follows_order_with_ties_and_nulls(spark):
    rows = [(f"r{i:03}", None if i % 11 == 0 else f"2020-01-{1 + i % 7:02} 10:00:00") for i in range(97)]
    table = spark.createDataFrame(rows, "review_id string, date string").withColumn("date", F.to_timestamp("date"))
    assert {row.review_id: row.split for row in temporal_split(table).collect()} == _expected(rows)


def test_split_sees_replaced_files(spark, tmp_path):
    path = str(tmp_path / "reviews.parquet")
    for n in (20, 200):
        (spark.range(n).select(F.format_string("r%03d", "id").alias("review_id"), F.timestamp_seconds("id").alias("date"))
         .write.mode("overwrite").parquet(path))
        assert temporal_split(spark.read.parquet(path)).count() == n
