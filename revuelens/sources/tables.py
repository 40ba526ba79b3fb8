"""Declared schemas of the raw review-platform tables and a checked reader.

Every job reads its inputs through :func:`read_table`, which projects the
declared columns (so the Parquet scan only reads what the schema names) and
fails early, naming the table, when a declared column is missing or has a type
that cannot be cast safely.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()

COMPLIMENTS = [
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute", "compliment_list",
    "compliment_note", "compliment_plain", "compliment_cool", "compliment_funny", "compliment_writer",
    "compliment_photos",
]

HOURS = T.StructType([T.StructField(d, S) for d in
                      ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]])


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "reviews": _schema(("review_id", S), ("user_id", S), ("business_id", S), ("stars", D), ("useful", L),
                       ("funny", L), ("cool", L), ("text", S), ("date", TS)),
    "members": _schema(("user_id", S), ("name", S), ("review_count", L), ("member_since", TS), ("useful", L),
                       ("funny", L), ("cool", L), ("elite", S), ("friends", S), ("fans", L),
                       ("average_stars", D), *[(c, L) for c in COMPLIMENTS]),
    "businesses": _schema(("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
                          ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
                          ("review_count", L), ("is_open", L), ("attributes", S), ("categories", S),
                          ("hours", HOURS)),
    "checkins": _schema(("business_id", S), ("date", S)),
    "vote_refresh": _schema(("review_id", S), ("useful", L), ("funny", L), ("cool", L), ("crawled_at", TS)),
    "review_parses": _schema(("review_id", S), ("relations", T.ArrayType(S))),
    "entity_spans": _schema(("review_id", S), ("start", T.IntegerType()), ("end", T.IntegerType()), ("label", S)),
    "sentiment_lexicon": _schema(("word", S), ("polarity", D), ("subjectivity", D), ("intensity", D),
                                 ("is_negation", B)),
    "word_lexicon": _schema(("word", S), ("pos", S), ("lemma", S), ("entity", S), ("is_stop", B)),
}


class SchemaMismatch(ValueError):
    """Raised when an input table lacks a declared column or carries an incompatible type."""


def _compatible(found: T.DataType, wanted: T.DataType) -> bool:
    if found == wanted:
        return True
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    if isinstance(wanted, (T.LongType, T.DoubleType)) and isinstance(found, numeric):
        return True
    if isinstance(wanted, T.TimestampNTZType) and isinstance(found, (T.TimestampType, T.DateType)):
        return True
    if isinstance(wanted, T.StructType) and isinstance(found, T.StructType):
        got = {f.name: f.dataType for f in found.fields}
        return all(f.name in got and _compatible(got[f.name], f.dataType) for f in wanted.fields)
    return False


def conform(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name`` (or a subset of it).

    Raises :class:`SchemaMismatch` when a needed column is absent or of a foreign type.
    """
    schema = SCHEMAS[name]
    wanted = [f for f in schema.fields if columns is None or f.name in columns]
    if columns is not None:
        unknown = set(columns) - {f.name for f in schema.fields}
        if unknown:
            raise SchemaMismatch(f"{name}: columns {sorted(unknown)} are not part of the declared schema")
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in wanted if f.name not in found]
    if missing:
        raise SchemaMismatch(f"{name}: missing declared columns {missing}")
    bad = [f.name for f in wanted if not _compatible(found[f.name], f.dataType)]
    if bad:
        raise SchemaMismatch(f"{name}: incompatible types for {[(b, found[b].simpleString()) for b in bad]}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` as Parquet, checked against its declared schema."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), name, columns)


class LineCounts(NamedTuple):
    good: int
    bad: int


def parse_json_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Each line of raw JSON files with ``line``, its text, ``record``, the row of table ``name`` in it, and ``good``.

    A line is good if it is a whole JSON object in which every field of the table occurs, null or
    with a value of its type. Spark alone would read a broken line, and a missing field, as nulls.
    """
    schema, broken = SCHEMAS[name], "_broken"
    record = F.from_json("value", T.StructType([*schema, T.StructField(broken, S)]),
                         {"columnNameOfCorruptRecord": broken, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"})
    fields = F.array(*[F.lit(field) for field in schema.fieldNames()])
    complete = F.size(F.array_except(fields, F.json_object_keys("value"))) == 0
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"), record.alias("record"), complete.alias("complete"))
    return lines.select("line", "record", F.coalesce(F.col("complete") & F.col(f"record.{broken}").isNull(), F.lit(False)).alias("good"))


def ingest_json(spark: SparkSession, json_dir: str, out_dir: str, names: list[str] | None = None) -> dict[str, LineCounts]:
    """Convert raw JSON files (``<json_dir>/<name>.json``, one object a line) into typed Parquet tables under ``out_dir``.

    Bad lines go to ``<out_dir>/bad_lines/<name>.parquet`` as they are. Returns the number of good and bad
    lines of each table. Values nested in strings, such as business attributes, stay raw here; typed columns
    come from :func:`revuelens.operators.dimensions.business_attributes`.
    """
    counts = {}
    for name in names or ["reviews", "members", "businesses", "checkins"]:
        lines = parse_json_lines(spark, os.path.join(json_dir, f"{name}.json"), name)
        good, bad = table_path(out_dir, name), table_path(os.path.join(out_dir, "bad_lines"), name)
        lines.where("good").select(*[F.col(f"record.{field}") for field in SCHEMAS[name].fieldNames()]).write.mode("overwrite").parquet(good)
        lines.where("not good").select("line").write.mode("overwrite").parquet(bad)
        counts[name] = LineCounts(*[spark.read.parquet(path).count() for path in (good, bad)])
    return counts
