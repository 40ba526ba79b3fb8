"""CSV tables that come back as they were written: every value, null and type.

CSV has no types, no null, and readers disagree about line breaks in quotes. So one row is one
line here, which also lets Spark read parts of a large file at once; a backslash introduces what
a line cannot hold, and the declared schema gives the types back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revuelens.sources.tables import SchemaMismatch

#: Written for null and for an empty text, and for characters inside a text. The backslash comes last when
#: reading, so that no other escape can arise from it.
NULL, EMPTY = "\\N", "\\E"
ESCAPES = {"\n": "\\n", "\r": "\\r", "\0": "\\0", "\\": "\\s"}
FORMAT = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _encoded(field: T.StructField) -> Column:
    value = F.col(field.name).cast("string")
    if isinstance(field.dataType, T.StringType):
        for sign, escape in reversed(ESCAPES.items()):
            value = F.replace(value, F.lit(sign), F.lit(escape))
        value = F.when(value == "", EMPTY).otherwise(value)
    return F.coalesce(value, F.lit(NULL)).alias(field.name)


def _decoded(field: T.StructField) -> Column:
    value = F.when(F.col(field.name) != NULL, F.col(field.name))
    if isinstance(field.dataType, T.StringType):
        value = F.when(value == EMPTY, "").otherwise(value)
        for sign, escape in ESCAPES.items():
            value = F.replace(value, F.lit(escape), F.lit(sign))
    return value.cast(field.dataType).alias(field.name)


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table of plain columns (no lists or structs) as CSV with a header; ``path`` must not exist."""
    nested = [field.name for field in table.schema if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))]
    if nested:
        raise SchemaMismatch(f"CSV cannot hold the columns {nested}")
    table.select(*map(_encoded, table.schema)).write.options(**FORMAT, quoteAll="true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """Read what ``write_csv`` wrote: the columns of ``schema``, or those of them named in ``columns``.

    Columns are found by their names in the header, in any order. Raises ``SchemaMismatch`` if one is
    missing there or not declared.
    """
    raw = spark.read.options(**FORMAT).csv(path)
    wanted = columns or schema.fieldNames()
    if missing := [name for name in wanted if name not in raw.columns or name not in schema.fieldNames()]:
        raise SchemaMismatch(f"{path}: columns {missing} are not in the header or not declared")
    return raw.select(*[_decoded(schema[name]) for name in wanted])
