"""Credentials in texts, their parts linked when they stand close together.

Labelled secrets, access identifiers and long hexadecimal strings are reported wherever they
occur. Weaker candidates (unlabelled random strings, user names, endpoints) say little alone;
they are reported only when a part that completes them lies in the same scope.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revuelens.llm.storage import read_table, save

#: Parts belong together when their scopes, so many characters around each, hold one another.
SCOPE_CHARS = 200

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")
_USER = re.compile(r"""(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.I | re.A)
_ENDPOINT = re.compile(r"(?:https?|ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+")

#: All kinds in the order in which they are listed; the first three are always reported.
KINDS = ("assign", "access", "hex", "random", "user", "endpoint")
BASE = KINDS[:3]
#: What completes a weak candidate: a secret needs an identifier, an identifier a secret, and an
#: endpoint either of them in its strong form.
COMPLETED_BY = {"random": ("access", "user"), "user": ("assign", "hex", "random"), "endpoint": ("assign", "access")}

PARTS = "array<struct<kind: string, start: int, end: int>>"


def _is_random(value: str) -> bool:
    """At least 3.5 bits a character, with digits and letters of either case."""
    if not (any(c.isdigit() for c in value) and any(c.islower() for c in value) and any(c.isupper() for c in value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= 3.5


def find_parts(text: str | None) -> list[tuple[str, int, int]]:
    """All parts as (kind, start, end), each kind leftmost first and without overlaps.

    Weak parts that overlap one of the strong kinds are left to that.
    """
    if not text:
        return []
    strong = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    strong += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    strong += [("hex", *m.span()) for m in _HEX.finditer(text)]
    weak = [("random", *m.span()) for m in _RANDOM.finditer(text) if _is_random(m[0])]
    weak += [("user", *m.span()) for m in _USER.finditer(text)]
    weak += [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    taken = sorted((start, end) for _, start, end in strong)
    return strong + [part for part in weak if not _overlaps(part, taken)]


def _overlaps(part: tuple[str, int, int], taken: list[tuple[int, int]]) -> bool:
    return any(start < part[2] and part[1] < end for start, end in taken)


def _parts_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([[{"kind": kind, "start": start, "end": end} for kind, start, end in find_parts(text)]
                         for text in texts])


def credential_parts(text: Column) -> Column:
    return F.pandas_udf(_parts_of, PARTS)(text)


def linked_parts(parts: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """The weak parts that a part within ``scope`` characters completes.

    ``parts`` has ``key``, ``kind``, ``start`` and ``end``. The interval join meets on cells of
    one scope's length: a weak part looks into every cell that its scope touches, another part
    lies in every cell from its start to its end.
    """
    weak = parts.where(F.col("kind").isin(*COMPLETED_BY)).withColumn("cell", F.explode(F.sequence(
        F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))))
    other = parts.select("key", F.col("kind").alias("by"), F.col("start").alias("by_start"),
                         F.col("end").alias("by_end"), F.explode(F.sequence(
                             F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))).alias("cell"))
    completes = F.lit(False)
    for kind, by in COMPLETED_BY.items():
        completes = completes | ((F.col("kind") == kind) & F.col("by").isin(*by))
    near = (F.col("by_start") <= F.col("end") + scope) & (F.col("start") <= F.col("by_end") + scope)
    other = other.withColumnsRenamed({"key": "by_key", "cell": "by_cell"})
    found = weak.join(other, (F.col("key") == F.col("by_key")) & (F.col("cell") == F.col("by_cell"))
                      & completes & near, "left_semi")
    return found.select("key", "kind", "start", "end").distinct()


def _listed(parts: Column) -> Column:
    """Parts as ``kind:start:end`` by start, then kind in the order of KINDS."""
    place = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(parts, lambda p: F.struct(
        p["start"].alias("start"), F.array_position(place, p["kind"]).alias("place"), p["end"].alias("end"),
        p["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")


def find_credentials(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``parts`` (the strong ones) and ``linked`` (weak ones that
    another part completes), as arrays of kind, start and end. Offsets are code points.

    Null and empty texts have no parts. Rows are told apart by their place, not by ``doc_id``, so
    ids may be null or repeated.
    """
    found = save(docs.select("doc_id", credential_parts(F.col("text")).alias("parts"))
                 .withColumn("key", F.monotonically_increasing_id()), "credential-parts")
    flat = found.where(F.exists("parts", lambda p: ~p["kind"].isin(*BASE))).select("key", F.inline("parts"))
    linked = linked_parts(flat, scope).groupBy(F.col("key").alias("of")).agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
    return found.join(linked, F.col("key") == F.col("of"), "left").select(
        "doc_id", F.filter("parts", lambda p: p["kind"].isin(*BASE)).alias("parts"),
        F.coalesce("linked", F.array().cast(PARTS)).alias("linked"))


def credential_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many strong parts of each kind, and where all reported parts lie."""
    found = find_credentials(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("parts", lambda p: p["kind"])
    counts = [(F.size("parts") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("parts")), 256).alias("base_sha256"),
                        _listed(F.concat("parts", "linked")).alias("spans"))
