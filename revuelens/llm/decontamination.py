"""Benchmark decontamination: find passages of test questions and answers inside documents.

All windows of the benchmark go into one Aho-Corasick automaton; each document is normalised and
scanned once, whatever the number of windows, and hits are mapped back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revuelens.llm.storage import read_table

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in so many lies in a benchmark passage.
CONTAMINATED_ONE_IN = 20
#: The benchmark travels to every executor, so its size is checked against this bound.
MAX_BENCHMARK_BYTES = 64_000_000

#: ASCII letters in lower case and digits stay, other ASCII characters end a word, all else stays.
_NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

HITS = ("n_words long, n_hit long, items array<string>, "
        "spans array<struct<start: int, end: int>>")


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def benchmark_windows(items: list[tuple[str, str | None]]) -> dict[bytes, set[str]]:
    """Every run of 13 words of an item, or the whole of a shorter item, with the items it is in."""
    windows: dict[bytes, set[str]] = {}
    for item_id, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            windows.setdefault(b" ".join(words[i:i + WINDOW_WORDS]), set()).add(item_id)
    return windows


def build_automaton(windows: dict[bytes, set[str]]) -> ahocorasick.Automaton:
    """Words are padded with blanks, so that a window never matches inside a word. Bytes are read
    as Latin-1: one character each, which keeps offsets simple."""
    automaton = ahocorasick.Automaton()
    for window, items in windows.items():
        automaton.add_word(f" {window.decode('latin-1')} ", (len(window), sorted(items)))
    if windows:
        automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, int, list, list]:
    """Words, words hit, items found and the hit passages as (start, end) in the original text."""
    words = normal_words(text)
    if not words or not len(automaton):
        return len(words), 0, [], []
    found = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} "))
    if not found:
        return len(words), 0, [], []
    starts = np.cumsum([1] + [len(word) + 1 for word in words])  # the last: behind the text
    last = np.array([end for end, _ in found])
    first = last - np.array([size for _, (size, _) in found])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.searchsorted(starts, first), 1)
    np.add.at(edges, np.searchsorted(starts, last), -1)
    hit = np.cumsum(edges[:-1]) > 0
    spans: list[list[int]] = []
    for k, word in enumerate(_WORD.finditer(text)):
        if hit[k]:
            if k and hit[k - 1]:
                spans[-1][1] = word.end()
            else:
                spans.append([word.start(), word.end()])
    return len(words), int(hit.sum()), sorted({i for _, (_, items) in found for i in items}), spans


def benchmark_hits(text: Column, benchmark: DataFrame) -> Column:
    """Per text: ``n_words``, ``n_hit``, ``items`` (ids as sorted strings) and ``spans``.

    ``benchmark`` has ``item_id`` and ``text``; items without words or without an id match
    nothing. Null and empty texts have no words. Repeated items count once.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text")
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; scan it in parts of {MAX_BENCHMARK_BYTES}")
    windows = benchmark.sparkSession.sparkContext.broadcast(
        benchmark_windows([tuple(row) for row in items.collect()]))

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(windows.value)
        for texts in batches:
            rows = [scan(text, automaton) for text in texts]
            yield pd.DataFrame({
                "n_words": [row[0] for row in rows], "n_hit": [row[1] for row in rows],
                "items": [row[2] for row in rows],
                "spans": [[{"start": a, "end": b} for a, b in row[3]] for row in rows]})

    return hits(text)


def is_contaminated(hits: str) -> Column:
    return (F.col(f"{hits}.n_hit") > 0) & (
        CONTAMINATED_ONE_IN * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were."""
    return (docs.withColumn("__hits", benchmark_hits(docs["text"], benchmark))
            .where(~is_contaminated("__hits")).drop("__hits"))


def benchmark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    docs = read_table(spark, tables_dir, "documents")
    scanned = docs.select("doc_id", benchmark_hits(
        docs["text"], read_table(spark, tables_dir, "benchmark")).alias("hits"))
    return scanned.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        is_contaminated("hits").alias("contaminated"), "hits.spans")
