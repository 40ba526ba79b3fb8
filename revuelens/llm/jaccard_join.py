"""Exact self-join of texts on the Jaccard similarity of their word shingles.

Equal sets are joined once. The rest meet in an inverted index over the rarest shingles of each
set, and two observations keep the work near-linear in groups of near copies:

* Position in the index: sets that share too few of their rarest shingles for what can still
  follow are never compared.
* Equal lists: shingles that the same sets have count as one list, with their number. Near copies
  share most of their rare shingles, so few lists are left.
* Relations between sets: all sets of a long index list are compared with one pivot, the
  smallest. Its answers decide for the others: two sets that are no smaller than the pivot and
  share nothing outside it are at most as similar as the less similar of them is to the pivot. So
  pairs that are not both linked to the pivot need to be looked for only among the shingles
  outside it, which near copies have few of. Sets that links already connect need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revuelens.llm.components import components
from revuelens.llm.shingles import shingles
from revuelens.llm.storage import read_table, save

#: Index lists with at most so many open pairs for each set are compared pair by pair, others
#: through a pivot.
SHORT_LIST = 32
#: How common a shingle is, is counted in so many cells (a power of two); it orders the index
#: only, so shingles that share a cell cost time, never a result.
CELLS = 1 << 22
#: The counts travel between tasks in so many parts, and are summed in so many groups first.
PARTS, GROUPS = 64, 16


class ShingleSets:
    """Turns texts into sets of shingles, the rarest first."""

    def __init__(self, width: int, commonness: np.ndarray | None = None):
        self.width, self.commonness = width, commonness

    @staticmethod
    def cells(values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(64 - (CELLS.bit_length() - 1))).astype(np.int64)

    def __call__(self, texts: pd.Series) -> Iterator[tuple[np.ndarray, int]]:
        """Each text's distinct shingles in index order, and how rare they are together."""
        for values in shingles(list(texts), self.width):
            values = np.unique(values)
            common = self.commonness[self.cells(values)]
            order = np.argsort(common, kind="stable")
            yield values[order].view(np.int64), -int(common.sum(dtype=np.int64))


def count_commonness(docs: DataFrame, width: int) -> np.ndarray:
    """For each cell, twice the binary logarithm of the number of shingles in it, over all texts.

    Tasks count for themselves; the sums are made in two steps, so that no task gets the counts of
    all others. The result has one byte per cell.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for values in shingles(list(batch["text"]), width):
                np.add.at(counts, ShingleSets.cells(np.unique(values)), 1)
        salt = np.random.default_rng(int(counts.sum())).integers(GROUPS)
        yield pd.DataFrame({"part": range(PARTS), "salt": salt,
                            "counts": [part.tobytes() for part in np.split(counts, PARTS)]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(part, np.uint32) for part in group["counts"]], axis=0, dtype=np.uint32)
        return pd.DataFrame({"part": group["part"][:1], "salt": 0, "counts": [total.tobytes()]})

    schema = "part int, salt int, counts binary"
    counted = docs.select("text").mapInPandas(count, schema)
    summed = counted.groupBy("part", "salt").applyInPandas(add, schema).groupBy("part").applyInPandas(add, schema)
    table = np.zeros((PARTS, CELLS // PARTS), np.uint32)
    for row in summed.collect():
        table[row.part] = np.frombuffer(row.counts, np.uint32)
    return (2 * np.log2(np.maximum(table.ravel(), 1))).astype(np.uint8)


def _least_overlap(first: Column, second: Column, percent: int) -> Column:
    """The fewest shingles that linked sets of these sizes share."""
    return F.ceil(percent * (first + second) / F.lit(100 + percent)).cast("long")


def _linked(shared: Column, first: Column, second: Column, percent: int) -> Column:
    return 100 * shared >= percent * (first + second - shared)


def _in_order(first: str, second: str) -> Column:
    """Sets are ordered by size, then by how common their shingles are: in a group of near copies
    the text that the others derive from comes early."""
    return F.struct(*[F.col(f"{first}.{name}") for name in ("n", "rarity", "id")]) < F.struct(
        *[F.col(f"{second}.{name}") for name in ("n", "rarity", "id")])


def _pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ids in one list, a first in order, once for each list they share, with
    the number of ``shingles`` that the list stands for."""
    a, b = entries.alias("a"), entries.alias("b")
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & _in_order("a", "b")
                   & (100 * F.col("a.n") >= percent * F.col("b.n")) & (F.col("a.root") != F.col("b.root")))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.n").alias("a_n"),
                    F.col("b.n").alias("b_n"), "a.shingles"))


def _open_lists(entries: DataFrame) -> DataFrame:
    """The entries (``key``, ``id``, ``n``, ``rarity``, ``root``) of lists in which some sets are not
    known to be connected, each list of the same sets once.

    Sets with one ``root`` are known to be connected. ``shingles`` is the number of equal lists, and
    ``short`` tells whether a list has at most SHORT_LIST open pairs for each of its sets.
    """
    marks = [F.bit_xor(F.xxhash64(F.lit(salt), "id", "n", "rarity")).alias(f"mark{salt}") for salt in (0, 1)]
    groups = entries.groupBy("key", "root").agg(F.count("*").cast("double").alias("size"), *marks)
    lists = groups.groupBy("key").agg(
        F.sum("size").alias("length"), F.sum(F.col("size") * F.col("size")).alias("known"),
        F.bit_xor("mark0").alias("mark0"), F.bit_xor("mark1").alias("mark1"))
    pairs = (F.col("length") * F.col("length") - F.col("known")) / 2
    lists = (lists.where(pairs > 0).withColumn("short", pairs <= SHORT_LIST * F.col("length"))
             .groupBy("length", "mark0", "mark1").agg(F.min(F.struct("key", "short")).alias("one"), F.count("*").alias("shingles"))
             .select(F.col("one.key").alias("of"), "one.short", "shingles"))
    return entries.join(lists, F.col("key") == F.col("of")).drop("of")


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs``, a saved table, with the shingles of both sides and how many they share.

    Only sets in a pair travel: while the pairs are few, Spark sends their ids to the sets first.
    """
    sets = sets.join(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), "id", "left_semi")
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set"))
    return pairs.join(b, "b").join(a, "a").withColumn("shared", F.size(F.array_intersect("a_set", "b_set")))


def similar_texts(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that
    links lead to. Texts are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100. A text without words has no shingles and is alone.

    Rows with one doc_id count as one document. Rows without an id take part as copies of others
    only; alone, their component is null.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    to_sets = spark.sparkContext.broadcast(ShingleSets(width, count_commonness(docs, width)))

    def index_entries(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for values, rarity in to_sets.value(texts):
                rare = len(values) - -(-percent * len(values) // 100) + 1 if len(values) else 0
                rows.append((xxhash.xxh3_128_digest(np.sort(values)), len(values), rarity, values[:rare]))
            yield pd.DataFrame(rows, columns=["set_key", "n", "rarity", "rare"])

    def whole_sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([values for values, _ in to_sets.value(texts)])

    indexed = F.pandas_udf(index_entries, "set_key binary, n long, rarity long, rare array<long>")
    signed = save(docs.select("doc_id", indexed("text").alias("s")).select("doc_id", "s.*"), "shingle-sets")
    classes = signed.where("n > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first(F.struct("n", "rarity", "rare")).alias("s")).select("set_key", "id", "s.*")
    classes = save(classes, "shingle-classes")

    listed = classes.where("id is not null").select(F.explode("rare").alias("key"), "id", "n", "rarity").where("key is not null")
    # Without this filter on both sides of its join, _open_lists would shuffle the entries twice.
    entries = save(_open_lists(listed.repartition("key").withColumn("root", F.col("id"))), "shared-shingles")
    in_long = entries.where("not short").groupBy(F.col("id").alias("of")).agg(F.sum("shingles").alias("more"))
    rest = F.greatest(*[F.ceil(percent * F.col(n) / 100) - 1 for n in ("a_n", "b_n")])
    close = (_pairs(entries.where("short"), percent).groupBy("a", "b", "a_n", "b_n").agg(F.sum("shingles").alias("count"))
             .join(in_long, F.col("a") == F.col("of"), "left")
             .where(F.col("count") + F.coalesce("more", F.lit(0)) + rest
                    >= _least_overlap(F.col("a_n"), F.col("b_n"), percent)).select("a", "b"))
    close = save(close, "close-pairs")
    used = entries.where("not short").select("id").union(close.select("a")).union(close.select("b"))
    used = save(used.distinct(), "used-ids")
    sets = save(docs.join(used, F.col("doc_id") == F.col("id")).select(
        "id", F.pandas_udf(whole_sets, "array<long>")("text").alias("shingles")), "used-sets")

    connected = components(save(_links(close, sets, percent), "links"))
    entries = entries.where("not short")
    while True:
        entries = save(_open_lists(entries.select("key", "id", "n", "rarity").join(
            connected, F.col("id") == F.col("node"), "left").select(
            "key", "id", "n", "rarity", F.coalesce("component", "id").alias("root"))), "open-lists")
        if entries.isEmpty():
            break
        close = save(_pairs(entries.where("short"), percent).select("a", "b").distinct(), "close-pairs")
        compared = save(_outside_pivots(entries.where("not short"), sets, percent), "outside-pivots")
        links = _links(close, sets, percent).union(compared.where("linked").select("pivot", "id").distinct())
        connected = components(connected.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
        entries = compared.where("key is not null")

    roots = classes.select("set_key", "id").join(connected, F.col("id") == F.col("node"), "left").select(
        F.col("set_key").alias("of"), F.coalesce("component", "id").alias("component"))
    return signed.join(roots, F.col("set_key") == F.col("of"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """The document with the smallest id of each group of similar ones, with its columns as they
    were. Rows that repeat this id stay once; texts without words and rows without an id all stay."""
    groups = similar_texts(docs, width, percent)
    copies = groups.where((F.col("doc_id") != F.col("component_id")) & (F.col("n_shingles") > 0)).select("doc_id")
    kept = docs.join(copies.distinct(), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("n_shingles > 0").groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    linked = _linked(F.col("shared"), F.size("a_set"), F.size("b_set"), percent)
    return _compare(pairs, sets).where(linked).select("a", "b")


def _outside_pivots(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of each list with its first, the pivot, and list them anew under their
    shingles outside it.

    Of these, as many of the most common are left out as the set must at least share outside the
    pivot with any that it is linked to. A set without a shingle outside has one row without key.
    """
    first = entries.groupBy(F.col("key").alias("of")).agg(F.min(F.struct("n", "rarity", "id")).alias("pivot"))
    pairs = (entries.join(first, F.col("key") == F.col("of")).where(F.col("pivot.id") != F.col("id"))
             .select(F.col("pivot.id").alias("a"), F.col("id").alias("b"), "n", "rarity").distinct())
    a_n, b_n = F.size("a_set"), F.size("b_set")
    partner = F.greatest(a_n, F.ceil(percent * b_n / F.lit(100)))
    needed = F.greatest(_least_overlap(partner, b_n, percent) - F.col("shared"), F.lit(1))
    outside = F.array_except("b_set", "a_set")
    kept = F.slice(outside, F.lit(1), F.greatest(b_n - F.col("shared") - needed + 1, F.lit(0)).cast("int"))
    return (_compare(save(pairs, "pivot-pairs"), sets)
            .select(F.col("a").alias("pivot"), F.col("b").alias("id"), "n", "rarity",
                    _linked(F.col("shared"), a_n, b_n, percent).alias("linked"), F.explode_outer(kept).alias("key"))
            .withColumn("key", F.when(F.col("key").isNotNull(), F.xxhash64("pivot", "key"))))


def similarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are near copies of one another."""
    return similar_texts(read_table(spark, tables_dir, "documents"))
