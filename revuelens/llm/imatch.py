"""Document fingerprints from the terms that tell documents apart (I-Match).

Only terms within a band of document frequency count: very common ones say nothing, rare ones
change with every edit. The distinct terms of a text that are in this lexicon are sorted and
hashed, once for each of several random subsets of the lexicon, so that an edit which misses a
subset leaves its hash as it was.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revuelens.llm.storage import read_table

#: Shares of all documents between which a term's document frequency lies. The lower one bounds
#: the lexicon: at most (mean distinct terms of a text) / LEAST_SHARE terms can reach it.
LEAST_SHARE, MOST_SHARE = 0.005, 0.1
#: Lexicon subsets for each density, and how many densities a fingerprint has.
SUBSETS, DENSITIES = 16, 3
#: Documents are put in order in ranges of about so many, at most MOST_RANGES of them.
RANGE_DOCS, MOST_RANGES = 2000, 8192
#: Listed one by one: Java looks such characters up in a table instead of testing class by class.
SEPARATORS = "[ \t\n\x0b\f\r" + "".join("\\" + sign for sign in string.punctuation) + "]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def distinct_terms(text: Column) -> Column:
    """The different words between white space and ASCII punctuation, in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)), "")


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> list[str]:
    """The terms within the band, sorted. Its size is bounded whatever the number of texts."""
    total = docs.count()
    counted = docs.select(F.explode(distinct_terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = counted.where(F.col("count").between(max(2.0, least * total), max(2.0, most * total)))
    return [row.term for row in band.select("term").orderBy("term").collect()]


def fingerprint(text: Column, terms: list[str]) -> Column:
    """The hashes of a text, each with its lexicon subset, as an array.

    Subsets keep one term in 2 ** d; of the densities d, those are used at which about one of the
    text's terms or fewer is left, so that an edited text of similar length shares some of them.
    A text without a term of the lexicon is hashed over all its terms; one without any has no hashes.
    """

    def within(terms: Column, k: Column, density: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), density) - 1
        return _let(mask, lambda low_bits: F.filter(
            terms, lambda term: F.xxhash64(term, k).bitwiseAND(low_bits) == 0))

    def of_subset(subset: Column, k: Column, density: Column) -> Column:
        return F.when(F.size(subset) > 0, F.concat_ws(
            ":", density, k, F.substring(F.hex(F.xxhash64(subset)), -8, 8)))

    def hashes(found: Column, density: Column) -> Column:
        # The subsets of one k lie within each other, so the sparser ones are taken from the densest.
        return F.array_compact(F.flatten(F.transform(
            F.sequence(F.lit(0), F.lit(SUBSETS - 1)),
            lambda k: _let(within(found, k, density), lambda densest: F.transform(
                F.sequence(density, density + DENSITIES - 1),
                lambda d: _let(within(densest, k, d), lambda subset: of_subset(subset, k, d)))))))

    def of_terms(own: Column) -> Column:
        known = F.filter(own, lambda term: term.isin(terms))
        return _let(known, lambda found: _let(
            F.transform(F.array_sort(F.when(F.size(found) > 0, found).otherwise(own)), lambda term: F.xxhash64(term)),
            lambda sorted_terms: _let(F.floor(F.log2(F.greatest(F.size(sorted_terms), F.lit(1)))).cast("int"),
                                      lambda density: hashes(sorted_terms, density))))

    return _let(distinct_terms(text), of_terms)


def likeness(first: Column, second: Column) -> Column:
    """The share of hashes that two fingerprints have in common, of the one with fewer."""
    return F.when(first == second, 1.0).otherwise(
        F.size(F.array_intersect(first, second)) / F.greatest(F.least(F.size(first), F.size(second)), F.lit(1)))


def with_next(docs: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row that follows in ``order``; the first follows
    the last. Null comes first.

    Rows are dealt into ranges of the order; the first row of each range goes to the one before as
    well, so that every row finds its successor in its own range.
    """
    place = F.coalesce(order, F.lit(-(1 << 63)))
    n = max(1, min(MOST_RANGES, docs.count() // RANGE_DOCS))
    cuts = docs.select(F.percentile_approx(place, [k / n for k in range(n)], 10 * MOST_RANGES)).first()[0] or [0]
    cuts = sorted(set(cuts))
    bounds = F.split(F.lit(" ".join(map(str, cuts))), " ").cast("array<bigint>")
    ranges = F.size(F.filter(bounds, lambda cut: cut <= place))
    before = F.when(ranges > 1, ranges - 1).otherwise(len(cuts))
    dealt = docs.select("*", F.posexplode(F.when(F.array_contains(bounds, place), F.array(ranges, before))
                                          .otherwise(F.array(ranges))).alias("guest", "range"))
    upwards = Window.partitionBy("range").orderBy("guest", place)
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(upwards)).where("guest = 0").drop("guest", "range")


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold when half of a text is replaced.

    The second half of each text gives way to the start of the next document's.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = lexicon(docs)
    marked = with_next(docs.withColumn("hashes", fingerprint(F.col("text"), terms)), "doc_id", ["text", "hashes"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = marked.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "hashes", F.col("next.hashes").alias("next_hashes"),
        F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                 F.substring("next.text", F.lit(1), half)).alias("edited"))
    hashed = edited.select("doc_id", "n_chars", "hashes", "next_hashes", F.sha2("edited", 256).alias("edited_sha256"),
                           fingerprint(F.col("edited"), terms).alias("edited_hashes"))
    return hashed.select(
        "doc_id", "n_chars", "edited_sha256", F.array_join("hashes", " ").alias("fingerprint"),
        F.array_join("edited_hashes", " ").alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
