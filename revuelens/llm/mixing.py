"""Mix sources to target weights by capped water-filling.

Every source gets words in proportion to its weight. A source that would be repeated more than
``max_epochs`` times stops there, and the others share what is left over, again by weight. Whole
documents are then repeated: each of a source as often as its target allows, and for the rest of
the target one more time those that come first in a seeded order. The document at which the rest
ends counts in part in the plan, which so meets each target to a word; the mixed documents have it whole
or not at all, whichever is nearer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revuelens.llm.storage import read_table, save

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A source's seeded order is cut into so many slices; only one slice per source is sorted.
SLICES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the given weights in order of the source names, null last, repeating."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``source_size`` and ``weight``.

    The targets share the sum of all sizes by weight, none above ``max_epochs`` times its size.
    With the sources in order of cap / weight, those that reach their cap come first. Supposing
    that all before a source are full gives a level (words per unit of weight) for the rest; it
    rises up to the first source that stays below its cap and falls after it, so the largest is
    the right one. If all caps together are less than the sum, every target is its cap.
    """
    by_fullness = Window.orderBy("fullness", F.col("source").asc_nulls_last())
    before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fullness.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cap = F.col("source_size") * F.lit(float(max_epochs))
    return (sources.withColumn("fullness", cap / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(cap, F.col("level") * F.col("weight")))
            .drop("fullness", "level"))


def measured(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``size`` in words and ``draw``, the document's place in the seeded order."""
    return (docs.withColumn("size", word_count(F.col("text")))
            .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size")))


def mixture_plan(sizes: DataFrame, max_epochs: float = MAX_EPOCHS,
                 weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its target, the whole repetitions of each document, and up to which
    ``last_draw`` documents are repeated once more, that one with ``last_words`` words.

    ``sizes`` has ``source``, ``size`` and ``draw`` of every document. Sources are compared
    with null as a source of its own.
    """
    per_slice = sizes.withColumn("slice", F.shiftright("draw", 54)).groupBy("source", "slice").agg(
        F.sum("size").alias("slice_size"))
    slices = save(per_slice, "mixture-slices")
    sources = fill_targets(cycled_weights(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights), max_epochs)
    sources = (sources.withColumn("whole", F.coalesce(
                   F.floor(F.try_divide("target", F.col("source_size"))), F.lit(0)))
               .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size")))
    sources = save(sources, "mixture-sources")

    def reached(table: DataFrame, order: str, amount: str) -> DataFrame:
        """The row of each source in which the running sum of ``amount`` reaches ``rest``."""
        upto = Window.partitionBy("source").orderBy(order)
        return (table.withColumn("upto", F.sum(amount).over(upto))
                .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col(amount) < F.col("rest")))
                .withColumn("rest", F.col("rest") - F.col("upto") + F.col(amount)).drop("upto"))

    rests = sources.where("rest > 0").select(F.col("source").alias("of"), "rest")
    cut = reached(slices.join(rests, F.col("source").eqNullSafe(F.col("of"))).drop("of"),
                  "slice", "slice_size")
    cut = save(cut.select(F.col("source").alias("of"), F.col("slice").alias("cut"), "rest"), "mixture-cuts")
    near = (sizes.join(cut, F.col("source").eqNullSafe(F.col("of"))
                       & (F.shiftright("draw", 54) == F.col("cut")))
            .groupBy("source", "draw", "rest").agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    last = reached(near, "draw", "size").select(
        F.col("source").alias("of"), F.col("draw").alias("last_draw"),
        F.floor(F.col("rest") / F.col("n")).alias("last_words"))
    return save(sources.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest"),
                "mixture-plan")


def with_taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to measured documents what the plan takes of each: ``whole`` repetitions and
    ``part``, the words of one more (all of them for those before the last)."""
    plan = plan.select(F.col("source").alias("__of"), "source_size", "target", F.col("whole"),
                       "last_draw", "last_words")
    part = (F.when(F.col("draw") < F.col("last_draw"), F.col("size"))
            .when(F.col("draw") == F.col("last_draw"), F.least("last_words", "size")).otherwise(F.lit(0)))
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("__of"))).withColumn("part", part)
            .drop("__of", "last_draw", "last_words"))


def mix(docs: DataFrame, max_epochs: float = MAX_EPOCHS, weights: tuple[int, ...] = WEIGHTS,
        seed: int = 17) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    Texts stay whole: the document at which a source's target ends is taken once more if at least half
    of it belongs to the mix. Texts without words (null or empty) have nothing to take and are left
    out. Repeated rows share one place in the seeded order.
    """
    rows = measured(docs.select("doc_id", "source", "text", F.struct("*").alias("doc")), seed)
    plan = mixture_plan(save(rows.select("source", "size", "draw"), "mixture-sizes"), max_epochs, weights)
    copies = F.col("whole") + F.when(2 * F.col("part") >= F.col("size"), 1).otherwise(0)
    copied = with_taken(rows, plan).where("size > 0").select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
    return copied.select(*[F.col("doc")[name].alias(name) for name in docs.columns])


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    rows = save(measured(docs, seed=17).select("doc_id", "source", "size", "draw"), "mixture-sizes")
    return with_taken(rows, mixture_plan(rows)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.col("part")).cast("long").alias("taken"), "source")
