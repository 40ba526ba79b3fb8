"""Streaming review jobs that keep their tables as logs of changes.

Each micro-batch adds one folder, ``batch=<id>``, with the new state of the keys that it altered;
the current table is the latest entry of each key. A batch reads only the entries of earlier
batches and replaces nothing but its own folder, so that a batch repeated after a stop writes the
same entries again, and no stop can damage what earlier batches left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revuelens.functions.votes import vote_total
from revuelens.operators.reviews import REVIEW_COLUMNS, apply_refresh, kept_reviews, latest_refresh
from revuelens.sources import sinks
from revuelens.sources.tables import SCHEMAS, read_table, table_path

#: Files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int) -> DataFrame:
    """Table ``name`` read as a stream of its files, with its declared schema.

    A table stored as a folder of files streams that folder; a table stored as one file streams
    its parent folder filtered to that file name.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    fs, p = sinks.hadoop_fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_to_end(stream: DataFrame, root: str, each: Callable[[DataFrame, int], None]) -> None:
    """Hand all input that is there to ``each``, batch by batch, going on where a run on ``root`` stopped."""
    (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def latest(log: DataFrame, *keys: str) -> DataFrame:
    """The latest entry of each key."""
    fields = [c for c in log.columns if c not in (*keys, "batch")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*fields), "batch").alias("entry")).select(*keys, "entry.*")


def _before(like: DataFrame, log: str, batch_id: int, touched: DataFrame, *keys: str) -> DataFrame:
    """State of the ``touched`` keys before a batch; without earlier batches, no rows with the columns of ``like``."""
    if batch_id == 0:
        return like.where(F.lit(False))
    entries = like.sparkSession.read.parquet(log).where(F.col("batch") < batch_id)
    return latest(entries.join(touched.select(*keys).distinct(), list(keys), "left_semi"), *keys)


def log_review_changes(batch: DataFrame, batch_id: int, log: str) -> DataFrame:
    """Write one change for each review whose kept copy the batch alters: ``old`` (null at first) and ``new``."""
    copy = F.struct(*REVIEW_COLUMNS)
    arrived = kept_reviews(batch).select("review_id", F.lit(None).cast(batch.select(copy).schema[0].dataType).alias("old"),
                                         copy.alias("new"))
    before = _before(arrived, log, batch_id, batch, "review_id")
    kept = kept_reviews(before.select("new.*").unionByName(batch.select(*REVIEW_COLUMNS)))
    changes = (kept.select("review_id", copy.alias("new"))
               .join(before.select("review_id", F.col("new").alias("old")), "review_id", "left")
               .where(~F.col("new").eqNullSafe(F.col("old"))).select("review_id", "old", "new"))
    path = f"{log}/batch={batch_id}"
    sinks.write_parquet(changes, path)
    return batch.sparkSession.read.parquet(path)


def signed_copies(changes: DataFrame) -> DataFrame:
    """Each new copy with ``sign`` 1 and each old one with -1, for totals that take changes instead of recomputing."""
    sides = F.array(F.struct(F.col("new").alias("copy"), F.lit(1).alias("sign")),
                    F.struct(F.col("old").alias("copy"), F.lit(-1).alias("sign")))
    return changes.select(F.inline(sides)).where("copy IS NOT NULL").select("copy.*", "sign")


def _run_changes(spark: SparkSession, tables_dir: str, root: str, files_per_batch: int) -> DataFrame:
    def each(batch: DataFrame, batch_id: int) -> None:
        log_review_changes(batch, batch_id, f"{root}/changes")

    run_to_end(table_stream(spark, tables_dir, "reviews", files_per_batch), root, each)
    return spark.read.parquet(f"{root}/changes")


def stream_ingest_reviews(spark: SparkSession, tables_dir: str, root: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep one current row per review id as reviews stream in (the best delivered copy, as in batch)."""
    root = root or sinks.scratch_path(spark, "review-stream")
    return latest(_run_changes(spark, tables_dir, root, files_per_batch), "review_id").select("new.*")


def stream_review_changes(spark: SparkSession, tables_dir: str, root: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Log every change of a kept review, and return what all changes add up to: each kept copy once."""
    root = root or sinks.scratch_path(spark, "change-stream")
    changes = _run_changes(spark, tables_dir, root, files_per_batch)
    return signed_copies(changes).groupBy(*REVIEW_COLUMNS).agg(F.sum("sign").alias("net")).where("net <> 0")


def log_monthly_totals(changes: DataFrame, batch_id: int, log: str) -> None:
    """Write the updated totals of each business and month that the changes touch."""
    keys = ["business_id", "month"]
    dated = signed_copies(changes).where("date IS NOT NULL")
    moved = dated.select(
        "business_id", F.date_trunc("month", "date").cast("timestamp_ntz").alias("month"),
        F.col("sign").cast("long").alias("n_reviews"), (F.col("sign") * F.coalesce(vote_total(), F.lit(0))).alias("total_votes"),
        (F.col("sign") * F.coalesce("stars", F.lit(0.0))).alias("stars"),
        F.when(F.col("stars").isNotNull(), F.col("sign")).otherwise(0).cast("long").alias("n_stars"))
    sums = [F.sum(c).alias(c) for c in ("n_reviews", "total_votes", "stars", "n_stars")]
    totals = _before(moved, log, batch_id, moved, *keys).unionByName(moved).groupBy(*keys).agg(*sums)
    sinks.write_parquet(totals, f"{log}/batch={batch_id}")


def stream_business_monthly_votes(spark: SparkSession, tables_dir: str, root: str | None = None,
                                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per business and month of the review date: reviews, votes and mean stars, from the review stream.

    Each batch writes the totals that it changed under ``<root>/totals``. A late review counts in
    its own month, and a better copy of a review takes the earlier one out of its totals, whatever
    business or month that had.
    """
    root = root or sinks.scratch_path(spark, "monthly-stream")

    def each(batch: DataFrame, batch_id: int) -> None:
        log_monthly_totals(log_review_changes(batch, batch_id, f"{root}/changes"), batch_id, f"{root}/totals")

    run_to_end(table_stream(spark, tables_dir, "reviews", files_per_batch), root, each)
    totals = latest(spark.read.parquet(f"{root}/totals"), "business_id", "month").where("n_reviews > 0")
    return totals.select("business_id", "month", "n_reviews", "total_votes",
                         F.expr("try_divide(stars, n_stars)").alias("avg_stars"))


def log_refreshed_reviews(batch: DataFrame, batch_id: int, reviews: DataFrame, log: str) -> None:
    """Write the reviews that a batch of crawls touches, each with its latest crawl so far applied.

    The crawl is kept beside the review, so that a later one is compared with it, and one without
    ``funny`` falls back to the review's own value.
    """
    crawl = F.struct("useful", "funny", "cool", "crawled_at")
    arrived = batch.select("review_id", crawl.alias("crawl"))
    known = _before(arrived, log, batch_id, batch, "review_id").select("review_id", "crawl.*")
    best = latest_refresh(known.unionByName(batch.select(*known.columns)))
    best = best.select("review_id", *[F.col(f"r_{c}").alias(c) for c in known.columns[1:]])
    touched = apply_refresh(reviews.join(best, "review_id", "left_semi"), best)
    sinks.write_parquet(touched.join(best.select("review_id", crawl.alias("crawl")), "review_id"), f"{log}/batch={batch_id}")


def stream_vote_refresh_upsert(spark: SparkSession, tables_dir: str, root: str | None = None,
                               files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Apply vote crawls as they stream in: the latest crawl of each review wins, whatever the order.

    The stored table is the kept reviews, written once under ``root``, and the log of refreshed ones.
    """
    root = root or sinks.scratch_path(spark, "refresh-stream")
    reviews = sinks.materialize(kept_reviews(read_table(spark, tables_dir, "reviews")), f"{root}/reviews")

    def each(batch: DataFrame, batch_id: int) -> None:
        log_refreshed_reviews(batch, batch_id, reviews, f"{root}/refreshed")

    run_to_end(table_stream(spark, tables_dir, "vote_refresh", files_per_batch), root, each)
    refreshed = latest(spark.read.parquet(f"{root}/refreshed"), "review_id").drop("crawl")
    untouched = reviews.join(refreshed, "review_id", "left_anti")
    return refreshed.select(*REVIEW_COLUMNS, "votes_updated_at").unionByName(untouched, allowMissingColumns=True)
