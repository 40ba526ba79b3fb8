"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a document's hash to shards. It starts with one shard; a shard above
the byte limit, and only that, is split on the next bit of the hash, until all fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revuelens.llm.storage import read_table, save

SHARD_BYTES = 64_000_000
HASH_BITS = 62
#: So many bits are looked at in one pass over the documents that are still in large shards.
BITS_PER_PASS = 12


def _prefix(depth: int) -> Column:
    """The first ``depth`` bits of the hash, as text of 0 and 1."""
    return F.substring(F.lpad(F.bin("hash"), 64, "0"), 1, depth)


def with_hash(docs: DataFrame) -> DataFrame:
    """Add ``hash`` and ``n_bytes``. Rows with equal id and text stay together."""
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("hash", F.xxhash64("doc_id", "n_bytes")))


def directory(hashed: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shards: ``prefix`` (of the hash, in bits), ``shard_bytes`` and ``n_docs``.

    ``hashed`` has ``hash`` and ``n_bytes``. Each pass sums the bytes below every prefix of the
    next bits, keeps the shortest prefixes that fit the limit and goes on with what lies in none.
    Documents that share a whole hash cannot be parted: such a shard may stay above the limit, as
    one with a single larger document does.
    """
    parts, rest, depth = [], hashed.select("hash", "n_bytes"), 0
    while True:
        deepest = min(depth + BITS_PER_PASS, HASH_BITS)
        cells = rest.groupBy(_prefix(deepest).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
        sums = (cells.select(F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth"), "cell", "bytes", "n")
                .groupBy(F.expr("substring(cell, 1, depth)").alias("prefix"))
                .agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("n_docs")))
        sums = save(sums.withColumn("fits", (F.col("shard_bytes") <= limit) | (F.col("n_docs") == 1)
                                    | (F.length("prefix") == HASH_BITS)), "shard-sums")
        large = sums.where(~F.col("fits"))
        above = large.select(F.col("prefix").alias("above"))
        split = F.expr("substring(prefix, 1, length(prefix) - 1)") == F.col("above")
        new = sums.where("fits").join(above, split, "left_semi")
        if depth == 0:
            new = new.unionByName(sums.where("fits and prefix = ''"))
        parts.append(new.drop("fits"))
        left = save(large.where(F.length("prefix") == deepest).select(F.col("prefix").alias("above")), "shards-left")
        if deepest == HASH_BITS or left.isEmpty():
            break
        rest, depth = rest.join(left, _prefix(deepest) == F.col("above"), "left_semi"), deepest
    shards = parts[0]
    for part in parts[1:]:
        shards = shards.unionByName(part)
    return save(shards, "shards")


def with_shard(hashed: DataFrame, shards: DataFrame) -> DataFrame:
    """Add ``shard`` (its prefix) and ``shard_bytes`` to hashed documents.

    Documents meet the directory on as many bits as all its prefixes have; hashes are even, so
    few prefixes share these.
    """
    bits = shards.agg(F.min(F.length("prefix"))).first()[0] or 0
    entries = shards.select(F.col("prefix").alias("shard"), "shard_bytes",
                            F.substring("prefix", 1, bits).alias("__start"))
    return (hashed.withColumn("__bits", _prefix(HASH_BITS))
            .join(entries, (F.substring("__bits", 1, bits) == F.col("__start"))
                  & F.col("__bits").startswith(F.col("shard")))
            .drop("__bits", "__start"))


def shard(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``shard`` and ``shard_bytes``, in place of columns that already have these names; null
    texts count as 0 bytes."""
    hashed = with_hash(docs.select("doc_id", "text", F.struct("*").alias("__doc")))
    sizes = save(hashed.select("hash", "n_bytes"), "document-bytes")
    return with_shard(hashed, directory(sizes, limit)).select(
        *[F.col("__doc")[name].alias(name) for name in docs.columns if name not in ("shard", "shard_bytes")], "shard", "shard_bytes")


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, with the bytes of both."""
    docs = with_hash(read_table(spark, tables_dir, "documents"))
    sizes = save(docs.select("doc_id", "hash", "n_bytes"), "document-bytes")
    return with_shard(sizes, directory(sizes)).select("doc_id", "n_bytes", "shard", "shard_bytes")
