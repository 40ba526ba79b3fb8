"""Global order without a single-partition window: positions, running totals and previous rows.

Several jobs need a row's place in one global order: chronological splits, ranks within a
business, mid-ranks for rank correlation, the area under the ROC curve, and counts of a
member's or a business's earlier reviews. A window partitioned by the business or member
would pull a hot key's whole group into one task, and a window without a partition key
pulls everything into one. Instead:

1. rows are range-partitioned on the full (unique) ordering key, which spreads even one huge
   group over many partitions, and persisted so every later branch sees the same partitions;
2. each range partition computes its local running values;
3. a table with one row per partition (bounded by the partition count) turns the local
   values into global ones, and is broadcast back.

Group-relative values (``group`` given) subtract the running total at the group's first row,
found with a grouped aggregation that combines map-side, so a hot group costs no single task.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark finds persisted tables by their plan, which stays the same when input files are
    # replaced; a condition that is new in each call keeps it from returning the old rows.
    call = uuid.uuid4().hex
    return (df.where(F.lit(call) == F.lit(call)).repartitionByRange(n, *order).sortWithinPartitions(*order)
            .withColumn("_part", F.spark_partition_id())
            .persist(StorageLevel.MEMORY_AND_DISK))


def global_position(df: DataFrame, time: str, key: str, partitions: int | None = None) -> DataFrame:
    """Add ``_pos``, the 1-based position of each row in ascending (time, key) order with null
    times first, and ``_total``, the number of rows. ``key`` must be unique.

    Positions are computed on the narrow (key, time) table. That table is range-partitioned
    once and persisted, so the per-partition counts and the local row numbers come from the
    very same partitioning (a second, separately sampled range exchange could cut elsewhere).
    The positions then join back to the wide rows on ``key``, which shuffles only the narrow side.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(time).asc_nulls_first(), F.col(key).asc_nulls_first()]
    call = uuid.uuid4().hex  # see _ranged
    ranged = (df.select(key, time).where(F.lit(call) == F.lit(call)).repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .select(key, "_part", (F.col("_mid") - F.shiftleft("_part", _LOCAL_BITS)).alias("_local"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the windows here run over a table bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    positions = ranged.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + F.col("_local") + 1).alias("_pos"), "_total")
    return df.join(positions, key)


def running_totals(df: DataFrame, order: list[Column], sums: list[str], group: list[str] | None = None,
                   carry: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``<c>_before`` for each column in ``sums``: the total of ``c`` over all strictly earlier
    rows in ``order`` (within the same ``group`` when given), and ``prev_<c>`` for each column in
    ``carry``: its value on the immediately preceding row of the same group (null on a group's
    first row). ``order`` must order rows uniquely, and must start with the ``group`` columns.
    """
    carry = carry or []
    group = group or []
    ranged = _ranged(df, order, partitions)
    local = Window.partitionBy("_part").orderBy(*order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.select(
        "*",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_lb_{c}") for c in sums],
        *[F.lag(c).over(local).alias(f"_lp_{c}") for c in carry + group],
        (F.row_number().over(local) == 1).alias("_first_in_part"),
        F.lead(F.lit(1)).over(local).isNull().alias("_last_in_part"))

    # One row per non-empty partition (its last row): the partition's totals and carried values.
    ordered = Window.orderBy("_part")
    last_values = [F.struct(*[F.col(c) for c in carry + group]).alias("_last")] if (carry or group) else []
    parts = with_local.where("_last_in_part").select(
        "_part", *[(F.col(f"_lb_{c}") + F.coalesce(F.col(c), F.lit(0))).alias(f"_pt_{c}") for c in sums],
        *last_values)
    parts = parts.select(
        "_part",
        *[F.coalesce(F.sum(f"_pt_{c}").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
          .alias(f"_off_{c}") for c in sums],
        *([F.lag("_last").over(ordered).alias("_prev_last")] if last_values else []))
    # Partitions are few, so the offsets table is broadcast.
    j = with_local.join(F.broadcast(parts), "_part")
    out = j.select("*", *[(F.col(f"_lb_{c}") + F.col(f"_off_{c}")).alias(f"_gb_{c}") for c in sums])
    for c in carry + group:
        out = out.withColumn(
            f"_gp_{c}", F.when(F.col("_first_in_part"), F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lp_{c}")))
    if group:
        same_group = F.lit(True)
        for g in group:
            same_group = same_group & F.col(f"_gp_{g}").eqNullSafe(F.col(g))
        starts = out.groupBy(*group).agg(*[F.min(f"_gb_{c}").alias(f"_gs_{c}") for c in sums]) if sums else None
        if starts is not None:
            out = out.join(starts, group)
        for c in sums:
            out = out.withColumn(f"{c}_before", F.col(f"_gb_{c}") - F.col(f"_gs_{c}"))
        for c in carry:
            out = out.withColumn(f"prev_{c}", F.when(same_group, F.col(f"_gp_{c}")))
    else:
        for c in sums:
            out = out.withColumn(f"{c}_before", F.col(f"_gb_{c}"))
        for c in carry:
            out = out.withColumn(f"prev_{c}", F.col(f"_gp_{c}"))
    return out.select(*df.columns, *[f"{c}_before" for c in sums], *[f"prev_{c}" for c in carry])


def rank_within(df: DataFrame, group: str, value: str, descending: bool = True, partitions: int | None = None,
                rank_col: str = "rank", size_col: str | None = None) -> DataFrame:
    """Standard competition rank of ``value`` within ``group``: 1 + rows of the group that are strictly
    better (ties share the lowest number). Rows with a null group or value get a null rank.

    Rows are first counted per distinct (group, value), so ties and repeats collapse before the
    ordered scan; the hot group is then spread over range partitions like any other.
    """
    valid = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    counts = valid.groupBy(group, value).agg(F.count(F.lit(1)).alias("_cnt"))
    direction = F.col(value).desc() if descending else F.col(value).asc()
    scanned = running_totals(counts, [F.col(group).asc(), direction], ["_cnt"], group=[group],
                             partitions=partitions)
    ranks = scanned.select(group, value, (F.col("_cnt_before") + 1).cast("int").alias(rank_col))
    out = df.join(ranks, [group, value], "left")
    if size_col:
        sizes = counts.groupBy(group).agg(F.sum("_cnt").alias(size_col))
        out = out.join(sizes, group, "left")
    return out
