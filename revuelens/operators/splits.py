"""Chronological and hashed train/test/holdout splits.

A chronological split needs only the two rows at which one part ends and the next begins. Rows
are counted by day, which tells the day of each boundary; only that day's rows are put in order.
Every row is then labelled by comparing it with the two boundaries, without a join to positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN, TEST, HOLDOUT = "train", "test", "holdout"


def boundary_rows(df: DataFrame, time: str, key: str, cuts: tuple[float, ...]) -> DataFrame:
    """One row with a column ``_end<i>`` for each cut: (time, key) of the row at position
    ``floor(rows * cut)`` in ascending order, null times first; null where that is 0."""
    rows = df.select(F.col(time).alias("_time"), F.col(key).alias("_key"), F.to_date(time).alias("_day"))
    days = rows.groupBy("_day").agg(F.count("*").alias("_rows"))
    # One row per day: the windows here run over a table bounded by the calendar.
    days = days.select("*", F.sum("_rows").over(Window.orderBy(F.col("_day").asc_nulls_first())).alias("_upto"),
                       F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("cut"), F.floor(F.col("_total") * F.lit(float(cut))).alias("place"))
                                 for i, cut in enumerate(cuts)]))
    days = days.select(F.col("_day").alias("_of"), (F.col("_upto") - F.col("_rows")).alias("_before"), "_upto", wanted.alias("_w"))
    days = days.where("_w.place > _before and _w.place <= _upto").select(
        "_of", F.col("_w.cut").alias("_cut"), (F.col("_w.place") - F.col("_before")).alias("_place"))
    in_day = Window.partitionBy("_cut").orderBy(F.col("_time").asc_nulls_first(), F.col("_key").asc_nulls_first())
    ends = (rows.join(days, F.col("_day").eqNullSafe(F.col("_of"))).withColumn("_n", F.row_number().over(in_day))
            .where("_n = _place"))
    return ends.agg(*[F.max(F.when(F.col("_cut") == i, F.struct("_time", "_key"))).alias(f"_end{i}") for i in range(len(cuts))])


def temporal_split(df: DataFrame, time: str = "date", key: str = "review_id",
                   cuts: tuple[float, float] = (0.70, 0.85)) -> DataFrame:
    """Label rows 'train', 'test' or 'holdout' by their place in (time, key) order.

    With ``n`` rows, positions up to ``floor(n * cuts[0])`` are train and up to
    ``floor(n * cuts[1])`` test, in double arithmetic; the key must be unique and breaks ties.
    """
    row = F.struct(F.col(time).alias("_time"), F.col(key).alias("_key"))
    split = F.when(row <= F.col("_end0"), F.lit(TRAIN)).when(row <= F.col("_end1"), F.lit(TEST)).otherwise(F.lit(HOLDOUT))
    # The boundaries are a single row.
    return df.crossJoin(F.broadcast(boundary_rows(df, time, key, cuts))).withColumn("split", split).drop("_end0", "_end1")


def random_split(df: DataFrame, key: str = "review_id", seed: int = 12345,
                 first: float = 0.8, second: float = 0.8) -> DataFrame:
    """Two nested draws: ``first`` of rows versus holdout, then ``second`` of those train versus test.

    Each draw is a uniform number from a hash of the key and the seed, so the assignment
    depends on nothing but the key: reruns, partitionings and row orders agree.
    """
    def draw(salt: str):
        h = F.xxhash64(F.lit(seed), F.lit(salt), F.col(key))
        return (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))

    return df.withColumn(
        "split",
        F.when(draw("outer") >= first, F.lit(HOLDOUT))
        .when(draw("inner") < second, F.lit(TRAIN))
        .otherwise(F.lit(TEST)))
