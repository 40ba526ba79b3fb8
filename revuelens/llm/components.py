"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revuelens.llm.storage import save


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Join each node's neighbours to the smallest of them (the node itself included).

    With ``larger_only`` the neighbours above the node move, else the node and those below it.
    """
    if larger_only:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = sides.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root"))
    moved = sides.join(smallest, F.col("a") == F.col("node"))
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select("b", "root").unionByName(smallest.select(F.col("node").alias("b"), "root"))
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of an edge.

    ``edges`` has two columns of ids. Rows with a null or twice the same id link nothing.
    Each round hangs neighbours on the smallest node near them, which shortens paths by a
    constant factor, so that long chains take few rounds; no node's neighbours are gathered.
    """
    first, second = edges.columns
    edges = save(edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b").distinct(), "edges")
    state = None
    while True:
        edges = save(_to_smallest(_to_smallest(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
