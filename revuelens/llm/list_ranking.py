"""Positions in a linked list that is spread over the cluster."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revuelens.llm.storage import save

#: Lists are shortened to about so many elements before one task walks along what is left.
SHORT = 16_384


def _shorten(links: DataFrame, turn: int) -> DataFrame:
    """Take out about a third of the elements: those whose random value is above that of both
    neighbours, so that no two neighbours go at once.

    An element taken out has its predecessor in ``before`` and its distance to it in ``gap``. Each
    element has one successor at most and one predecessor, so no key of the join repeats.
    """
    draw, follower = F.xxhash64(F.lit(turn), "id"), F.xxhash64(F.lit(turn), "next")
    linked = links.where("next is not null")
    first = linked.where(draw <= follower).select(F.struct("id", "next", "gap").alias("x"))
    second = linked.where(draw > follower).select(F.struct("id", "next", "gap").alias("y"))
    no_element = F.lit(None).cast("long")

    def link(element: str):
        return F.struct(F.col(f"{element}.id"), F.col(f"{element}.next"), F.col(f"{element}.gap"), no_element.alias("before"))

    past = F.struct(F.col("x.id"), F.col("y.next"), (F.col("x.gap") + F.col("y.gap")).alias("gap"), no_element.alias("before"))
    out = F.struct(F.col("y.id"), no_element.alias("next"), F.col("x.gap"), F.col("x.id").alias("before"))
    met = first.join(second, F.col("x.next") == F.col("y.id"), "full")
    return met.select(F.inline(F.when(F.col("x").isNull(), F.array(link("y"))).when(
        F.col("y").isNull(), F.array(link("x"))).otherwise(F.array(past, out)))).unionByName(links.where("next is null"))


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    links = {row.id: (row.next, row.gap) for batch in batches for row in batch.itertuples(index=False)}
    followers = {follower for follower, _ in links.values()}
    element = next((element for element in links if element not in followers), None)
    ids, positions, position = [], [], 0
    while element in links:
        ids.append(element)
        positions.append(position)
        element, gap = links[element]
        position += gap
    yield pd.DataFrame({"id": ids, "position": positions}, dtype="int64")


def list_positions(links: DataFrame) -> DataFrame:
    """``id`` and ``position``, counted from 0, of the elements of one linked list.

    ``links`` has each element's ``id`` and that of the ``next``, null for the last. The list is
    shortened by a third in every round until it is short, whatever its length; those taken out
    then get their places from their predecessors in reverse. An empty list gives no rows.
    """
    links = save(links.select("id", "next", F.lit(1).cast("long").alias("gap"), F.lit(None).cast("long").alias("before")), "links")
    rounds = max(0, math.ceil(math.log(max(links.count(), 1) / SHORT, 1.5)))
    taken_out = []
    for turn in range(rounds):
        shortened = save(_shorten(links, turn), "shortened")
        taken_out.append(shortened.where("before is not null"))
        links = shortened.where("before is null")
    # A last element has no successor; -1 keeps the column whole numbers in pandas.
    positions = links.select("id", F.coalesce("next", F.lit(-1)).alias("next"), "gap").coalesce(1).mapInPandas(
        _walk, "id long, position long")
    positions = save(positions, "positions")
    for elements in reversed(taken_out):
        back = elements.select(F.col("id").alias("of"), "gap", "before").join(positions, F.col("before") == F.col("id"))
        positions = save(positions.unionByName(back.select(
            F.col("of").alias("id"), (F.col("position") + F.col("gap")).alias("position"))), "positions")
    return positions
