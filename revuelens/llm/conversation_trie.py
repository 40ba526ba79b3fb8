"""What conversations have in common: the trie of their first turns, with the totals of each subtree.

Training on a set of conversations repeats every beginning that several of them share. The trie has
a node for each distinct sequence of first turns; its savings are what need not be read again if a
shared beginning is read once.

Totals over subtrees come from an Euler tour, not from a walk down the levels, so a deep trie takes
no more steps than a flat one: each node is entered and left once, the tour's arcs form one linked
list, and after list ranking the total of a subtree is the difference of two prefix sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revuelens.llm.list_ranking import list_positions
from revuelens.llm.storage import save
from revuelens.operators.ordering import running_totals

#: A node is known by its depth and two hashes of its turns; its parent likewise.
KEY, PARENT = ["depth", "hash_a", "hash_b"], ["parent_depth", "parent_a", "parent_b"]
#: Conversation ids are put in order in groups of ids that differ only below this number.
ID_SPAN = 4096
#: Nodes look up their parents under keys that at most so many share.
SIBLINGS = 1000


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each conversation's beginnings of every length: the key of the node and of its parent, the
    characters of the last turn, and whether the conversation ends there."""
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.select("conv_id", "turn", "role", F.xxhash64(F.lit(1), "text").alias("text_a"),
                         F.xxhash64(F.lit(2), "text").alias("text_b"), F.char_length("text").cast("long").alias("chars"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text_a", "text_b")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    steps = turns.withColumn("depth", F.row_number().over(in_order).cast("long"))
    # The hash of a turn includes its place, so the order of turns counts in their exclusive or.
    for hashed, text in (("hash_a", "text_a"), ("hash_b", "text_b")):
        steps = steps.withColumn(hashed, F.bit_xor(F.xxhash64("depth", "role", text)).over(upto))
    return steps.select("conv_id", *KEY, (F.col("depth") - 1).alias("parent_depth"),
                        F.lag("hash_a", 1, 0).over(in_order).alias("parent_a"),
                        F.lag("hash_b", 1, 0).over(in_order).alias("parent_b"), "chars",
                        F.lead("depth").over(in_order).isNull().alias("ends"))


def _hash_ids(ends: DataFrame) -> DataFrame:
    """Per key, the SHA-256 of its conversation ids in ascending order, joined by commas.

    Ids are joined in short groups first; a task then feeds them to the hash one after the other,
    so that it never holds all ids of a node.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None
        for batch in batches:
            done = []
            for *key, _, ids in batch.itertuples(index=False):
                if key == current:
                    total.update(b"," + ids.encode())
                else:
                    if current:
                        done.append((*current, total.hexdigest()))
                    current, total = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if current:
            yield pd.DataFrame([(*current, total.hexdigest())], columns=[*KEY, "ends_sha256"])

    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    groups = ends.groupBy(*KEY, F.floor(F.col("conv_id") / ID_SPAN).alias("span")).agg(ids.alias("ids"))
    return groups.repartition(*KEY).sortWithinPartitions(*KEY, "span").mapInPandas(
        digest, "depth long, hash_a long, hash_b long, ends_sha256 string")


def _tour(nodes: DataFrame, siblings: DataFrame) -> DataFrame:
    """The Euler tour as links: the arc that enters node n is 2n, the one that leaves it 2n + 1.

    From entering a node the tour goes on to its first child, from leaving it to the next sibling;
    only the last child leads back to the parent.
    """
    def enter(node: str) -> Column:
        return 2 * F.col(node)

    def leave(node: str) -> Column:
        return 2 * F.col(node) + 1

    down = nodes.select(enter("node").alias("id"), F.coalesce(enter("first_child"), leave("node")).alias("next"))
    up = nodes.where("last_child is not null").select(leave("last_child").alias("id"), leave("node").alias("next"))
    across = siblings.where("next_sibling is not null").select(leave("node").alias("id"), enter("next_sibling").alias("next"))
    end = nodes.where("depth = 0").select(leave("node").alias("id"), F.lit(None).cast("long").alias("next"))
    return down.unionByName(up).unionByName(across).unionByName(end)


def _subtree_totals(nodes: DataFrame, tour: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of each node's subtree, itself included."""
    entering = F.col("id") % 2 == 0
    arcs = list_positions(tour).withColumn("of", F.floor(F.col("id") / 2)).join(
        nodes.select(F.col("node").alias("of"), F.col("first_child").isNull().cast("long").alias("leaf"), "saving"), "of").select(
        "of", "position", *[F.when(entering, F.col(name)).otherwise(0).alias(name) for name in ("leaf", "saving")])
    sums = running_totals(arcs, [F.col("position")], ["leaf", "saving"])
    return sums.groupBy("of").agg((F.max("leaf_before") - F.min("leaf_before")).alias("n_leaves"),
                                  (F.max("saving_before") - F.min("saving_before")).alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are in the order of ``turn``, null
    first, and null roles and texts count as empty. Rows with one conv_id and turn, repeated ones
    too, are turns of their own, in an order that depends on nothing but their contents.
    ``conversations`` may name in ``conv_id`` conversations that have no turns; these end at the root.
    Rows without a conv_id are left out. Without any conversation there is no node.

    A node is named by ``conv_id``, its smallest member, and ``depth``, the number of turns; the root has
    depth 0. ``parent_conv_id`` names the parent in the same way. ``n_convs`` counts the conversations that start
    like this, ``n_children`` and ``n_leaves`` the nodes below it. ``saved_tokens`` sums, over the
    subtree, the characters of each node's last turn once for every conversation but one.
    ``ends_sha256`` is the hash of the ids of those that end here.
    """
    prefixes = save(_prefixes(turns), "conversation-prefixes")
    known = prefixes.where("depth = 1").select("conv_id", F.lit(False).alias("empty"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id", F.lit(True).alias("empty"))
        known = known.unionByName(named).groupBy("conv_id").agg(F.min("empty").alias("empty"))
    known = save(known, "conversations")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = known.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(name) for name in KEY], *[none.alias(name) for name in PARENT], "conv_id", "n_convs", zero.alias("saving"))
    nodes = prefixes.groupBy(*KEY).agg(*[F.min(name).alias(name) for name in (*PARENT, "conv_id", "chars")],
                                       F.count("*").alias("n_convs"))
    nodes = nodes.select(*KEY, *PARENT, "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("saving"))
    nodes = save(nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "trie-nodes")

    # Children of one node may be a large part of all nodes; a sort by ranges parts them, and the
    # row before in descending order is the next sibling.
    below = nodes.where("depth > 0").select(*PARENT, "conv_id", "node", F.lit(1).cast("long").alias("place"))
    placed = running_totals(below, [*map(F.col, PARENT), F.col("conv_id").desc()], ["place"], carry=["node", *PARENT])
    related = F.struct(*PARENT) == F.struct(*[f"prev_{name}" for name in PARENT])
    siblings = save(placed.select("node", "conv_id", *PARENT, F.when(related, F.col("prev_node")).alias("next_sibling"),
                                  F.floor(F.col("place_before") / SIBLINGS).alias("part")), "trie-siblings")
    families = siblings.groupBy(*PARENT).agg(
        F.min_by("node", "conv_id").alias("first_child"), F.max_by("node", "conv_id").alias("last_child"),
        F.count("*").alias("n_children"), F.sequence(F.min("part"), F.max("part")).alias("parts"))
    own = [F.col(name) == F.col(f"parent_{name.removeprefix('hash_')}") for name in KEY]
    nodes = save(nodes.drop(*PARENT).join(families, own, "left").drop(*PARENT), "trie-families")

    parts = nodes.select(*KEY, F.col("conv_id").alias("parent_conv_id"), F.explode("parts").alias("of_part"))
    parents = siblings.join(parts, [*own, F.col("part") == F.col("of_part")]).select(F.col("node").alias("child"), "parent_conv_id")
    ends = prefixes.where("ends").select("conv_id", *KEY).unionByName(
        known.where("empty").select("conv_id", *[zero.alias(name) for name in KEY]))
    totals = _subtree_totals(nodes, _tour(nodes, siblings))
    return (nodes.join(totals, F.col("node") == F.col("of")).join(parents, F.col("node") == F.col("child"), "left")
            .join(_hash_ids(ends), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
