"""The trie of conversations against one built in memory. All conversations are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from revuelens.llm import list_ranking
from revuelens.llm.conversation_trie import prefix_trie

SCHEMA = "turn long, text string, role string, conv_id long, depth string"


def _trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for name in sorted(conversations):
        turns = tuple(conversations[name])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
        ends[turns].append(name)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, names in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(names) - 1) * len(node[-1][1]) if node else 0
    return {(members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), children[node], leaves[node],
             saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node in members}


def _conversations(seed):
    rng, deep = random.Random(seed), [("user", f"step {i}") for i in range(60)]
    found = {i: [("user", rng.choice("ab") * rng.randrange(3)) for _ in range(rng.randrange(1, 7))] for i in range(0, 30_000, 101)}
    # One conversation many times over, chains with a common beginning, and one without turns.
    return found | {i: deep[:5] for i in range(1, 9000, 50)} | {40_000 + i: deep[:i] for i in range(1, 60)} | {50_000: []}


@pytest.mark.parametrize("short", [10, list_ranking.SHORT])
def test_trie_matches_one_built_in_memory(spark, monkeypatch, short):
    monkeypatch.setattr(list_ranking, "SHORT", short)
    conversations = _conversations(3)
    rows = [(None if k == 0 else k, text or None, role, name, "x") for name, turns in conversations.items()
            for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (1, "no conversation", "user", None, "x")], SCHEMA)
    found = prefix_trie(turns, spark.createDataFrame([(name,) for name in conversations], "conv_id long")).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _trie(conversations)


def test_no_conversation_and_no_turn(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(turns).count() == 0
    only = prefix_trie(turns, spark.createDataFrame([(7,), (8,)], "conv_id long")).collect()
    assert set(map(tuple, only)) == _trie({7: [], 8: []})


def test_repeated_turns_have_one_order(spark):
    rows = [(1, "b", "user", 1, ""), (1, "a", "user", 1, ""), (1, "a", "user", 2, ""), (1, "b", "user", 2, "")]
    assert prefix_trie(spark.createDataFrame(rows, SCHEMA)).where("depth = 2").first().n_convs == 2


@pytest.mark.parametrize("short", [3, 1000])
def test_list_positions(spark, monkeypatch, short):
    monkeypatch.setattr(list_ranking, "SHORT", short)
    order = random.Random(2).sample(range(10**9), 500)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None], strict=True)), "id long, next long")
    assert {row.id: row.position for row in list_ranking.list_positions(links).collect()} == {k: i for i, k in enumerate(order)}
