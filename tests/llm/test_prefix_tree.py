"""The tree of shared beginnings against a plain one, on chats made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from fleetlens.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain(chats):
    members, nodes = {}, {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)

    def below(node):
        children = [m for m in members if len(m) == len(node) + 1 and m[: len(node)] == node]
        rows = [below(c) for c in children]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves, saved = sum(r[0] for r in rows) or 1, saved + sum(r[1] for r in rows)
        ends = ",".join(str(c) for c in sorted(members[node]) if tuple(chats[c]) == node)
        nodes[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), len(children), leaves, saved,
                                                hashlib.sha256(ends.encode()).hexdigest())
        return leaves, saved

    if members:
        below(())
    return nodes


def found(spark, chats):
    rows = [(c, k, *turn, 0) for c, turns in chats.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    rows = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {(r["conv_id"], r["depth"]): tuple(r[2:]) for r in rows}


@pytest.mark.parametrize("seed", range(4))
def test_tree_equals_a_plain_one(spark, seed):
    source = random.Random(seed)
    chats = {c: [(source.choice("ua"), "x" * source.randint(0, 1 + seed)) for _ in range(source.choice([0, 1, 2, 3, 3, 9]))] for c in source.sample(range(1_000), 120)}
    hot = [("user", "hello"), ("assistant", "é?"), ("user", "bye")]
    chats |= {2_000 + c: hot[: 3 - (c % 20 == 0)] + [("assistant", str(c % 7))] * (c % 5 == 0) for c in range(40 * seed)}
    assert found(spark, chats) == plain(chats)


def test_equal_and_single_chats(spark):
    for chats in ({7: []}, {7: [], 3: []}, {c: [("user", "same"), ("user", "same")] for c in range(300)}, {1: [("u", "ab")], 2: [("ua", "b")]}):
        assert found(spark, chats) == plain(chats)


def test_nulls_and_an_empty_table(spark):
    turns = spark.createDataFrame([(1, 2, "user", "b", 1), (1, None, None, None, 1), (2, 1, "", "", 1), (None, 1, "user", "a", 1)], SCHEMA)
    rows = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_tree.prefix_tree(turns).collect()}
    assert rows == {(1, 0): 2, (1, 1): 2, (1, 2): 1}
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0
