"""Repairs against a plain search over all edits, on chats made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from fleetlens.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, row string"


def all_edits(codes):
    """The cheapest edits, and of those the first by letters, from trying every sequence of edits."""
    best = []

    def go(row, cost, edits, said):
        if cost > 3 * len(codes):
            return
        if row == len(codes) and re.fullmatch("(s?(ua)+)?", said):
            best.append((cost, edits))
        if re.fullmatch("s?(ua)*u?", said):
            for r in "ua":
                go(row, cost + 2, edits + "I", said + r)
            if row < len(codes):
                extra = codes[row] in "SUA!"
                go(row + 1, cost + 3, edits + "D", said)
                if codes[row] != "x":
                    for r in "ua":
                        go(row + 1, cost + 2 + extra, edits + "R", said + r)
                    if codes[row] in "suaSUA":
                        go(row + 1, cost + extra, edits + "K", said + codes[row].lower())

    go(0, 0, "", "")
    return min(best)[::-1]


def test_edits_equal_a_search_over_all():
    for n in range(4):
        for codes in map("".join, product("suaxSU!A", repeat=n)):
            assert turn_repair.cheapest_edits(codes)[:2] == all_edits(codes), codes
    source = random.Random(4)
    for _ in range(40):
        codes = "".join(source.choice("suaxUA?") for _ in range(5))
        assert turn_repair.cheapest_edits(codes)[:2] == all_edits(codes), codes


def test_long_chats_take_time_in_proportion():
    source = random.Random(5)
    codes = "".join(source.choice("uauaxUA?s") for _ in range(30_000))
    edits, cost, rows, roles = turn_repair.cheapest_edits(codes)
    assert len(edits.replace("I", "")) == len(codes) and cost > 10_000
    said = "".join(role[0] if role else codes[row].lower() for row, role in zip(rows, roles))
    assert re.fullmatch("s?(ua)+", said)


#: Made-up damage: a repeated turn, a blank one, a cut-off one, a wrong role, gaps and turns without a number.
CHATS = [
    (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"),
    (2, 0, "user", "Hi.", "x"), (2, 0, "user", "Hi.", "x"), (2, 3, "assistant", "cut", "x"),
    (3, 5, "user", " \n", "x"), (3, 7, "user", "Well?", "x"), (3, 9, "user", "So.", "x"),
    (4, None, None, None, "x"), (5, None, "system", "Be kind. ", "x"), (5, 1, "tool", "42.", "x"), (5, 2, "assistant", "é.", "x"),
    (None, 1, "user", "No chat.", "x"),
]


def test_chats_are_repaired(spark):
    turns = spark.createDataFrame(CHATS, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in (1, 2, 3, 4, 5, 6)], "conv_id long")
    got = {r["conv_id"]: r for r in turn_repair.repair_digests(turns, ids).collect()}
    told = {
        1: ((0, 0, 0, 0, 0, 0), "KK", "user:Hi.\nassistant:Hello!"),
        2: ((2, 0, 1, 1, 1, 4), "KDK", "user:Hi.\nassistant:cut"),
        3: ((2, 1, 0, 0, 2, 5), "DKR", "user:Well?\nassistant:So."),
        4: ((0, 1, 0, 0, 0, 3), "D", ""),
        5: ((0, 0, 0, 0, 2, 2), "KRK", "system:Be kind. \nuser:42.\nassistant:é."),
        6: ((0, 0, 0, 0, 0, 0), "", ""),
    }
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    assert {c: (tuple(r[n] for n in numbers), r["edits"], r["repaired_sha256"]) for c, r in got.items()} == {
        c: (n, e, hashlib.sha256(t.encode()).hexdigest()) for c, (n, e, t) in told.items()}
    assert turn_repair.repair_digests(turns.limit(0)).count() == 0
