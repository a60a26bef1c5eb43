"""Tariffs and latest-per-key against plain Python definitions on random inputs."""

from __future__ import annotations

import math
import random

import pytest

from fleetlens.operators.latest import latest_per_key
from fleetlens.operators.pricing import quote_fares

PLAN_SCHEMA = ("plan_id string, unlock_price double, "
               "per_min_pricing array<struct<start:bigint,interval:bigint,rate:double>>")


def brute_fare(unlock, tiers, d):
    """The tariff rule written out: tiers by start; a tier ends where the next begins."""
    if not tiers:
        return 0.0
    ordered = sorted(tiers, key=lambda t: (t[0], t[1], t[2]))
    total = 0.0
    for i, (s, interval, rate) in enumerate(ordered):
        end = ordered[i + 1][0] if i + 1 < len(ordered) else None
        last = d if end is None else min(d, end - 1)
        if d > s:
            total += math.ceil((last - s + 1) / max(interval, 1)) * rate
    return unlock + total


@pytest.mark.parametrize("seed", [11, 12])
def test_quotes_equal_the_written_rule(spark, seed):
    rng = random.Random(seed)
    plans = []
    for i in range(25):
        tiers = [(rng.choice([0, 0, 5, 10, 10, 30]), rng.choice([0, 1, 1, 5, 15]),
                  round(rng.random() * 2, 2)) for _ in range(rng.randrange(0, 4))]
        plans.append((f"p{i}", round(rng.random() * 3, 2), tiers))
    got = {(r.plan_id, r.duration_min): r.fare_pln
           for r in quote_fares(spark.createDataFrame(plans, PLAN_SCHEMA)).collect()}
    for plan_id, unlock, tiers in plans:
        for d in range(1, 61):
            assert got[(plan_id, d)] == pytest.approx(brute_fare(unlock, tiers, d), abs=1e-9)


def test_latest_per_key_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.5 else rng.choice(["a", "b", None]),
             rng.randrange(50), rng.choice([None, 1.0, 2.0]), rng.randrange(1000))
            for _ in range(4000)]
    df = spark.createDataFrame(rows, "k string, t int, v double, w int")
    got = {r.k: (r.t, r.v, r.w) for r in latest_per_key(df, ["k"], ["t"], ["v", "w"]).collect()}

    def rank(r):
        return (r[1], r[2] is not None, r[2] or 0.0, r[3])
    want = {}
    for r in rows:
        if r[0] not in want or rank(r) > rank(want[r[0]]):
            want[r[0]] = r
    assert got == {k: (r[1], r[2], r[3]) for k, r in want.items()}
